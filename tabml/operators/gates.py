"""Quality gates: metrics compared with rules, one pass or fail per model.

Metrics come long, one row per (model, metric, value); rules are a small list
of (metric, comparison, threshold).  A missing metric or a NULL or NaN value
fails its rule, and a model passes only when every rule passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPARISONS = {"<": lambda v, t: v < t, "<=": lambda v, t: v <= t, ">": lambda v, t: v > t,
               ">=": lambda v, t: v >= t}


def rule_results(metrics: DataFrame, rules: Sequence[tuple], model: str = "model") -> DataFrame:
    """One row per model and rule: ``model, metric, value, passed``."""
    models = metrics.select(model).distinct()
    # Every model meets every rule, present metric or not: the few rules are exploded beside each model.
    rule_cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(op).alias("op"),
                                    F.lit(float(t)).alias("threshold")) for m, op, t in rules])
    grid = models.select(model, F.explode(rule_cells).alias("r")).select(model, "r.*")
    joined = grid.join(metrics, [model, "metric"], "left")
    v = F.col("value")
    check = None
    for op, fn in COMPARISONS.items():
        cond = F.col("op") == op
        expr = fn(v, F.col("threshold"))
        check = F.when(cond, expr) if check is None else check.when(cond, expr)
    passed = F.coalesce(~F.isnan(v) & check, F.lit(False))
    return joined.select(model, "metric", "value", passed.alias("passed"))


def gate(metrics: DataFrame, rules: Sequence[tuple], model: str = "model") -> DataFrame:
    """``model, passed``: true when all of the model's rules pass."""
    return rule_results(metrics, rules, model).groupBy(model).agg(F.bool_and("passed").alias("passed"))
