"""Pre- and post-training bias metrics from one grouped count.

``d`` is the facet group (for example female customers), ``a`` all other rows.
All metrics are column expressions over a one-row table of four counts, so
the data is scanned once by a distributed aggregation.  Formulas follow Das et
al., "Fairness Measures for Machine Learning in Finance" (2021).  CI, DPL and
JS also come in a second, "glossary" form (positives ratio, opposite sign,
mean of both KL directions), as some reports print them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLAG_LIMIT = 0.1
FLAGGED_METRICS = ("DPL", "KL", "JS", "KS")


def facet_counts(df: DataFrame, is_d: Column, positive: Column) -> DataFrame:
    """One row: n_a, n_d, pos_a, pos_d."""
    return df.agg(
        F.count_if(~is_d).alias("n_a"), F.count_if(is_d).alias("n_d"),
        F.count_if(~is_d & positive).alias("pos_a"), F.count_if(is_d & positive).alias("pos_d"))


def _kl(p1: Column, p2: Column, q1: Column, q2: Column) -> Column:
    """KL(P || Q) over two labels; a zero P term is 0; NULL if Q is 0 where P > 0."""
    def term(p, q):
        return F.when(p == 0, F.lit(0.0)).when(q == 0, F.lit(None).cast("double")).otherwise(p * F.log(p / q))
    return term(p1, q1) + term(p2, q2)


def label_bias_metrics(counts: DataFrame) -> DataFrame:
    """Long table ``(metric, value, flagged)`` of CI, DPL, KL, JS, LP, TVD, KS and glossary forms."""
    n_a, n_d = F.col("n_a").cast("double"), F.col("n_d").cast("double")
    q_a = F.try_divide(F.col("pos_a").cast("double"), n_a)
    q_d = F.try_divide(F.col("pos_d").cast("double"), n_d)
    pa1, pa0, pd1, pd0 = q_a, 1 - q_a, q_d, 1 - q_d
    m1, m0 = (pa1 + pd1) / 2, (pa0 + pd0) / 2
    kl_ad = _kl(pa1, pa0, pd1, pd0)
    kl_da = _kl(pd1, pd0, pa1, pa0)
    metrics = [
        ("CI", F.try_divide(n_a - n_d, n_a + n_d)),
        ("CI_glossary", F.try_divide(F.col("pos_d").cast("double"), F.col("pos_a").cast("double"))),
        ("DPL", q_a - q_d),
        ("DPL_glossary", q_d - q_a),
        ("KL", kl_ad),
        ("JS", 0.5 * _kl(pa1, pa0, m1, m0) + 0.5 * _kl(pd1, pd0, m1, m0)),
        ("JS_glossary", (kl_ad + kl_da) / 2),
        ("LP", F.sqrt(F.pow(pa1 - pd1, 2) + F.pow(pa0 - pd0, 2))),
        ("TVD", 0.5 * (F.abs(pa1 - pd1) + F.abs(pa0 - pd0))),
        ("KS", F.greatest(F.abs(pa1 - pd1), F.abs(pa0 - pd0))),
    ]
    arr = F.array(*[F.struct(F.lit(name).alias("metric"), expr.cast("double").alias("value")) for name, expr in metrics])
    out = counts.select(F.explode(arr).alias("m")).select("m.metric", "m.value")
    return out.withColumn("flagged", F.coalesce(
        F.col("metric").isin(*FLAGGED_METRICS) & (F.abs(F.col("value")) > FLAG_LIMIT), F.lit(False)))


def conditional_disparity(df: DataFrame, is_d: Column, positive: Column, subgroup: str) -> DataFrame:
    """DD per subgroup and the CDDL summary row (subgroup NULL, dd = CDDL)."""
    g = df.groupBy(F.col(subgroup).alias("subgroup")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~positive).alias("neg"), F.count_if(positive).alias("pos"),
        F.count_if(~positive & is_d).alias("neg_d"), F.count_if(positive & is_d).alias("pos_d"))
    return subgroup_disparity(g).drop("is_total")


def subgroup_disparity(counts: DataFrame) -> DataFrame:
    """``is_total, subgroup, rows, dd`` from rows, neg, pos, neg_d and pos_d of each subgroup.

    DD_g = d's share of the subgroup's negatives - d's share of its positives
    (a share over no rows is 0); the total is the sum of n_g * DD_g / n.
    """
    dd = (F.coalesce(F.try_divide(F.col("neg_d").cast("double"), F.col("neg")), F.lit(0.0))
          - F.coalesce(F.try_divide(F.col("pos_d").cast("double"), F.col("pos")), F.lit(0.0)))
    per = counts.select(F.lit(False).alias("is_total"), "subgroup", "rows", dd.alias("dd"))
    total = per.agg(F.lit(True).alias("is_total"), F.lit(None).cast("string").alias("subgroup"),
                    F.sum("rows").alias("rows"),
                    F.try_divide(F.sum(F.col("rows") * F.col("dd")), F.sum("rows").cast("double")).alias("dd"))
    return per.unionByName(total)


def prediction_rates(counts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """From n_a, n_d, pos_a, pos_d of predicted labels: q_a, q_d, DPPL and disparate impact."""
    q_a = F.try_divide(F.col("pos_a").cast("double"), F.col("n_a"))
    q_d = F.try_divide(F.col("pos_d").cast("double"), F.col("n_d"))
    return counts.select(*keep, "n_a", "n_d", q_a.alias("q_a"), q_d.alias("q_d"),
                         (q_a - q_d).alias("dppl"),
                         F.when(q_a != 0, q_d / q_a).alias("disparate_impact"))
