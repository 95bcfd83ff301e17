"""Exact quantiles by linear interpolation at position q * (n - 1), without one big task.

A whole column's quantile is an order statistic.  ``percentile_approx`` with
accuracy A finds, per key, a narrow bracket of values around each wanted rank.
One distributed pass then counts the values between the brackets and lists
those inside (about 4 n / A per wanted rank), from which the exact order
statistics are read off.  If a bracket misses its rank, the brackets are
widened and the pass is repeated.  ``approx=True`` returns the sketch's values
directly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 1_000_000


def _explode(agg: DataFrame, key: str, probs: Sequence[float]) -> DataFrame:
    qs = F.array(*[F.lit(float(q)) for q in probs])
    return agg.select(key, F.explode(F.arrays_zip(qs.alias("q"), F.col("_q").alias("quantile"))).alias("z")) \
        .select(key, F.col("z.q").alias("q"), F.col("z.quantile").alias("quantile"))


def value_brackets(vals: DataFrame, key: str, value: str, sizes: dict, wanted: dict, accuracy: int,
                   widen: int = 1) -> dict:
    """Per key, disjoint ranges of values in rising order that should hold the wanted ranks."""
    def shares(k, rank: int) -> tuple[float, float]:
        margin = widen * (2 * math.ceil(sizes[k] / accuracy) + 1)
        return (rank - margin) / sizes[k], (rank + margin + 1) / sizes[k]

    inner = sorted({p for k in wanted for r in wanted[k] for p in shares(k, r) if 0 < p < 1})
    sketch = {}
    if inner:
        approx = vals.groupBy(key).agg(F.percentile_approx(F.col(value), inner, accuracy).alias("b"))
        sketch = {row[key]: dict(zip(inner, row["b"])) for row in approx.collect()}
    brackets = {}
    for k in wanted:
        ranges = brackets[k] = []
        for r in wanted[k]:
            below, above = shares(k, r)
            lo = sketch[k][below] if below > 0 else -math.inf
            hi = sketch[k][above] if above < 1 else math.inf
            if ranges and lo <= ranges[-1][1]:
                ranges[-1] = (ranges[-1][0], max(hi, ranges[-1][1]))
            else:
                ranges.append((lo, hi))
    return brackets


def bracket_counts(vals: DataFrame, key: str, value: str, brackets: dict) -> DataFrame:
    """``key, passed, inside, n``: counts of each value inside a bracket, and of all values in each gap.

    ``passed`` is the number of brackets that end below the values; ``inside``
    is NULL for a gap.
    """
    v, passed, inside = F.col(value), F.lit(None), F.lit(None)
    for k, ranges in brackets.items():
        here = F.col(key).eqNullSafe(F.lit(k))
        passed = F.when(here, sum(((v > hi).cast("int") for _, hi in ranges), F.lit(0))).otherwise(passed)
        inside = F.when(here & reduce(or_, (v.between(lo, hi) for lo, hi in ranges)), v).otherwise(inside)
    return vals.groupBy(key, passed.alias("passed"), inside.alias("inside")).agg(F.count(F.lit(1)).alias("n"))


def order_statistics(counts: Iterable[tuple], ranks: Sequence[int]) -> dict | None:
    """The value of each of the rising 0-based ``ranks``, or None when one lies in a gap."""
    found, seen, open_ = {}, 0, list(ranks)
    for _, inside, n in sorted(counts, key=lambda c: (c[0], c[1] is not None, c[1] or 0.0)):
        seen += n
        while open_ and open_[0] < seen:
            if inside is None:
                return None
            found[open_.pop(0)] = inside
    return found


def exact_quantiles(long_df: DataFrame, key: str, value: str, probs: Sequence[float],
                    approx: bool = False, accuracy: int = ACCURACY) -> DataFrame:
    """Quantiles of ``value`` per ``key`` (a low-cardinality column such as a column name).

    Input is long: one row per (key, value); NULL and NaN values are ignored.
    Output: ``key, q, quantile``.
    """
    spark = long_df.sparkSession
    vals = long_df.select(key, F.col(value).cast("double").alias(value))
    vals = vals.where(F.col(value).isNotNull() & ~F.isnan(value))
    if approx:
        return _explode(vals.groupBy(key).agg(F.percentile_approx(F.col(value), list(probs), accuracy)
                                              .alias("_q")), key, probs)
    sizes = {r[key]: r["n"] for r in vals.groupBy(key).agg(F.count(F.lit(1)).alias("n")).collect()}
    wanted = {k: sorted({r for q in probs for r in (math.floor(q * (n - 1)), math.ceil(q * (n - 1)))})
              for k, n in sizes.items()}
    found, widen = {}, 1
    while missing := {k: ranks for k, ranks in wanted.items() if found.get(k) is None}:
        brackets = value_brackets(vals, key, value, sizes, missing, accuracy, widen)
        counts = {k: [] for k in missing}
        known = reduce(or_, (F.col(key).eqNullSafe(F.lit(k)) for k in missing))
        for row in bracket_counts(vals.where(known), key, value, brackets).collect():
            counts[row[key]].append((row["passed"], row["inside"], row["n"]))
        found |= {k: order_statistics(counts[k], ranks) for k, ranks in missing.items()}
        widen *= 16
    out = []
    for k, n in sizes.items():
        for q in probs:
            p = q * (n - 1)
            v_lo, v_hi = found[k][math.floor(p)], found[k][math.ceil(p)]
            out.append((k, float(q), v_lo + (p - math.floor(p)) * (v_hi - v_lo)))
    key_type = long_df.schema[key].dataType.simpleString()
    return spark.createDataFrame(out, f"{key} {key_type}, q double, quantile double")


def quantile_columns(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     key: str = "column_name", approx: bool = False) -> DataFrame:
    """Exact quantiles of several numeric columns: one row per column, one column per q.

    Result columns are named ``q_<index>`` in the order of ``probs``.
    """
    long_df = unpivot_numeric(df, columns, key=key)
    q = exact_quantiles(long_df, key, "value", probs, approx=approx)
    aggs = [F.max(F.when(F.col("q") == float(p), F.col("quantile"))).alias(f"q_{i}")
            for i, p in enumerate(probs)]
    return q.groupBy(key).agg(*aggs)


def unpivot_numeric(df: DataFrame, columns: Sequence[str], key: str = "column_name",
                    value: str = "value") -> DataFrame:
    """Long form ``(key, value double)`` of numeric columns; NaN becomes NULL."""
    from tabml.functions.columns import nan_to_null
    pairs = [F.struct(F.lit(c).alias(key), nan_to_null(c).alias(value)) for c in columns]
    return df.select(F.explode(F.array(*pairs)).alias("_p")).select(f"_p.{key}", f"_p.{value}")
