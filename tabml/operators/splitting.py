"""Reproducible splits, folds and resampling.

Membership is a pure function of a key and a seed (a 64-bit hash), never of
partitioning or file order.  Exact sizes come from a global rank of the hash,
computed over sorted ranges by :func:`tabml.operators.ranking.row_numbers`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabml.functions.columns import hash_unit
from tabml.operators.ranking import row_numbers

SEED = "tabml-42"


def split_sizes(n: int, held_out: float = 0.3) -> dict:
    """70/15/15 sizes: held out = ceil(0.3 n), test = ceil(held out / 2)."""
    held = math.ceil(held_out * n - 1e-9)
    test = math.ceil(held / 2)
    return {"train": n - held, "validation": held - test, "test": test}


def _hash_rank(df: DataFrame, key: str, seed: str, partition_cols: Sequence[str] = (),
               name: str = "_rank") -> DataFrame:
    return row_numbers(df.withColumn("_u", hash_unit(seed, key)), ["_u", key], partition_cols, name).drop("_u")


def split_random(df: DataFrame, key: str, seed: str = SEED, held_out: float = 0.3) -> DataFrame:
    """Add ``split`` (train / validation / test) with exact 70/15/15 sizes."""
    n = df.count()
    sizes = split_sizes(n, held_out)
    ranked = _hash_rank(df, key, seed)
    t, v = sizes["train"], sizes["train"] + sizes["validation"]
    return ranked.withColumn("split", F.when(F.col("_rank") <= t, "train")
                             .when(F.col("_rank") <= v, "validation").otherwise("test")).drop("_rank")


def largest_remainder(class_sizes: dict, totals: dict) -> dict:
    """Quotas per class and split: totals times class share, rounded by largest remainder.

    Quotas of a class sum to its size and quotas of a split to its total.  Ties
    in remainder go to the class that sorts first.  This is a small transport
    problem on counts, solved on the driver over (classes x splits) numbers.
    """
    n = sum(class_sizes.values())
    splits = list(totals)
    classes = sorted(class_sizes, key=lambda c: (c is None, c if c is not None else ""))
    quota, rem = {}, []
    for c in classes:
        for s in splits:
            # Whole numbers, so equal remainders tie exactly.
            quota[(c, s)], left = divmod(totals[s] * class_sizes[c], n) if n else (0, 0)
            rem.append((left, c, s))
    row_left = {c: class_sizes[c] - sum(quota[(c, s)] for s in splits) for c in classes}
    col_left = {s: totals[s] - sum(quota[(c, s)] for c in classes) for s in splits}
    order = {c: i for i, c in enumerate(classes)}
    rem.sort(key=lambda r: (-r[0], order[r[1]], splits.index(r[2])))
    for _, c, s in rem:
        if row_left[c] > 0 and col_left[s] > 0:
            quota[(c, s)] += 1
            row_left[c] -= 1
            col_left[s] -= 1
    # Any unit still unplaced (remainders exhausted) goes where both sides allow.
    for c in classes:
        for s in splits:
            while row_left[c] > 0 and col_left[s] > 0:
                quota[(c, s)] += 1
                row_left[c] -= 1
                col_left[s] -= 1
    return quota


def split_stratified(df: DataFrame, key: str, class_col: str, seed: str = SEED,
                     held_out: float = 0.3) -> DataFrame:
    """Add ``split`` keeping each class's share in every split (largest-remainder quotas)."""
    class_sizes = {r[class_col]: r["n"] for r in
                   df.groupBy(class_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    totals = split_sizes(sum(class_sizes.values()), held_out)
    quota = largest_remainder(class_sizes, totals)
    cuts = [(c, quota[(c, "train")], quota[(c, "train")] + quota[(c, "validation")]) for c in class_sizes]
    cut_df = df.sparkSession.createDataFrame(
        cuts, f"{class_col} string, _t long, _v long")
    ranked = _hash_rank(df, key, seed, partition_cols=[class_col])
    # One cut row per class, known on the driver: broadcast only while the classes are few.
    cuts_side = F.broadcast(cut_df) if len(cuts) <= 10_000 else cut_df
    return (ranked.join(cuts_side, ranked[class_col].eqNullSafe(cut_df[class_col]))
            .drop(cut_df[class_col])
            .withColumn("split", F.when(F.col("_rank") <= F.col("_t"), "train")
                        .when(F.col("_rank") <= F.col("_v"), "validation").otherwise("test"))
            .drop("_rank", "_t", "_v"))


def split_ordered(df: DataFrame, order_col: str, train_fraction: float = 0.8, ties: Sequence[str] = ()) -> DataFrame:
    """First floor(f n) rows in order of ``order_col``, then ``ties``, are train, the rest validation."""
    n = df.count()
    cut = math.floor(train_fraction * n + 1e-9)
    ranked = row_numbers(df, [order_col, *ties], name="_rank")
    return ranked.withColumn("split", F.when(F.col("_rank") <= cut, "train").otherwise("validation")) \
        .drop("_rank")


def stratified_folds(df: DataFrame, key: str, class_col: str, k: int = 5, seed: str = SEED) -> DataFrame:
    """Add ``fold`` = (hash rank within class) mod k; fold sizes differ by at most one."""
    ranked = _hash_rank(df, key, seed, partition_cols=[class_col])
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


def oversample_minority(df: DataFrame, key: str, label_col: str, seed: str = SEED) -> DataFrame:
    """Copies so both classes of a binary label have equal size.

    Every minority row appears floor(M / m) times and M mod m of them, chosen by
    hash rank, once more; majority rows appear once.  Adds ``copy`` from 1.
    """
    sizes = {r[label_col]: r["n"] for r in df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return df.withColumn("copy", F.lit(1))
    ordered = sorted(sizes.items(), key=lambda kv: (kv[1], str(kv[0])))
    minority, m = ordered[0]
    big = ordered[-1][1]
    base, extra = divmod(big, m)
    minor = _hash_rank(df.where(F.col(label_col) == F.lit(minority)), key, seed)
    copies = F.lit(base) + F.when(F.col("_rank") <= extra, 1).otherwise(0)
    minor = minor.withColumn("copy", F.explode(F.sequence(F.lit(1), copies))).drop("_rank")
    major = df.where(F.col(label_col) != F.lit(minority)).withColumn("copy", F.lit(1))
    return major.unionByName(minor)


def class_weights(df: DataFrame, class_col: str) -> DataFrame:
    """Per class: size and weight n / (k * size), so classes weigh the same in training."""
    counts = df.groupBy(class_col).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy()
    # The window spans the per-class counts only: k rows.
    return counts.select(class_col, "rows",
                         (F.sum("rows").over(w) / (F.count(F.lit(1)).over(w) * F.col("rows"))).alias("weight"))
