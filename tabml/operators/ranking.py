"""Global ranks and running totals without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task.
Row numbers come from sorted ranges of bounded size instead.  For running totals rows get a bucket that is monotone in the sort order, each bucket is
counted (one small row per bucket), the cumulative offsets of the buckets are
summed on the driver and broadcast (their number is a parameter, so their size
is bounded), and rows are summed up inside their bucket only.  Bucket boundaries
come from ``percentile_approx``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.session import ensure_checkpoint_dir

DEFAULT_BUCKETS = 256
# Offset rows (partition keys x buckets) that may be broadcast; more are joined by a shuffle.
MAX_BROADCAST_OFFSETS = 200_000
# Rows of one sorted range.
RANGE_ROWS = 1_000_000


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner",
                   broadcast_right: bool = False) -> DataFrame:
    """Equi-join on ``cols`` where NULL matches NULL; keeps one copy of each key column."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    if broadcast_right:
        r = F.broadcast(r)
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def quantile_bucket(df: DataFrame, column: str, n_buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket by approximate quantile boundaries of ``column`` (monotone in it).

    Only ``n_buckets - 1`` boundary values reach the driver.  Rows with equal
    values always share a bucket, so ranks within a bucket stay exact.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    row = df.agg(F.percentile_approx(F.col(column).cast("double"), probs, 10_000).alias("b")).first()
    bounds = sorted(set(v for v in (row["b"] or []) if v is not None))
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    v = F.col(column).cast("double")
    return F.when(v.isNull(), F.lit(-1)).otherwise(F.size(F.filter(arr, lambda b: b < v)))


def spread(df: DataFrame, column: str, partition_cols: Sequence[str] = (),
           n_buckets: int = DEFAULT_BUCKETS) -> tuple[DataFrame, Column]:
    """``df`` and a bucket of ``column`` by approximate quantiles within ``partition_cols``.

    Buckets hold about as many rows each, however crowded the values are.  The
    rows come back with a helper column that the bucket reads.
    """
    parts = list(partition_cols)
    if not parts:
        return df, quantile_bucket(df, column, n_buckets)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.groupBy(*parts).agg(F.percentile_approx(F.col(column).cast("double"), probs, 10_000).alias("_bounds"))
    bucket = F.size(F.filter("_bounds", lambda b: b < F.col(column)))
    return join_null_safe(df, bounds, parts), bucket


def row_numbers(df: DataFrame, order_cols: Sequence, within: Sequence[str] = (), name: str = "row_no",
                range_rows: int = RANGE_ROWS) -> DataFrame:
    """Add ``name`` = 1-based row number in ``order_cols`` order, anew for each value of ``within`` (NULL is one).

    Rows are sorted in ranges of about ``range_rows``, so a task's share stays
    the same however large the table or one of its classes is.  A row's number
    is its place in its range plus the rows of earlier ranges, of which one
    count each reaches the driver.  ``order_cols`` must break every tie, or the order of
    equal rows is open.  The sorted rows are checkpointed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = [*within, *order_cols]
    ranges = max(1, -(-df.count() // range_rows))
    placed = df.repartitionByRange(ranges, *order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_place")).checkpoint()
    if ranges > 1:
        before, offsets = 0, []
        for r in placed.groupBy("_range").count().orderBy("_range").collect():
            offsets.append((r["_range"], before))
            before += r["count"]
        # One row per range: a bounded broadcast.
        placed = placed.join(F.broadcast(df.sparkSession.createDataFrame(offsets, "_range int, _before long")), "_range")
        place = F.col("_before") + F.col("_place")
    else:
        place = F.col("_place")
    ranked = placed.withColumn(name, place + 1)
    if within:
        firsts = ranked.groupBy(*within).agg(F.min(name).alias("_first"))
        ranked = join_null_safe(ranked, firsts, within).withColumn(name, F.col(name) - F.col("_first") + 1)
    return ranked.select(*df.columns, name)


def _offsets(totals: DataFrame, parts: list[str], sum_cols: list[str]) -> tuple[DataFrame, int]:
    """Cumulative totals of the buckets before each bucket, per partition key.

    The per-bucket totals are at most (partition keys x buckets) rows, so they
    are collected, summed up in order on the driver, and returned as a small
    DataFrame for a broadcast join.
    """
    rows = totals.collect()
    def key(r):
        return tuple(r[c] for c in parts)
    rows.sort(key=lambda r: (tuple((v is None, v) for v in key(r)), r["_bucket"]))
    out, running, last = [], {}, None
    for r in rows:
        k = key(r)
        if k != last:
            running = {c: 0 for c in sum_cols}
            last = k
        out.append((*k, r["_bucket"], *[running[c] for c in sum_cols]))
        for c in sum_cols:
            running[c] += r[c] or 0
    fields = [totals.schema[c] for c in parts]
    ddl = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + ["`_bucket` int"] +
                    [f"`_o_{c}` {totals.schema[c].dataType.simpleString()}" for c in sum_cols])
    return totals.sparkSession.createDataFrame(out, ddl), len(out)


def running_sums(df: DataFrame, order_cols: Sequence, bucket: Column, sum_cols: Sequence[str],
                 partition_cols: Sequence[str] = (), suffix: str = "_cum") -> DataFrame:
    """Inclusive running sums of ``sum_cols`` in ``order_cols`` order within ``partition_cols``.

    Bucket totals are small and broadcast; the running sum inside a bucket uses a partitioned window.
    """
    parts = list(partition_cols)
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy(*parts, "_bucket").agg(*[F.sum(c).alias(c) for c in sum_cols])
    offsets, n_offsets = _offsets(totals, parts, list(sum_cols))
    within = (Window.partitionBy(*parts, "_bucket").orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = join_null_safe(b, offsets, [*parts, "_bucket"], broadcast_right=n_offsets <= MAX_BROADCAST_OFFSETS)
    for c in sum_cols:
        out = out.withColumn(f"{c}{suffix}", F.col(f"_o_{c}") + F.sum(c).over(within))
    return out.drop("_bucket", *[f"_o_{c}" for c in sum_cols])
