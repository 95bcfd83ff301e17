"""Ordered scans per key that stay parallel when one key holds much of the data.

A window partitioned only by a key puts all rows of a hot key (one instance,
one caller) into one task.  These helpers partition by ``(key, time bucket)``
instead and pass the state across buckets through a small per-bucket summary:
one row per key and bucket, scanned with a window of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def carry_last(df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], bucket_col: str,
               value_cols: Sequence[str], include_current: bool = True, reverse: bool = False,
               suffix: str = "_carried") -> DataFrame:
    """Add ``<v><suffix>``: the last non-NULL ``v`` at or before each row in key order.

    ``bucket_col`` must be non-decreasing in ``order_cols`` (for example the
    hour of the timestamp).  With ``include_current=False`` the row itself is
    not considered (a "previous value").  With ``reverse=True`` the scan runs
    from the end: the first non-NULL value at or after the row.
    """
    keys = list(key_cols)
    sort = [F.col(c).desc() for c in order_cols] if reverse else [F.col(c) for c in order_cols]
    bucket_sort = F.col(bucket_col).desc() if reverse else F.col(bucket_col)
    upper = Window.currentRow if include_current else -1
    within = (Window.partitionBy(*keys, bucket_col).orderBy(*sort)
              .rowsBetween(Window.unboundedPreceding, upper))

    pick = F.min if reverse else F.max
    summary = df.groupBy(*keys, bucket_col).agg(*[
        pick(F.when(F.col(v).isNotNull(), F.struct(*[F.col(c) for c in order_cols], F.col(v).alias("v"))))
        .getField("v").alias(f"_last_{v}") for v in value_cols])
    earlier = Window.partitionBy(*keys).orderBy(bucket_sort).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, bucket_col, *[
        F.last(f"_last_{v}", ignorenulls=True).over(earlier).alias(f"_in_{v}") for v in value_cols])

    out = df.join(carry, [*keys, bucket_col], "left")
    for v in value_cols:
        out = out.withColumn(f"{v}{suffix}",
                             F.coalesce(F.last(v, ignorenulls=True).over(within), F.col(f"_in_{v}")))
    return out.drop(*[f"_in_{v}" for v in value_cols])
