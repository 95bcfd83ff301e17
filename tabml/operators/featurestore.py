"""Feature-store operations over an append-only history of feature records.

A record version is identified by (record id, event time); a later write of
the same version is a correction.  "Latest" and "as of a time" are queries
over the history, not a separate store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sanitize_names(df: DataFrame) -> DataFrame:
    """Lower-case column names with spaces and dots made '_'; a collision is an error."""
    names = [c.replace(" ", "_").replace(".", "_").lower() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after cleaning: {names}")
    return df.toDF(*names)


def feature_definitions(df: DataFrame) -> list[tuple[str, str]]:
    """(name, type) per column, derived from the schema: Integral, Fractional or String."""
    kinds = {"integer": "Integral", "long": "Integral", "short": "Integral", "byte": "Integral",
             "double": "Fractional", "float": "Fractional", "decimal": "Fractional"}
    return [(f.name, kinds.get(f.dataType.typeName(), "String")) for f in df.schema.fields]


def latest_versions(history: DataFrame, key: str, event_time: str, write_time: str,
                    features: Sequence[str], tombstone: str | None = None) -> DataFrame:
    """Newest version per key (greatest event time, then latest write); tombstoned keys drop.

    A single aggregation of ``max(struct(...))``: it combines map-side, so a key
    with millions of versions costs one row per map task in the shuffle.  The
    features come whole from the winning version; a NULL is not filled from
    older versions.
    """
    extra = [tombstone] if tombstone else []
    packed = F.struct(event_time, write_time, *extra, *features).alias("v")
    latest = history.groupBy(key).agg(F.max(packed).alias("v"))
    if tombstone:
        latest = latest.where(~F.col(f"v.{tombstone}"))
    return latest.select(key, f"v.{event_time}", f"v.{write_time}", *[f"v.{f}" for f in features])


def as_of_join(spine: DataFrame, history: DataFrame, spine_key: str, spine_time: str, key: str,
               event_time: str, write_time: str, features: Sequence[str], tombstone: str | None = None,
               bucket_seconds: int = 3600) -> DataFrame:
    """Attach to each spine row the newest version visible at its time.

    A version is visible at t when both its event time and its write time are
    at or before t; among visible versions the greatest (event time, write
    time) wins.  That is a running maximum over versions in the order they
    become visible.  The scan is partitioned by (key, time bucket) so a key
    that holds much of the spine is split over many tasks; the running maximum
    of earlier buckets enters each bucket as one carried row.

    Output: the spine columns plus ``feature_time`` and the features, all NULL
    when no version is visible or the visible one is a tombstone.
    """
    micros = bucket_seconds * 1_000_000
    extra = [tombstone] if tombstone else []
    vis = F.greatest(F.col(event_time), F.col(write_time))
    ord_type = F.struct(F.col(event_time).alias("event_time"), F.col(write_time).alias("write_time"),
                        *[F.col(c) for c in extra], *[F.col(f) for f in features])
    versions = history.select(F.col(key).alias("_k"), vis.alias("_t"), ord_type.alias("_ord"))
    versions = versions.withColumn("_b", F.floor(F.unix_micros("_t") / micros))
    spine_cols = spine.columns
    rows = spine.select(F.col(spine_key).alias("_k"), F.col(spine_time).alias("_t"),
                        F.struct(*[F.col(c) for c in spine_cols]).alias("_row"))
    rows = rows.withColumn("_b", F.floor(F.unix_micros("_t") / micros))
    null_ord = F.lit(None).cast(versions.schema["_ord"].dataType)
    null_row = F.lit(None).cast(rows.schema["_row"].dataType)

    # Carry-in per (key, bucket): max over versions of strictly earlier buckets.
    per_bucket = versions.groupBy("_k", "_b").agg(F.max("_ord").alias("_ord"))
    spine_buckets = rows.select("_k", "_b").distinct()
    earlier = Window.partitionBy("_k").orderBy("_b").rangeBetween(Window.unboundedPreceding, -1)
    carried = (per_bucket.withColumn("_kind", F.lit(0))
               .unionByName(spine_buckets.withColumn("_ord", null_ord).withColumn("_kind", F.lit(1)))
               .withColumn("_carry", F.max("_ord").over(earlier))
               .where((F.col("_kind") == 1) & F.col("_carry").isNotNull())
               .select("_k", "_b", F.timestamp_micros(F.col("_b") * micros).alias("_t"),
                       F.col("_carry").alias("_ord"), F.lit(0).alias("_kind"), null_row.alias("_row")))

    events = (carried
              .unionByName(versions.withColumn("_kind", F.lit(0)).withColumn("_row", null_row))
              .unionByName(rows.withColumn("_ord", null_ord).withColumn("_kind", F.lit(1))))
    within = (Window.partitionBy("_k", "_b").orderBy("_t", "_kind")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    best = events.withColumn("_best", F.max("_ord").over(within)).where(F.col("_kind") == 1)
    alive = F.col("_best").isNotNull()
    if tombstone:
        alive = alive & ~F.coalesce(F.col(f"_best.{tombstone}"), F.lit(False))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in spine_cols],
                       F.when(alive, F.col("_best.event_time")).alias("feature_time"),
                       *[F.when(alive, F.col(f"_best.{f}")).alias(f) for f in features])


def lookup_pairs(ids: DataFrame, id_col: str, latest: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """Current features of the given ids as (id, feature, text value) rows.

    Integers print without decimals and doubles in Spark's text form; an id
    without a record gets one row with feature and value NULL.
    """
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
                      for f in features])
    joined = ids.join(latest.withColumnRenamed(key, id_col), id_col, "left")
    has = F.col("_has")
    return (joined.withColumn("_has", F.col("event_time").isNotNull())
            .select(id_col, F.when(has, cells).otherwise(
                F.array(F.struct(F.lit(None).cast("string").alias("feature"),
                                 F.lit(None).cast("string").alias("value")))).alias("_c"))
            .select(id_col, F.explode("_c").alias("x")).select(id_col, "x.feature", "x.value"))


def record_ids(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``record_id``: rank by ``order_col`` as text, '0' for the smallest (no global window)."""
    from tabml.operators.ranking import row_numbers
    ranked = row_numbers(df, [order_col], name="_rn")
    return ranked.withColumn("record_id", (F.col("_rn") - 1).cast("string")).drop("_rn")
