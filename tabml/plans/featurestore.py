"""Feature-store jobs: ingest housing blocks, latest customer features, lookups, point-in-time joins."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators import featurestore as fs
from tabml.plans import traffic
from tabml.session import run_dir
from tabml.sources.tables import read_table

log = logging.getLogger(__name__)

FEATURES = ["tenure", "monthly_charges", "total_charges", "contract", "internet_service", "num_services",
            "support_tickets_30d"]
LOOKUP_FEATURES = ["tenure", "monthly_charges", "total_charges", "contract", "internet_service",
                   "num_services", "support_tickets_30d"]
INGEST_EVENT_TIME = "2026-03-02T00:00:00Z"


def history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feature_records")


def feature_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return fs.latest_versions(history(spark, base_dir), "record_id", "event_time", "write_time", FEATURES,
                              tombstone="is_deleted")


def feature_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    # Distinct callers: repeated deliveries need no separate removal here.
    ids = (read_table(spark, base_dir, "endpoint_requests").select("customer_id")
           .where(F.col("customer_id").isNotNull()).distinct())
    return fs.lookup_pairs(ids, "customer_id", feature_latest(spark, base_dir), "record_id", LOOKUP_FEATURES)


def point_in_time_join(spark: SparkSession, base_dir: str) -> DataFrame:
    spine = (traffic.requests(spark, base_dir, ["customer_id", "ts"]).where(F.col("customer_id").isNotNull())
             .select("request_id", "customer_id", "ts"))
    return fs.as_of_join(spine, history(spark, base_dir), "customer_id", "ts", "record_id",
                         "event_time", "write_time", FEATURES, tombstone="is_deleted")


def feature_group_ingest(spark: SparkSession, base_dir: str, event_time: str = INGEST_EVENT_TIME,
                         history_dir: str | None = None) -> DataFrame:
    """Housing blocks as feature records, appended to a history partitioned by event date."""
    blocks = fs.sanitize_names(read_table(spark, base_dir, "housing_blocks"))
    definitions = fs.feature_definitions(blocks)
    log.info("feature definitions: %s", definitions)
    records = fs.record_ids(blocks, "block_id").withColumn("event_time", F.lit(event_time))
    records = records.select("record_id", "event_time", *blocks.columns)
    path = history_dir or run_dir(spark, "feature_group_history")
    (records.withColumn("event_date", F.substring("event_time", 1, 10))
     .write.mode("append").partitionBy("event_date").parquet(path))
    return records
