"""Captured endpoint traffic: distinct requests, labels and the scored set of the churn models.

Copies of a request (repeated deliveries) are identical, so one row per
request id is kept.  Labels arrive later and may be corrected; the label with
the latest ``label_ts`` holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import parse_decimal
from tabml.functions.payloads import CHURN_FIELDS, csv_numbers, is_one_line, json_features, response_score
from tabml.session import ensure_checkpoint_dir, run_dir
from tabml.sources.tables import read_table

CHURN_ENDPOINTS = ["churn-rt-prod", "churn-srv-json"]
HOUSE_ENDPOINT = "houseprice-rt-prod"
BASELINE_END = "2026-03-09 00:00:00"
THRESHOLD = 0.5


def requests(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    """One row per request id (repeated deliveries are identical copies).

    With ``columns`` only those columns (and the id) are kept before the
    distinct: the dedupe becomes a hash aggregation on plain keys, and filters
    a caller adds on any of the columns are pushed below it into the scan, so
    only the rows and columns a job needs are shuffled.
    """
    table = read_table(spark, base_dir, "endpoint_requests")
    cols = ["request_id"] + [c for c in (columns or table.columns) if c != "request_id"]
    return table.select(*cols).distinct()


def final_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest label per request: ``request_id, actual, label_ts`` (an aggregation, map-side combined)."""
    gt = read_table(spark, base_dir, "ground_truth")
    return (gt.groupBy("request_id").agg(F.max(F.struct("label_ts", "actual")).alias("l"))
            .select("request_id", "l.actual", "l.label_ts"))


def scored_churn(spark: SparkSession, base_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """Labelled churn predictions: ``request_id, endpoint, ts, customer_id, score, y`` and the request's ``keep``.

    Status 200 with a one-line response; score from the response; y the final
    0/1 label.  Unlabelled requests are left out.
    """
    req = (requests(spark, base_dir, ["endpoint", "status_code", "response", "ts", "customer_id", *keep])
           .where(F.col("endpoint").isin(*CHURN_ENDPOINTS) & (F.col("status_code") == 200)
                  & F.col("response").isNotNull() & is_one_line("response"))
           .select("request_id", "endpoint", "ts", "customer_id", *keep,
                   response_score("endpoint", "response").alias("score"))
           .where(F.col("score").isNotNull()))
    labels = final_labels(spark, base_dir).where(F.col("actual").isin(0.0, 1.0))
    return req.join(labels.select("request_id", F.col("actual").cast("int").alias("y")), "request_id")


def churn_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric inputs of churn-rt-prod: status 200, one-line payload of five numbers.

    Adds ``period`` = baseline (before the cut-over day) or current.
    """
    req = (requests(spark, base_dir, ["endpoint", "status_code", "payload", "ts"])
           .where((F.col("endpoint") == "churn-rt-prod") & (F.col("status_code") == 200)
                  & is_one_line("payload"))
           .withColumn("_x", csv_numbers("payload", len(CHURN_FIELDS)))
           .where(F.col("_x").isNotNull()))
    return req.select("request_id", "ts", baseline_flag().alias("is_baseline"),
                      *[F.col("_x")[i].alias(f) for i, f in enumerate(CHURN_FIELDS)])


def churn_features(spark: SparkSession, base_dir: str, stored: bool = False) -> DataFrame:
    """Features of the one-line CSV and JSON churn requests: ``request_id, endpoint, x``.

    Payloads are parsed before repeated deliveries are dropped, so only their numbers are shuffled.
    ``stored`` keeps what was parsed, for callers that read the features more than once.
    """
    n = len(CHURN_FIELDS)
    asked = read_table(spark, base_dir, "endpoint_requests").where(
        F.col("endpoint").isin(*CHURN_ENDPOINTS) & is_one_line("payload"))
    x = F.coalesce(csv_numbers("payload", n), json_features("payload", n))
    # Exploding leaves out what doesn't parse; a filter would parse each payload a second time.
    parsed = asked.select("request_id", "endpoint", F.explode(F.array_compact(F.array(x))).alias("x"))
    if stored:
        path = run_dir(spark, "churn_features")
        parsed.write.parquet(path)
        parsed = spark.read.schema(parsed.schema).parquet(path)
    return parsed.distinct()


def labelled_churn_features(spark: SparkSession, base_dir: str, features: DataFrame | None = None) -> DataFrame:
    """Features and final 0/1 label of churn requests: ``x, label``, stored since training reads them more than once."""
    ensure_checkpoint_dir(spark)
    labels = final_labels(spark, base_dir).where(F.col("actual").isin(0.0, 1.0))
    features = churn_features(spark, base_dir) if features is None else features
    return features.join(labels, "request_id").select("x", F.col("actual").alias("label")).checkpoint()


def baseline_flag() -> F.Column:
    return F.col("ts") < F.to_timestamp(F.lit(BASELINE_END))


def house_predictions(spark: SparkSession, base_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """Labelled one-line price predictions: ``request_id, prediction, actual`` and the request's ``keep``."""
    req = (requests(spark, base_dir, ["endpoint", "status_code", "response", *keep])
           .where((F.col("endpoint") == HOUSE_ENDPOINT) & (F.col("status_code") == 200)
                  & F.col("response").isNotNull() & is_one_line("response"))
           .select("request_id", *keep, parse_decimal("response").alias("prediction"))
           .where(F.col("prediction").isNotNull()))
    return req.join(final_labels(spark, base_dir).select("request_id", "actual"), "request_id")
