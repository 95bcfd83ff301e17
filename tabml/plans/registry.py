"""Training runs, their logs and the model-package registry as queries over event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.operators import gates
from tabml.sources.tables import read_table

# Metric patterns of the training logs.
LOG_METRICS = [
    ("train_loss", r"Train Loss: ([0-9.]+)"),
    ("val_loss", r"Val Loss: ([0-9.eE+-]+)"),
    ("val_accuracy", r"Val Acc: ([0-9.eE+-]+)"),
    ("train_rmse", r"train-rmse:([0-9.eE+-]+)"),
    ("validation_rmse", r"validation-rmse:([0-9.eE+-]+)"),
]
HYPERPARAMETERS = ["max_depth", "eta", "num_round", "subsample", "colsample_bytree", "min_child_weight"]
MINIMISED = ["validation:rmse"]
RMSE_GATE = 50000.0


def runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "training_runs")


def best_trial(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best completed trial per tuning job: smallest objective for RMSE, largest otherwise.

    One aggregation per job: the winner is the max of a struct whose first field
    is the signed objective, then the negated run id (smaller id wins ties).
    """
    r = runs(spark, base_dir).where(
        F.col("tuning_job").isNotNull() & (F.col("status") == "Completed")
        & F.col("objective_value").isNotNull() & ~F.isnan("objective_value"))
    signed = F.when(F.col("objective_metric").isin(*MINIMISED), -F.col("objective_value")).otherwise(
        F.col("objective_value"))
    best = r.groupBy("tuning_job").agg(
        F.max(F.struct(signed.alias("s"), (-F.col("run_id")).alias("neg_id"), "run_id", "objective_value"))
        .alias("b"), F.count(F.lit(1)).alias("trials"))
    return best.select("tuning_job", "b.run_id", "b.objective_value", "trials")


def latest_runs(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Newest k completed runs per model family (window per family, families are few)."""
    r = runs(spark, base_dir).where(F.col("status") == "Completed")
    w = Window.partitionBy("model_family").orderBy(F.col("created_ts").desc(), F.col("run_id").desc())
    return (r.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("model_family", F.col("rank").cast("int"), "run_id", "run_name", "created_ts"))


def quality_gate(spark: SparkSession, base_dir: str, threshold: float = RMSE_GATE) -> DataFrame:
    """Pass when the validation RMSE is below the threshold; NULL or NaN fails."""
    r = runs(spark, base_dir).where((F.col("status") == "Completed")
                                    & (F.col("objective_metric") == "validation:rmse"))
    metrics = r.select(F.col("run_id").alias("model"), F.lit("rmse").alias("metric"),
                       F.col("objective_value").alias("value"))
    verdict = gates.gate(metrics, [("rmse", "<", threshold)])
    return r.select("run_id", "objective_value").join(
        verdict.withColumnRenamed("model", "run_id"), "run_id")


def model_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version per package (order of creation in its group), current status, newest approved version."""
    ev = read_table(spark, base_dir, "model_package_events")
    created = ev.where(F.col("event_type") == "created").groupBy("package_group", "package_id").agg(
        F.min(F.struct("event_ts", "event_id")).alias("c"))
    version = F.row_number().over(Window.partitionBy("package_group").orderBy("c.event_ts", "c.event_id"))
    versions = created.select("package_group", "package_id", version.cast("int").alias("version"))
    status = ev.groupBy("package_id").agg(
        F.max(F.struct("event_ts", "event_id", "approval_status")).getField("approval_status").alias("status"))
    both = versions.join(status, "package_id", "left")
    latest = F.max(F.when(F.col("status") == "Approved", F.col("version"))).over(
        Window.partitionBy("package_group"))
    return both.select("package_group", "package_id", "version", "status",
                       latest.cast("int").alias("latest_approved"))


def extract_log_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric metrics pulled from log lines by pattern; non-numbers give no row."""
    logs = read_table(spark, base_dir, "training_log").select("run_id", "seq", "line").distinct()
    cells = F.array(*[
        F.struct(F.lit(name).alias("metric"),
                 F.regexp_extract(F.col("line"), pattern, 1).alias("raw")) for name, pattern in LOG_METRICS])
    out = logs.select("run_id", "seq", F.explode(cells).alias("m")).select("run_id", "seq", "m.metric", "m.raw")
    value = F.when(F.col("raw").rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
                   F.col("raw").cast("double"))
    return out.select("run_id", "seq", "metric", value.alias("value")).where(F.col("value").isNotNull())


def metrics_report_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per run and metric name: the six hyperparameters and the objective."""
    r = runs(spark, base_dir)
    cells = [F.struct(F.lit(f"hyperparameters.{h}").alias("name"),
                      F.col("hyperparameters").getField(h).cast("double").alias("value")) for h in HYPERPARAMETERS]
    cells.append(F.struct(F.lit("objective").alias("name"), F.col("objective_value").alias("value")))
    return r.select("run_id", F.explode(F.array(*cells)).alias("m")).select("run_id", "m.name", "m.value")


def newest_matching(runs_df: DataFrame, patterns: list[str], k: int = 5, status: str = "Completed") -> DataFrame:
    """Newest k runs with ``status`` whose name contains the first pattern that matches any run.

    Patterns are tried in order, as a registry listing filtered by name does;
    the match counts per pattern are one small aggregation, and the top k is a
    bounded ``orderBy().limit()`` (partial top-k per task, then a merge).
    """
    done = runs_df.where(F.col("status") == status)
    hits = done.select(F.explode(F.array(*[
        F.when(F.col("run_name").contains(p), F.lit(i)) for i, p in enumerate(patterns)])).alias("i")) \
        .where(F.col("i").isNotNull()).agg(F.min("i").alias("first")).first()
    if hits is None or hits["first"] is None:
        return done.limit(0).select("run_id", "run_name", "created_ts", F.lit(None).cast("int").alias("rank"))
    chosen = patterns[hits["first"]]
    top = done.where(F.col("run_name").contains(chosen)).orderBy(F.col("created_ts").desc(), F.col("run_id").desc()) \
        .limit(k).select("run_id", "run_name", "created_ts")
    # A window over the k rows of the top-k only.
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("created_ts").desc(), F.col("run_id").desc())).cast("int"))
