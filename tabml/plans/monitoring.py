"""Endpoint monitoring jobs over captured traffic and instance samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.functions.columns import hash_unit, window_start
from tabml.operators import scaling, sequence, windows
from tabml.operators.joins import broadcast_if_small
from tabml.operators.quantiles import exact_quantiles
from tabml.operators.ranking import join_null_safe
from tabml.plans import traffic
from tabml.session import ensure_checkpoint_dir, run_dir
from tabml.sources.tables import read_table

GRID_START = "2026-03-02 00:00:00"
GRID_END = "2026-03-16 00:00:00"
# Traffic weights of the blue/green variants of churn-rt-prod.
VARIANT_WEIGHTS = {"blue": 0.9, "green": 0.1}
COLD_GAP_SECONDS = 600
CALLS_PER_INSTANCE = 70
MIN_INSTANCES, MAX_INSTANCES = 1, 4
HOURS_IN_RANGE = 336
CAPTURE_SEED = "capture-1"
# Captured requests per file, at most about.
CAPTURE_FILE_ROWS = 200_000
ROUTE_SEED = "route-1"


def samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instance samples with repeated samples once (copies share instance and minute)."""
    # Copies are identical rows, so a distinct over the sampled columns removes them with a hash aggregation.
    return read_table(spark, base_dir, "instance_metrics").distinct()


def dedupe_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.requests(spark, base_dir)


def window_invocations(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.invocations(traffic.requests(spark, base_dir, ["endpoint", "ts"]), 60)


def window_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.errors(traffic.requests(spark, base_dir, ["endpoint", "ts", "status_code"]), 60)


def window_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    req = traffic.requests(spark, base_dir, ["endpoint", "ts", "model_latency_ms"])
    parts = [windows.latency(req, s).withColumn("period_s", F.lit(s)) for s in (60, 300)]
    return parts[0].unionByName(parts[1]).select(
        "endpoint", "period_s", "window_start", "p50", "mean", "p99", "max", "p99_seconds")


def latency_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.latency_approx(traffic.requests(spark, base_dir, ["endpoint", "ts", "model_latency_ms"]), 3600)


def window_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.utilization(samples(spark, base_dir), 60)


def log_latency_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean latency per 5-minute bin, newest first."""
    req = traffic.requests(spark, base_dir, ["ts", "model_latency_ms"]).where(F.col("model_latency_ms").isNotNull())
    return (req.groupBy(window_start("ts", 300).alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("count"), F.avg("model_latency_ms").alias("mean_latency"))
            .orderBy(F.col("bin_start").desc()))


def log_error_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    req = traffic.requests(spark, base_dir, ["status_code"])
    return (req.select(windows.status_class("status_code").alias("error_type"))
            .where(F.col("error_type").isNotNull())
            .groupBy("error_type").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), "error_type"))


def alarm_state_table(spark: SparkSession, base_dir: str) -> DataFrame:
    req = traffic.requests(spark, base_dir, ["endpoint", "ts", "model_latency_ms", "status_code"])
    breaches = windows.alarm_breaches(req, samples(spark, base_dir),
                                      GRID_START, GRID_END, 300)
    return windows.alarm_states(breaches)


def evaluate_alarms(spark: SparkSession, base_dir: str) -> DataFrame:
    return (alarm_state_table(spark, base_dir).where(F.col("state") == "ALARM")
            .select("alarm", "endpoint", "period_start"))


def alarm_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value and state of every endpoint alarm in every period, for charts of alarm bands."""
    return alarm_state_table(spark, base_dir).select("alarm", "endpoint", "period_start", "value", "state")


def variant_alarms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latency and load alarms per model variant, as a rollout and step scaling watch them."""
    req = traffic.requests(spark, base_dir, ["endpoint", "variant", "instance_id", "ts", "model_latency_ms"])
    breaches = windows.variant_breaches(req, GRID_START, GRID_END)
    states = windows.alarm_states(breaches, windows.VARIANT_ALARMS, ["endpoint", "variant"])
    return states.select("alarm", "endpoint", "variant", "period_start", "value", "state")


def alarm_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the alarm stream: one row per state change."""
    return windows.state_changes(alarm_state_table(spark, base_dir))


def compare_canary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Green against blue on churn-rt-prod: latency, 5XX rate, utilisation and throughput."""
    req = (traffic.requests(spark, base_dir, ["endpoint", "variant", "model_latency_ms", "status_code"])
           .where(F.col("endpoint") == "churn-rt-prod"))
    weight = F.when(F.col("variant") == "blue", VARIANT_WEIGHTS["blue"]).when(
        F.col("variant") == "green", VARIANT_WEIGHTS["green"])
    per = req.groupBy("variant").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("status_code").between(500, 599)).alias("e5xx"))
    p99 = exact_quantiles(req.select("variant", "model_latency_ms"), "variant", "model_latency_ms", [0.99])
    per = per.join(p99.select("variant", F.col("quantile").alias("p99")), "variant", "left")
    per = per.select("variant", "p99", (F.col("e5xx") / F.col("calls")).alias("rate_5xx"),
                     (F.col("calls") / weight).alias("throughput"))
    util = (samples(spark, base_dir).where(F.col("endpoint") == "churn-rt-prod")
            .groupBy("variant").agg(F.avg("cpu_util").alias("cpu_mean"), F.avg("mem_util").alias("mem_mean")))
    both = per.join(util, "variant", "left")

    def of(variant, column):
        return F.max(F.when(F.col("variant") == variant, F.col(column)))
    # One row per variant in, one row out: the two variants side by side.
    out = both.agg(*[of("green", c).alias(c) for c in ("p99", "rate_5xx", "cpu_mean", "mem_mean", "throughput")],
                   of("blue", "p99").alias("blue_p99"), of("blue", "throughput").alias("blue_throughput"))
    passed = ((F.col("p99") < 150) & (F.col("p99") < 1.5 * F.col("blue_p99")) & (F.col("rate_5xx") < 0.01)
              & (F.col("cpu_mean") < 80) & (F.col("mem_mean") < 85)
              & (F.col("throughput") > 0.9 * F.col("blue_throughput")))
    return out.select("p99", "blue_p99", "rate_5xx", "cpu_mean", "mem_mean", "throughput", "blue_throughput",
                      F.coalesce(passed, F.lit(False)).alias("passed"))


def cold_warm_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cold calls (first of an instance, or after an idle gap) against warm calls, per endpoint.

    The previous call of each instance comes from a scan partitioned by
    (instance, hour) with a carry-in per hour, so a busy instance is split
    across many tasks.
    """
    req = (traffic.requests(spark, base_dir, ["endpoint", "instance_id", "ts", "model_latency_ms"])
           .withColumn("_hour", window_start("ts", 3600)))
    prev = sequence.carry_last(req, ["instance_id"], ["ts", "request_id"], "_hour", ["ts"],
                               include_current=False, suffix="_prev")
    gap = F.unix_micros("ts") - F.unix_micros("ts_prev")
    cold = F.col("ts_prev").isNull() | (gap > COLD_GAP_SECONDS * 1_000_000)
    lat = F.col("model_latency_ms")
    agg = prev.groupBy("endpoint").agg(
        F.count_if(cold).alias("cold_calls"), F.count_if(~cold).alias("warm_calls"),
        F.avg(F.when(cold, lat)).alias("cold_mean"), F.avg(F.when(~cold, lat)).alias("warm_mean"))
    return agg.withColumn("ratio", F.coalesce(F.try_divide(F.col("cold_mean"), F.col("warm_mean")), F.lit(0.0)))


def rank_instances(spark: SparkSession, base_dir: str, top: int = 5, max_p99_seconds: float = 1.0) -> DataFrame:
    req = traffic.requests(spark, base_dir, ["instance_type", "instance_id", "model_latency_ms"])
    per = req.groupBy("instance_type").agg(
        F.count(F.lit(1)).alias("calls"), (F.count_distinct("instance_id") * HOURS_IN_RANGE).alias("instance_hours"))
    # Latency quantiles over distinct values weighted by counts (see operators.quantiles).
    p99 = exact_quantiles(req.select("instance_type", "model_latency_ms"), "instance_type", "model_latency_ms", [0.99])
    per = per.join(p99.select("instance_type", (F.col("quantile") / 1000.0).alias("p99_seconds")),
                   "instance_type", "left")
    prices = read_table(spark, base_dir, "instance_prices").select("instance_type", "price_per_hour")
    # The price list is small by nature; its size is still checked before broadcasting.
    ranked = (per.join(broadcast_if_small(prices), "instance_type")
              .select("instance_type", "p99_seconds",
                      (F.col("calls") / F.col("instance_hours")).alias("throughput"),
                      (F.col("price_per_hour") * F.col("instance_hours") / F.col("calls") * 1000)
                      .alias("cost_per_1000"))
              .where(F.col("p99_seconds") <= max_p99_seconds))
    return (ranked.orderBy("cost_per_1000", "instance_type").limit(top)
            # A window over the five rows of the top-k only.
            .withColumn("rank", F.row_number().over(Window.orderBy("cost_per_1000", "instance_type")))
            .select("rank", "instance_type", "p99_seconds", "throughput", "cost_per_1000"))


def load_vs_capacity(spark: SparkSession, base_dir: str) -> DataFrame:
    req = traffic.requests(spark, base_dir, ["endpoint", "instance_id", "ts"])
    k = req.groupBy("endpoint").agg(F.count_distinct("instance_id").alias("k"))
    calls = req.groupBy("endpoint", window_start("ts", 60).alias("window_start")).agg(
        F.count(F.lit(1)).alias("calls"))
    load = F.col("calls") / F.col("k")
    needed = F.least(F.greatest(F.ceil(F.col("calls") / CALLS_PER_INSTANCE), F.lit(MIN_INSTANCES)),
                     F.lit(MAX_INSTANCES)).cast("int")
    return (calls.join(broadcast_if_small(k), "endpoint")
            .select("endpoint", "window_start", "calls", needed.alias("needed"), load.alias("load"),
                    F.when(load <= 100, 0).when(load <= 150, 1).otherwise(2).alias("step")))


def fill_forward_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL cpu and disk samples filled from the previous sample, else the next one."""
    s = samples(spark, base_dir).select("instance_id", "ts", "cpu_util", "disk_util") \
        .withColumn("_day", window_start("ts", 86400))
    fwd = sequence.carry_last(s, ["instance_id"], ["ts"], "_day", ["cpu_util", "disk_util"], suffix="_fwd")
    both = sequence.carry_last(fwd, ["instance_id"], ["ts"], "_day", ["cpu_util", "disk_util"],
                               reverse=True, suffix="_bwd")
    return both.select("instance_id", "ts",
                       F.coalesce("cpu_util_fwd", "cpu_util_bwd").alias("cpu_util"),
                       F.coalesce("disk_util_fwd", "disk_util_bwd").alias("disk_util"))


def capture_sample(spark: SparkSession, base_dir: str, percent: float = 100.0, capture: str = "both",
                   out_dir: str | None = None) -> DataFrame:
    """A reproducible percentage of requests with input, output or both, written as JSON lines.

    The selection value is a hash of the request id, so a smaller percentage
    keeps a subset of what a larger one keeps.
    """
    ensure_checkpoint_dir(spark)
    req = traffic.requests(spark, base_dir, ["ts", "endpoint", "variant", "payload", "response"])
    keep_in = capture in ("input", "both")
    keep_out = capture in ("output", "both")
    kept = req.where(hash_unit(CAPTURE_SEED, "request_id") < percent / 100.0).select(
        "request_id", "ts", "endpoint", "variant",
        (F.col("payload") if keep_in else F.lit(None).cast("string")).alias("captured_input"),
        (F.col("response") if keep_out else F.lit(None).cast("string")).alias("captured_output")).checkpoint()
    path = out_dir or run_dir(spark, "capture_sample")
    hourly = kept.withColumn("hour", F.date_format(window_start("ts", 3600), "yyyy-MM-dd-HH"))
    # Rows are clustered by the output folders, so that an hour has few files.  A busy endpoint's hour
    # is written by as many tasks as its rows fill files.
    sizes = hourly.groupBy("endpoint", "hour").agg(F.ceil(F.count("*") / CAPTURE_FILE_ROWS).alias("files"))
    sized = join_null_safe(hourly, broadcast_if_small(sizes), ["endpoint", "hour"])
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (sized.repartition(tasks, "endpoint", "hour", F.pmod(F.xxhash64("request_id"), F.col("files"))).drop("files")
     .write.mode("errorifexists").partitionBy("endpoint", "hour").json(path))
    return kept


def route_variants(spark: SparkSession, base_dir: str, weights: dict | None = None) -> DataFrame:
    """A variant per churn-rt-prod request by hash against cumulative weights."""
    weights = weights or VARIANT_WEIGHTS
    req = traffic.requests(spark, base_dir, ["endpoint"]).where(F.col("endpoint") == "churn-rt-prod")
    u = hash_unit(ROUTE_SEED, "request_id")
    total = float(sum(weights.values()))
    expr, cum = None, 0.0
    names = list(weights)
    for name in names[:-1]:
        cum += weights[name] / total
        expr = F.when(u < cum, name) if expr is None else expr.when(u < cum, name)
    last = F.lit(names[-1])
    return req.select("request_id", (expr.otherwise(last) if expr is not None else last).alias("variant"))


def scaling_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes of instance count that the scaling policies would have made for the captured traffic."""
    req = traffic.requests(spark, base_dir, ["endpoint", "variant", "ts"])
    return scaling.replay(req, ["endpoint", "variant"], GRID_START, GRID_END, CALLS_PER_INSTANCE)
