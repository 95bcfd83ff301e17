"""Tumbling-window metrics of request logs and instance samples, and alarm evaluation.

Windows are epoch-aligned and start-inclusive, so the same expressions serve
batch jobs and streaming aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.functions.columns import window_start


def status_class(status) -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s.between(400, 499), "4XX").when(s.between(500, 599), "5XX")


def invocations(df: DataFrame, seconds: int = 60, by: Sequence[str] = ("endpoint",)) -> DataFrame:
    """Requests and rate per second per group and window."""
    return (df.groupBy(*by, window_start("ts", seconds).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("invocations"))
            .withColumn("rate_per_second", F.col("invocations") / float(seconds)))


def errors(df: DataFrame, seconds: int = 60, by: Sequence[str] = ("endpoint",)) -> DataFrame:
    cls = status_class("status_code")
    return (df.groupBy(*by, window_start("ts", seconds).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("invocations"),
                 F.count_if(cls == "4XX").alias("errors_4xx"), F.count_if(cls == "5XX").alias("errors_5xx"))
            .withColumn("error_rate_5xx", F.col("errors_5xx") / F.col("invocations")))


def latency(df: DataFrame, seconds: int, value: str = "model_latency_ms",
            by: Sequence[str] = ("endpoint",)) -> DataFrame:
    """Exact p50, mean, p99 and max per window (linear interpolation).

    Each window is a bounded slice of time, so the exact percentile buffer holds
    one window's values only.
    """
    v = F.col(value)
    return (df.where(v.isNotNull())
            .groupBy(*by, window_start("ts", seconds).alias("window_start"))
            .agg(F.percentile(v, 0.5).alias("p50"), F.avg(v).alias("mean"),
                 F.percentile(v, 0.99).alias("p99"), F.max(v).alias("max"))
            .withColumn("p99_seconds", F.col("p99") / 1000.0))


def latency_approx(df: DataFrame, seconds: int, value: str = "model_latency_ms",
                   by: Sequence[str] = ("endpoint",), accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p99 per window; rank error at most n / accuracy."""
    v = F.col(value)
    return (df.where(v.isNotNull())
            .groupBy(*by, window_start("ts", seconds).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(v, [0.5, 0.99], accuracy).alias("_q"))
            .select(*by, "window_start", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")))


def utilization(samples: DataFrame, seconds: int = 60, by: Sequence[str] = ("endpoint",),
                high: float = 80.0, low: float = 20.0) -> DataFrame:
    """Mean CPU and memory per window with upgrade and downsize hints."""
    out = (samples.groupBy(*by, window_start("ts", seconds).alias("window_start"))
           .agg(F.avg("cpu_util").alias("cpu_mean"), F.avg("mem_util").alias("mem_mean")))
    cpu, mem = F.col("cpu_mean"), F.col("mem_mean")
    return out.withColumn("upgrade", F.coalesce(cpu > high, F.lit(False)) | F.coalesce(mem > high, F.lit(False))) \
        .withColumn("downsize", F.coalesce(cpu < low, F.lit(False)) & F.coalesce(mem < low, F.lit(False)))


@dataclass(frozen=True)
class Alarm:
    """A threshold alarm over fixed periods: ALARM when the last ``periods`` all breach."""
    name: str
    periods: int
    empty_breaches: bool


# Alarm presets of the endpoint dashboard: name, evaluation periods, and
# whether a period without data counts as breaching.
ALARMS = [
    Alarm("high_latency", 2, False),
    Alarm("high_errors", 1, False),
    Alarm("high_cpu", 2, False),
    Alarm("high_memory", 2, False),
    Alarm("zero_traffic", 3, True),
]
# Alarms of a blue/green rollout and of step scaling, per endpoint and variant.
VARIANT_ALARMS = [
    Alarm("variant_latency", 2, False),
    Alarm("high_load", 2, False),
]
LATENCY_P99_MS = 1000.0
VARIANT_P99_MS = 500.0
CALLS_PER_INSTANCE_MINUTE = 100
ERRORS_5XX = 50
CPU_MEAN = 80.0
MEMORY_MEAN = 85.0


def period_grid(keys: DataFrame, start: str, end: str, seconds: int) -> DataFrame:
    """Every period start in [start, end) for each key row (periods with no data included)."""
    step = F.expr(f"INTERVAL {int(seconds)} SECONDS")
    last = F.to_timestamp(F.lit(end)) - step
    return keys.select("*", F.explode(F.sequence(F.to_timestamp(F.lit(start)), last, step)).alias("period_start"))


def alarm_breaches(requests: DataFrame, samples: DataFrame, start: str, end: str,
                   seconds: int = 300) -> DataFrame:
    """Breach flag per alarm, endpoint and period of the grid (long form)."""
    req = (requests.groupBy("endpoint", window_start("ts", seconds).alias("period_start"))
           .agg(F.count(F.lit(1)).alias("calls"),
                F.percentile(F.col("model_latency_ms"), 0.99).alias("p99"),
                F.count_if(F.col("status_code").between(500, 599)).alias("e5xx")))
    met = (samples.groupBy("endpoint", window_start("ts", seconds).alias("period_start"))
           .agg(F.avg("cpu_util").alias("cpu"), F.avg("mem_util").alias("mem")))
    endpoints = requests.select("endpoint").union(samples.select("endpoint")).distinct()
    grid = period_grid(endpoints, start, end, seconds)
    full = (grid.join(req, ["endpoint", "period_start"], "left")
            .join(met, ["endpoint", "period_start"], "left"))
    return breach_flags(full)


def breach_flags(full: DataFrame) -> DataFrame:
    """Long ``(alarm, endpoint, period_start, value, breach)`` from per-period inputs on the grid.

    Input columns: calls, p99, e5xx, cpu, mem (NULL where the period had no data).
    A period with nothing to measure has value NULL and doesn't breach, except
    that no data at all means zero calls.
    """
    measured = [("high_latency", F.col("p99"), LATENCY_P99_MS), ("high_errors", F.col("e5xx"), ERRORS_5XX),
                ("high_cpu", F.col("cpu"), CPU_MEAN), ("high_memory", F.col("mem"), MEMORY_MEAN)]
    calls = F.coalesce(F.col("calls"), F.lit(0))
    flags = [flag(name, value, value > limit) for name, value, limit in measured]
    return full.select("endpoint", "period_start",
                       F.explode(F.array(*flags, flag("zero_traffic", calls, calls < 1))).alias("f")).select(
        "f.alarm", "endpoint", "period_start", "f.value", "f.breach")


def flag(alarm: str, value: Column, breach: Column) -> Column:
    """One alarm's value and breach in a period; an unknown comparison is no breach."""
    return F.struct(F.lit(alarm).alias("alarm"), value.cast("double").alias("value"),
                    F.coalesce(breach, F.lit(False)).alias("breach"))


def alarm_states(breaches: DataFrame, alarms: Sequence[Alarm] = tuple(ALARMS),
                 keys: Sequence[str] = ("endpoint",)) -> DataFrame:
    """ALARM or OK per alarm, key and period: ALARM when the last N periods all breach.

    The window is partitioned by alarm and key over the period grid, whose
    size is set by the time range, not by the traffic.
    """
    n_expr = None
    for a in alarms:
        cond = F.col("alarm") == a.name
        n_expr = F.when(cond, F.lit(a.periods)) if n_expr is None else n_expr.when(cond, F.lit(a.periods))
    w = Window.partitionBy("alarm", *keys).orderBy("period_start")
    max_n = max(a.periods for a in alarms)
    # Breach flags of the previous periods, newest first; periods before the grid don't breach.
    prev = [F.coalesce(F.lag("breach", i).over(w), F.lit(False)) for i in range(1, max_n)]
    all_breach = F.col("breach")
    for i, p in enumerate(prev, start=1):
        all_breach = all_breach & (p | (n_expr <= i))
    return breaches.withColumn("state", F.when(all_breach, "ALARM").otherwise("OK"))


def state_changes(states: DataFrame, first_previous: str = "OK") -> DataFrame:
    """Rows whose state differs from the previous period's (the first is compared with ``first_previous``)."""
    w = Window.partitionBy("alarm", "endpoint").orderBy("period_start")
    prev = F.coalesce(F.lag("state").over(w), F.lit(first_previous))
    return (states.withColumn("_prev", prev).where(F.col("state") != F.col("_prev"))
            .select("alarm", "endpoint", "period_start", "state"))


def variant_breaches(requests: DataFrame, start: str, end: str) -> DataFrame:
    """Breach flag of the variant alarms per endpoint, variant and period of their grids (long form).

    Latency is judged over 300 seconds, load (calls per serving instance) over 60.
    """
    keys = ["endpoint", "variant"]
    # One row per endpoint and variant.
    served = requests.groupBy(*keys).agg(F.count_distinct("instance_id").alias("instances"))

    def on_grid(seconds: int, measure: Column) -> DataFrame:
        found = requests.groupBy(*keys, window_start("ts", seconds).alias("period_start")).agg(measure.alias("m"))
        return period_grid(served, start, end, seconds).join(found, [*keys, "period_start"], "left")

    load = F.coalesce(F.col("m") / F.col("instances"), F.lit(0.0))
    latency = on_grid(300, F.percentile(F.col("model_latency_ms"), 0.99)).withColumn(
        "f", flag("variant_latency", F.col("m"), F.col("m") > VARIANT_P99_MS))
    calls = on_grid(60, F.count(F.lit(1))).withColumn("f", flag("high_load", load, load > CALLS_PER_INSTANCE_MINUTE))
    columns = ["f.alarm", *keys, "period_start", "f.value", "f.breach"]
    return latency.select(*columns).unionByName(calls.select(*columns))
