"""Streaming jobs over folders of arriving files.

Each job reads a folder as a file stream, keeps its progress in a checkpoint
folder, and can be stopped and restarted: files already committed are not read
again.  ``trigger(availableNow=True)`` processes what has arrived and stops,
which suits scheduled runs; ``max_files`` splits the backlog into several
micro-batches.  Aggregations use update mode plus ``foreachBatch``: each batch
appends the changed rows with its batch id, and readers take the newest row per
key, so state stays bounded by the watermark while results stay exact.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle, TimerValues
from pyspark.sql.types import StructType

from tabml.operators import windows
from tabml.operators.joins import broadcast_if_small
from tabml.plans import drift as drift_plan
from tabml.plans import housing as housing_plan
from tabml.plans import scoring as scoring_plan

log = logging.getLogger(__name__)

LATENESS = "3 days"


def _source(spark: SparkSession, path: str, schema: StructType, max_files: int | None, fmt: str = "parquet"):
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _distinct_requests(stream: DataFrame) -> DataFrame:
    """Repeated deliveries dropped; state is kept only within the allowed lateness."""
    return stream.withWatermark("ts", LATENESS).dropDuplicatesWithinWatermark(["request_id"])


def newest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of an update-mode sink reduced to the newest version per key."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")


def _append_batches(path: str):
    """Each micro-batch into its own folder, overwritten if the batch is replayed after a failure."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


# -- jobs ---------------------------------------------------------------------------

def stream_dedupe(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                  max_files: int | None = None) -> None:
    """Captured requests without repeated deliveries, appended to Parquet (exactly once)."""
    out = _distinct_requests(_source(spark, source, schema, max_files))
    _run(out.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def stream_invocations(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                       max_files: int | None = None) -> None:
    """Per-minute request counts per endpoint, updated as traffic arrives."""
    reqs = _distinct_requests(_source(spark, source, schema, max_files))
    counts = (reqs.groupBy("endpoint", F.window("ts", "60 seconds").alias("w"))
              .agg(F.count(F.lit(1)).alias("invocations"))
              .select("endpoint", F.col("w.start").alias("window_start"), "invocations"))
    _run(counts.writeStream.outputMode("update").foreachBatch(_append_batches(sink)), checkpoint)


def read_invocations(spark: SparkSession, sink: str) -> DataFrame:
    rows = newest_per_key(spark.read.parquet(sink).drop("batch"), ["endpoint", "window_start"])
    return rows.withColumn("rate_per_second", F.col("invocations") / 60.0)


def stream_score(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                 max_files: int | None = None) -> None:
    """House-price payload lines scored as they arrive, appended to a file sink."""
    reqs = _distinct_requests(_source(spark, source, schema, max_files))
    house = reqs.where(F.col("endpoint") == "houseprice-rt-prod")
    scored = scoring_plan.score_house_lines(house)
    _run(scored.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def stream_monitor(spark: SparkSession, source: str, schema: StructType, baseline: DataFrame, sink: str,
                   checkpoint: str, start: str, max_files: int | None = None) -> None:
    """Hourly counts behind the constraint checks, joined with static baseline constraints."""
    reqs = _distinct_requests(_source(spark, source, schema, max_files))
    reqs = reqs.where(F.col("ts") >= F.to_timestamp(F.lit(start)))
    cons = drift_plan.constraints_from(baseline)
    known = (drift_plan._field_rows(baseline).where(F.col("cat").isNotNull())
             .select("field", "cat").distinct().withColumn("_known", F.lit(True)))
    rows = drift_plan._field_rows(reqs)
    is_cat = F.col("field").isin(*drift_plan.CATEGORICAL_FIELDS)
    missing = F.when(is_cat, F.col("cat").isNull()).otherwise(F.col("num").isNull())
    tagged = (rows.join(F.broadcast(cons.select("field", "min", "max")), "field")
              .join(broadcast_if_small(known), ["field", "cat"], "left"))
    agg = (tagged.groupBy(F.window("ts", "1 hour").alias("w"), "field").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~is_cat & F.col("num").isNotNull()
                   & ((F.col("num") < F.col("min")) | (F.col("num") > F.col("max")))).alias("range"),
        F.count_if(missing).alias("nulls"),
        F.count_if(is_cat & F.col("cat").isNotNull() & F.col("_known").isNull()).alias("unseen_category"))
        .select(F.col("w.start").alias("window_start"), "field", "rows", "range", "nulls", "unseen_category"))
    _run(agg.writeStream.outputMode("update").foreachBatch(_append_batches(sink)), checkpoint)


def read_monitor(spark: SparkSession, sink: str, baseline: DataFrame) -> DataFrame:
    """Violations per hour, field and kind from the monitor's sink."""
    counts = newest_per_key(spark.read.parquet(sink).drop("batch"), ["window_start", "field"])
    cons = drift_plan.constraints_from(baseline).select("field", F.col("completeness").alias("_base"))
    j = counts.join(F.broadcast(cons), "field")
    drop = (1 - F.col("nulls") / F.col("rows")) < F.col("_base") - drift_plan.COMPLETENESS_SLACK
    kinds = F.array(
        F.struct(F.lit("range").alias("kind"), F.col("range").alias("count"), (F.col("range") > 0).alias("hit")),
        F.struct(F.lit("completeness").alias("kind"), F.col("nulls").alias("count"), drop.alias("hit")),
        F.struct(F.lit("unseen_category").alias("kind"), F.col("unseen_category").alias("count"),
                 (F.col("unseen_category") > 0).alias("hit")))
    return (j.select("window_start", "field", F.explode(kinds).alias("k")).where("k.hit")
            .select("window_start", "field", "k.kind", F.col("k.count").cast("long").alias("count")))


def incremental_etl(spark: SparkSession, source: str, schema: StructType, out_dir: str, checkpoint: str,
                    counts_dir: str, max_files: int | None = None, fmt: str = "parquet") -> None:
    """The house-sale job on newly arrived files only, with per-batch retention counts.

    ``foreachBatch`` writes a batch's rows into the batch's own folder, then
    its counts; the checkpoint commits the batch only after both succeeded.  A
    failed batch is redone into the same folder, and a committed file is never
    read again.
    """
    raw = _source(spark, source, schema, max_files, fmt)

    def write(batch: DataFrame, batch_id: int) -> None:
        run_epoch = int(time.time())
        read_obs, kept_obs = Observation(), Observation()
        observed = batch.observe(read_obs, F.count(F.lit(1)).alias("n"))
        kept = housing_plan.transform_sales(observed, run_epoch).observe(kept_obs, F.count(F.lit(1)).alias("n"))
        # A replayed batch overwrites its own folder, so no row is written twice.
        kept.write.mode("overwrite").partitionBy(*housing_plan.PARTITION_KEYS).parquet(f"{out_dir}/batch={batch_id}")
        n_read, n_kept = read_obs.get["n"], kept_obs.get["n"]
        spark.createDataFrame([(batch_id, n_read, n_kept, n_read - n_kept, run_epoch)],
                              "batch_id long, rows_read long, rows_kept long, rows_dropped long, "
                              "processed_timestamp long").write.mode("overwrite").parquet(f"{counts_dir}/batch={batch_id}")

    _run(raw.writeStream.foreachBatch(write), checkpoint)


# -- alarms -------------------------------------------------------------------------

ALARM_PERIOD = 300
PARTITIONS = "spark.sql.shuffle.partitions"
#: Timers need this store; with a change log a batch stores what it changed, not whole files of the state.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
#: Partitions of the state on a small cluster.
STATE_PARTITIONS = 8


def state_partitions(spark: SparkSession) -> int:
    """As many as there are cores, or the session's setting if that is lower.

    Each batch stores every partition of every state, however few rows it has.
    """
    return min(int(spark.conf.get(PARTITIONS)), max(STATE_PARTITIONS, spark.sparkContext.defaultParallelism))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Settings that hold for queries started within."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def tick(spark: SparkSession, clock: str, at: str) -> None:
    """Note in the folder ``clock`` that all traffic before the time ``at`` has been laid down."""
    spark.sql("SELECT to_timestamp(?) AS ts", args=[at]).write.mode("append").parquet(clock)


class AlarmChanges(StatefulProcessor):
    """State changes of one alarm of one endpoint, from ``start`` (seconds) on, as its periods become final.

    Kept per alarm and endpoint: the next period, how many breaching periods
    precede it, and whether the alarm is on.  A timer at the end of the next
    period goes off also when nothing arrives, so silent periods count.
    """

    def __init__(self, start: int, alarms: Sequence[windows.Alarm]) -> None:
        self.start, self.alarms = start, {a.name: a for a in alarms}

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.progress = handle.getValueState("progress", "next long, run int, on boolean")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        breaches: dict[int, bool] = {}
        for batch in rows:
            breaches.update(zip(batch["period"].tolist(), batch["breach"].tolist()))
        if key[1] is not None:  # else ticks of the clock
            yield from self.advance(key, breaches, timerValues)

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self.advance(key, {}, timerValues)

    def advance(self, key: tuple, breaches: dict[int, bool], times: TimerValues) -> Iterator[pd.DataFrame]:
        """Judge all periods that are final by now; those without an entry in ``breaches`` had no data."""
        alarm = self.alarms[key[0]]
        at, run, on = self.progress.get() if self.progress.exists() else (self.start, 0, False)
        end = max(at, times.getCurrentWatermarkInMs() // 1000 // ALARM_PERIOD * ALARM_PERIOD)
        found = []
        for period in range(at, end, ALARM_PERIOD):
            run = run + 1 if breaches.get(period, alarm.empty_breaches) else 0
            if on != (run >= alarm.periods):
                on = not on
                found.append((*key, period, "ALARM" if on else "OK"))
        self.progress.update((end, run, on))
        self.handle.registerTimer((end + ALARM_PERIOD) * 1000)
        if found:
            yield pd.DataFrame(found, columns=["alarm", "endpoint", "period", "state"])

    def close(self) -> None:
        pass


def _distinct(key: str, *columns: str) -> F.Column:
    """The distinct rows of a group that have a ``key``, as structs."""
    return F.collect_set(F.when(F.col(key).isNotNull(), F.struct(key, *columns)))


def period_sums(periods: DataFrame) -> DataFrame:
    """What alarms look at, from the distinct ``requests`` and ``samples`` of each period."""
    def mean(name: str) -> F.Column:
        known = F.array_compact(F.col(f"samples.{name}"))
        return F.aggregate(known, F.lit(0.0), lambda total, x: total + x) / F.nullif(F.size(known), F.lit(0))

    known = periods.withColumn("_latency", F.sort_array(F.array_compact("requests.model_latency_ms")))
    # The 99th percentile lies between two neighbours in order.
    at = (F.size("_latency") - 1) * F.lit(0.99)
    low, high = F.get("_latency", F.floor(at).cast("int")), F.get("_latency", F.ceil(at).cast("int"))
    return known.select(
        "endpoint", "period_start", F.size("requests").alias("calls"),
        F.when(low == high, low).otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high).alias("p99"),
        F.size(F.filter("requests.status_code", lambda c: c.between(500, 599))).alias("e5xx"),
        mean("cpu_util").alias("cpu"), mean("mem_util").alias("mem"))


def stream_alarms(spark: SparkSession, requests_source: str, requests_schema: StructType, metrics_source: str,
                  metrics_schema: StructType, clock: str, sink: str, checkpoint: str, start: str,
                  max_files: int | None = None) -> None:
    """Append a row to ``sink`` each time an endpoint alarm changes state, silent periods included.

    Requests and instance samples are gathered per endpoint and period, and
    their sums go on once the period is final: when both sources, or the ticks
    in the folder ``clock``, are past it by the allowed lateness.  Then a small
    state per alarm and endpoint decides.  Every endpoint is judged from
    ``start`` on, where its alarms are off.  Rows without an endpoint are
    ignored.  The file sink and the checkpoint write each change once, also
    over restarts.
    """
    ticks = _source(spark, clock, StructType().add("ts", "timestamp"), None)
    # Ticks have no endpoint.  They stay in until the alarms are judged, since a filter would move ahead of the watermark.
    requests = _source(spark, requests_source, requests_schema, max_files).select(
        "request_id", "endpoint", "ts", "model_latency_ms", "status_code")
    samples = _source(spark, metrics_source, metrics_schema, max_files).select(
        "instance_id", "endpoint", "ts", "cpu_util", "mem_util")
    requests = requests.unionByName(ticks, allowMissingColumns=True).withWatermark("ts", LATENESS)
    samples = samples.unionByName(ticks, allowMissingColumns=True).withWatermark("ts", LATENESS)
    # Repeated deliveries are equal, so they meet in their period: state is kept by period, not by request.
    periods = (requests.unionByName(samples, allowMissingColumns=True)
               .groupBy("endpoint", F.window("ts", f"{ALARM_PERIOD} seconds").alias("w"))
               .agg(_distinct("request_id", "model_latency_ms", "status_code").alias("requests"),
                    _distinct("instance_id", "ts", "cpu_util", "mem_util").alias("samples"))
               # The last moment of the period: unlike its start, it is not late for the next operator.
               .withColumn("period_start", F.window_time("w")))
    period = F.floor(F.unix_seconds("period_start") / ALARM_PERIOD) * ALARM_PERIOD
    flags = windows.breach_flags(period_sums(periods)).select("alarm", "endpoint", "period_start", period.alias("period"), "breach")
    first = spark.sql("SELECT unix_timestamp(to_timestamp(?))", args=[start]).first()[0]
    changes = flags.groupBy("alarm", "endpoint").transformWithStateInPandas(
        AlarmChanges(first, windows.ALARMS), "alarm string, endpoint string, period long, state string", "append", "eventTime")
    out = changes.select("alarm", "endpoint", F.timestamp_seconds("period").alias("period_start"), "state")
    with settings(spark, {**STATE_STORE, PARTITIONS: str(state_partitions(spark))}):
        _run(out.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
