"""Streams over arriving files: a restart goes on where the last run stopped."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabml.streaming import jobs

REQUEST = "request_id long, endpoint string, ts timestamp, model_latency_ms double, status_code int"
SAMPLE = "instance_id string, endpoint string, ts timestamp, cpu_util double, mem_util double"


def arrive(spark, folder: str, rows: list[tuple], schema: str):
    """Made-up rows with a minute of 2026-03-02 in the place of the timestamp, as one more file of the folder."""
    at = [f.split()[0] for f in schema.split(", ")].index("ts")
    raw = spark.createDataFrame([(*r[:at], 60 * r[at], *r[at + 1:]) for r in rows], schema.replace("ts timestamp", "ts long"))
    out = raw.withColumn("ts", F.timestamp_seconds(F.col("ts") + 1772409600))
    out.coalesce(1).write.mode("append").parquet(folder)
    return out.schema


def test_alarm_changes_are_written_once(spark, tmp_path):
    reqs, mets, clock, out, ckpt = (str(tmp_path / n) for n in ("requests", "samples", "clock", "changes", "checkpoint"))
    requests, samples = [(1, "a", 1, 5.0, 200), (1, "a", 1, 5.0, 200)], [("i", "a", 1, 10.0, 10.0)]
    schemas = arrive(spark, reqs, requests, REQUEST), arrive(spark, mets, samples, SAMPLE)

    def changes_until(time: str) -> list[tuple]:
        """All changes after the clock has passed ``time`` by the allowed lateness."""
        jobs.tick(spark, clock, f"2026-03-05 {time}")
        jobs.stream_alarms(spark, reqs, schemas[0], mets, schemas[1], clock, out, ckpt, "2026-03-02 00:00:00")
        rows = spark.read.parquet(out).select("alarm", "endpoint", F.date_format("period_start", "mm"), "state")
        return sorted(map(tuple, rows.collect()))

    silent = ("zero_traffic", "a", "15", "ALARM")
    assert changes_until("00:15:00") == []
    assert changes_until("00:20:00") == [silent]  # three silent periods, though nothing arrived
    assert changes_until("00:23:20") == [silent]  # no further whole period
    arrive(spark, reqs, [(2, "a", 31, 5.0, 200), (3, "b", 31, 5.0, 200), (4, None, 31, 5.0, 200)], REQUEST)
    arrive(spark, mets, [("i", "a", 31, 90.0, 10.0), ("i", "a", 36, 90.0, 10.0)], SAMPLE)
    expected = [("high_cpu", "a", "35", "ALARM"), silent, ("zero_traffic", "a", "30", "OK"),
                ("zero_traffic", "b", "10", "ALARM"), ("zero_traffic", "b", "30", "OK")]
    assert changes_until("00:40:00") == expected
    assert changes_until("00:40:00") == expected
    # State is kept by period and by alarm, never by request.
    kept = {r.operatorName for r in spark.read.format("state-metadata").load(ckpt).collect()}
    assert kept == {"stateStoreSave", "transformWithStateInPandasExec"}


def test_sums_of_a_period(spark):
    latencies = [float(i * i) for i in range(150)] + [None]
    rows = spark.createDataFrame([(i, v, 500 + i) for i, v in enumerate(latencies)], "request_id long, model_latency_ms double, status_code int")
    requests = rows.unionByName(rows).agg(F.collect_set(F.struct("*")).alias("requests"))
    sample = "array(named_struct('cpu_util', 1D, 'mem_util', double(null)), named_struct('cpu_util', 2D, 'mem_util', double(null)))"
    [found] = jobs.period_sums(requests.selectExpr("*", f"{sample} AS samples", "'a' AS endpoint", "now() AS period_start")).collect()
    assert (found.calls, found.e5xx, found.cpu, found.mem) == (151, 100, 1.5, None)
    assert abs(found.p99 - rows.agg(F.percentile("model_latency_ms", 0.99)).first()[0]) < 1e-9


def test_counts_go_on_after_a_restart(spark, tmp_path):
    source, sink, ckpt = (str(tmp_path / n) for n in ("requests", "counts", "checkpoint"))
    for rows in ([(1, "a", 1, 5.0, 200), (2, "a", 1, 5.0, 200)], [(2, "a", 1, 5.0, 200), (3, "a", 1, 5.0, 200), (4, "a", 2, None, 500)]):
        jobs.stream_invocations(spark, source, arrive(spark, source, rows, REQUEST), sink, ckpt)
    found = jobs.read_invocations(spark, sink).select(F.minute("window_start"), "invocations").collect()
    assert sorted(map(tuple, found)) == [(1, 3), (2, 1)]


def test_only_new_sales_are_read(spark, tmp_path):
    source, out, ckpt, counts = (str(tmp_path / n) for n in ("sales", "kept", "checkpoint", "counts"))
    names = ["price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "yr_built", "yr_renovated", "zipcode"]
    schema = ", ".join(f"{n} string" for n in names)
    for prices in (["100000", "n/a"], ["200000"]):
        rows = spark.createDataFrame([(p, "2", "1", "900", "0", "1990", "0", "01234") for p in prices], schema)
        rows.coalesce(1).write.mode("append").parquet(source)
        jobs.incremental_etl(spark, source, rows.schema, out, ckpt, counts)
    assert sorted(r.sale_price for r in spark.read.parquet(out).collect()) == [100000.0, 200000.0]
    assert sorted((r.rows_read, r.rows_kept) for r in spark.read.parquet(counts).collect()) == [(1, 1), (2, 1)]
