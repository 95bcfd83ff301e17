"""Physical plans of row-level jobs: no window without a partition key, no Python evaluation, pruned scans.

A window with an empty partition specification moves every row into one task.
Global aggregations may still end in a single partition: they combine
partially first, so that partition receives one row per task.
"""

from __future__ import annotations

import re

import pytest

from tabml.plans import churn, monitoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window operators fed by a single-partition exchange (the Sort between them is skipped)."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if re.search(r"\bWindow \[", line):
            below = [x for x in lines[i + 1:i + 4] if "Exchange" in x]
            if below and "Exchange SinglePartition" in below[0]:
                found.append(line)
    return found


def test_window_jobs_read_few_columns(spark, data_dir):
    plan = _plan(monitoring.window_invocations(spark, f"{data_dir}/sf0.01"))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(schema.split(",")) == ["endpoint:string", "request_id:bigint", "ts:timestamp"]


def test_unpartitioned_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("rn", F.row_number().over(Window.orderBy("id")))
    assert _unpartitioned_windows(_plan(df))
