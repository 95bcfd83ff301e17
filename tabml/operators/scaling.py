"""Replay of scaling policies over captured traffic."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.functions.columns import window_start

# Bounds of the instance count before any scheduled action, and the actions of
# working days: hour (UTC) and the bounds from then on.
FIRST_BOUNDS = (1, 4)
SCHEDULE = {8: (3, 4), 20: (1, 2)}
# Seconds since the last change before the count may grow or shrink again.
GROW_WAIT, SHRINK_WAIT = 60, 300


def capacity_changes(calls: dict[pd.Timestamp, int], start: pd.Timestamp, end: pd.Timestamp,
                     per_instance: int) -> Iterator[tuple[pd.Timestamp, int, int, int]]:
    """``minute, calls, old, new`` for each minute that ends with another instance count than the one before."""
    capacity, (low, high), changed = FIRST_BOUNDS[0], FIRST_BOUNDS, None
    for minute in pd.date_range(start, end, freq="min", inclusive="left"):
        before, n = capacity, calls.get(minute, 0)
        if minute.minute == 0 and minute.dayofweek < 5:
            low, high = SCHEDULE.get(minute.hour, (low, high))
        if not low <= capacity <= high:
            capacity, changed = min(max(capacity, low), high), minute
        wanted = min(max(math.ceil(n / per_instance), low), high)
        waited = math.inf if changed is None else (minute - changed).total_seconds()
        if (wanted > capacity and waited >= GROW_WAIT) or (wanted < capacity and waited >= SHRINK_WAIT):
            capacity, changed = wanted, minute
        if capacity != before:
            yield minute, n, before, capacity


def replay(requests: DataFrame, keys: Sequence[str], start: str, end: str, per_instance: int) -> DataFrame:
    """Changes of instance count per key under scheduled bounds and a target of calls per instance and minute.

    Calls are counted per minute first, so the state of one key passes over a
    row per minute of the time range, however busy the key is.
    """
    minutes = requests.groupBy(*keys, window_start("ts", 60).alias("minute")).agg(F.count(F.lit(1)).alias("requests"))
    minutes = minutes.withColumn("minute", F.unix_timestamp("minute"))
    first, last = pd.Timestamp(start), pd.Timestamp(end)

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        calls = dict(zip(pd.to_datetime(rows["minute"], unit="s"), rows["requests"]))
        changes = [(*key, int(m.timestamp()), n, old, new)
                   for m, n, old, new in capacity_changes(calls, first, last, per_instance)]
        return pd.DataFrame(changes, columns=[*keys, "minute", "requests", "old_capacity", "new_capacity"])

    types = [f"`{k}` {requests.schema[k].dataType.simpleString()}" for k in keys]
    schema = ", ".join([*types, "minute long, requests long, old_capacity int, new_capacity int"])
    return minutes.groupBy(*keys).applyInPandas(run, schema).withColumn("minute", F.timestamp_seconds("minute"))
