"""Training sets and risk scores from the tables: laws that must hold on any data."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from tabml.operators import features, scaling


def test_any_number_of_levels_becomes_a_vector(spark):
    rows = spark.range(300).select("id", F.format_string("v%03d", "id").alias("c"))
    more = rows.union(spark.createDataFrame([(300, None), (301, "unseen")], "id long, c string"))
    encoded, (name,) = features.level_vectors(rows, more, ["c"])
    ones = {r.id: r[name].indices.tolist() for r in encoded.collect()}
    assert ones == {**{i: [i] for i in range(300)}, 300: [], 301: []}


def test_instances_follow_schedule_and_calls():
    monday = pd.Timestamp("2026-03-02 07:58")
    calls = {monday: 150, monday + pd.Timedelta(minutes=1): 290, monday + pd.Timedelta(minutes=9): 10}
    changes = list(scaling.capacity_changes(calls, monday, monday + pd.Timedelta(minutes=12), 70))
    # Grows with the calls, and shrinks to the scheduled bound once five minutes have passed.
    assert [(m.strftime("%H:%M"), n, a, b) for m, n, a, b in changes] == [("07:58", 150, 1, 3), ("07:59", 290, 3, 4), ("08:04", 0, 4, 3)]
