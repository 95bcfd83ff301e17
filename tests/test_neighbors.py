"""Nearest neighbours against brute force, on points made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tabml.operators import neighbors

POINTS = "p long, x double, y double"


def brute(queries, points, k, exclude_self=False):
    found = set()
    for q, *at in queries:
        far = sorted((float(np.sqrt((at[0] - x) ** 2 + (at[1] - y) ** 2)), p) for p, x, y in points if not (exclude_self and p == q))
        found |= {(q, p, i + 1) for i, (_, p) in enumerate(far[:k])}
    return found


def test_crowded_points(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "LEAST_SAMPLE", 400)
    random = np.random.default_rng(6)
    points = [(i, *map(float, random.normal(size=2) * 1e-6)) for i in range(2000)]  # crowded, all different
    points += [(i, 0.5, 0.5) for i in range(2000, 3500)]  # in one spot
    points += [(i, *map(float, random.normal(size=2) * 100)) for i in range(3500, 4000)]
    queries = [points[i] for i in range(0, 4000, 37)] + [(9000, 1e6, -1e6), (9001, 0.5, 0.5)]
    known, asked = spark.createDataFrame(points, POINTS).repartition(4), spark.createDataFrame(queries, "q long, x double, y double")
    for exclude_self in (False, True):
        found = neighbors.knn(asked, known, "q", "p", ["x", "y"], 4, exclude_self).collect()
        assert {(r.q, r.p, r["rank"]) for r in found} == brute(queries, points, 4, exclude_self) and len(found) == 4 * len(queries)


def test_regions_stay_small_where_points_crowd():
    random = np.random.default_rng(2)
    points = np.concatenate([random.normal(size=(20_000, 3)) * 1e-9, random.uniform(-1, 1, size=(20_000, 3))])
    tree = neighbors.Regions.of(points[::20], 32)
    _, region = tree.within(points, np.zeros(len(points)))
    assert np.bincount(region).max() < 3000
    row, _ = tree.within(points[::50], tree.reach(points[::50], 5))
    assert np.bincount(row).mean() < 10


def test_few_or_no_points(spark):
    asked = spark.createDataFrame([(1, 0.0, 0.0), (2, None, 1.0), (3, float("nan"), 1.0)], "q long, x double, y double")
    few = spark.createDataFrame([(5, 1.0, 1.0), (6, None, 1.0), (7, float("inf"), 0.0)], POINTS)
    assert [(r.q, r.p) for r in neighbors.knn(asked, few, "q", "p", ["x", "y"], 3).collect()] == [(1, 5)]
    assert neighbors.knn(asked, few.where("p < 0"), "q", "p", ["x", "y"], 3).count() == 0


def test_only_the_nearest_points_leave_a_region(spark):
    random = np.random.default_rng(4)
    points = [(i, float(x), 0) for i, x in enumerate(random.normal(size=3000))]
    known = spark.createDataFrame(points, "_pid long, _0 double, _region int").withColumn("_reach", F.lit(float("inf")))
    asked = known.where("_pid % 10 = 0").drop("_pid")
    found = neighbors.answers(asked, known, ["_0"], 3).collect()
    assert len(found) == 300 and {len(r._near) for r in found} == {3}
    assert all(r._near[0].distance == 0 for r in found)
