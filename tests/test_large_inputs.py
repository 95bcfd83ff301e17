"""Inputs beyond the sizes where a cap or a collected column would show."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tabml.operators import features, neighbors, quantiles


def test_quantiles_collect_few_values(spark, monkeypatch):
    collected, count = [], quantiles.bracket_counts

    def counted(*args):
        rows = count(*args)
        collected.append(rows.count())
        return rows

    monkeypatch.setattr(quantiles, "bracket_counts", counted)
    rows = spark.range(300_000).select(F.lit("x").alias("k"), F.col("id").cast("double").alias("v"))
    found = quantiles.exact_quantiles(rows, "k", "v", [0.0, 0.25, 0.5, 0.75, 1.0]).collect()
    assert [r.quantile for r in found] == [0.0, 74999.75, 149999.5, 224999.25, 299999.0]
    assert sum(collected) < 1000


def test_missed_brackets_are_widened(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "value_brackets", lambda *args, find=quantiles.value_brackets: (
        {k: [(-2.0, -1.0)] for k in args[4]} if args[6] == 1 else find(*args)))
    rows = spark.range(101).select(F.lit("x").alias("k"), F.col("id").cast("double").alias("v"))
    assert [r.quantile for r in quantiles.exact_quantiles(rows, "k", "v", [0.5]).collect()] == [50.0]


def test_one_hot_takes_any_number_of_levels(spark):
    n = 1500
    rows = spark.range(n).select("id", F.format_string("v%05d", "id").alias("c"))
    row = features.one_hot_long(rows, "id", ["c"]).agg(
        F.count("*").alias("cells"), F.sum("value").alias("ones"), F.min("feature").alias("first")).first()
    assert (row.cells, row.ones, row.first) == (n * (n - 1), n - 1, "c_v00001")


def test_neighbours_of_a_far_query_are_found(spark):
    points = spark.createDataFrame([(i, float(i)) for i in range(4)], "p long, x double")
    queries = spark.createDataFrame([(1, 0.2), (2, 2.0**41), (3, float("inf"))], "q long, x double")
    found = neighbors.knn(queries, points, "q", "p", ["x"], 2).collect()
    assert sorted((r.q, r["rank"], r.p) for r in found) == [(1, 1, 0), (1, 2, 1), (2, 1, 3), (2, 2, 2)]
