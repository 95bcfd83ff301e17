"""Nearest neighbours against brute force, on vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml.llm import neighbours, vectors
from tabml.llm.neighbours import Graph

SCHEMA = "vec_id long, embedding array<float>"


def unit(n: int, seed: int, width: int = 32) -> np.ndarray:
    made = np.random.default_rng(seed).normal(size=(n, width))
    return made / np.linalg.norm(made, axis=1)[:, None]


@pytest.mark.parametrize("n", [1, 2, 300, 9000])
def test_flat_arrays_keep_the_graph(n):
    graph = Graph(unit(n, 1))
    again = Graph.of(graph.unit, graph.flat())
    assert len(graph.layers) == len(again.layers) == (2 if n == 9000 else 1)
    assert all((a == b).all() for a, b in zip(graph.layers, again.layers))


def cosines(rows: dict[int, list[float]], query: int) -> list[tuple[float, int]]:
    a = np.array(rows[query], np.float64)
    out = []
    for i, b in rows.items():
        if i != query and len(b) == len(a):
            b = np.array(b, np.float64)
            out.append((-float(a @ b) / math.sqrt(a @ a) / math.sqrt(b @ b), i))
    return sorted((round(s, 12), i) for s, i in out)


def test_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAST_ROWS", 700)
    monkeypatch.setattr(vectors, "MOST_ROWS", 700)
    rows = {i: [float(x) for x in v] for i, v in enumerate(unit(2000, 2).astype(np.float32))}
    rows |= {i: rows[7] for i in range(2000, 2100)}  # copies, among them queries
    rows |= {3000 + i: [1.0, float(i)] for i in range(3)}
    rows |= {3050: [1.0, 2.0, 3.0], 3100: [2.0]}
    odd = [(4000, None), (4050, [0.0] * 32), (4100, [math.nan] * 32), (4101, [None, 1.0]), (4102, []), (None, rows[3]), (50, rows[50])]
    table = spark.createDataFrame([*rows.items(), *odd], SCHEMA).selectExpr("*", "1 as label", "1 as size", "2 as rank").repartition(4)
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    by_query: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        by_query.setdefault(r.query_id, []).append(r)
    assert set(by_query) == {i for i in rows if i % 50 == 0} - {3050, 3100}
    hits = total = 0
    for query, got in by_query.items():
        true = cosines(rows, query)
        score = {i: -s for s, i in true}
        assert [r["rank"] for r in got] == list(range(1, min(5, len(true)) + 1))
        assert all(abs(r.score - score[r.vec_id]) < 1e-9 for r in got)
        assert got == sorted(got, key=lambda r: (-r.score, r.vec_id))
        hits += len({r.vec_id for r in got} & {i for _, i in true[:5]})
        total += len(got)
    assert hits / total > 0.97
    assert [r.vec_id for r in by_query[2050]] == [7, 2000, 2001, 2002, 2003]


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert neighbours.nearest_neighbours(empty, F.col("vec_id") % 50 == 0).count() == 0
