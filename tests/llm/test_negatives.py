"""Hard negatives against brute force, on vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tabml.llm import negatives, vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows):
    rows = [r for r in rows if r[1] and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    rows = {r[0]: r for r in sorted(rows, key=lambda r: (r[2], r[1]), reverse=True)}.values()
    whole = {r[0]: [math.floor(256 * float(np.float32(x))) for x in r[1]] for r in rows}
    out = set()
    for a, vector, label in rows:
        if a % 10:
            continue
        score = {b: max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(whole[a], whole[b])))) for b, v, _ in rows if b != a and len(v) == len(vector)}
        order = sorted(score, key=lambda b: (-score[b], b))
        labels = {r[0]: r[2] for r in rows}
        for p in [b for b in order if labels[b] == label][:5]:
            fit = [b for b in order if labels[b] != label and 30 * score[p] <= 100 * score[b] <= 90 * score[p]]
            out |= {(a, p, i + 1, b, score[p], score[b]) for i, b in enumerate(fit[:10])}
    return out


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAST_ROWS", 100)
    monkeypatch.setattr(vectors, "MOST_ROWS", 100)
    random = np.random.default_rng(5)
    rows = [(i, [float(x) for x in random.normal(size=6).astype(np.float32)], int(random.integers(0, 3))) for i in range(400)]
    rows += [(i, rows[7][1], i % 2) for i in range(400, 460)]  # copies
    rows += [(i, [0.0] * 6, i % 2) for i in range(460, 480)]
    rows += [(480, None, 1), (481, [1.0, None, 1.0], 1), (482, [math.nan] * 6, 1), (483, [math.inf] * 6, 1), (490, rows[3][1], None)]
    rows += [(500, [1.0, 2.0], 1), (501, [1.0, 1.0], 1), (502, [1.0, 0.5], 0), (503, [], 1)]
    rows += [(520, [1e30] * 7, 1), (521, [1e30] * 7, 1), (522, [3e-10] * 6 + [2.0], 0), (523, [1.5e12] * 7, 0)]
    rows += [rows[10], rows[10], (10, rows[11][1], -1)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as id", "2 as shard", "3 as score").repartition(3)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == expected(rows)


def test_nothing_to_mine(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
