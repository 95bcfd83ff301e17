"""Shapley values of boosted trees against all coalitions, on rows made up for the tests."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from tabml.operators import boosting, explain
from tabml.operators.boosting import Settings


def fitted(spark, width: int):
    random = np.random.default_rng(width)
    x = np.round(random.normal(size=(800, width)), 2)
    y = x[:, 0] * x[:, 1] + np.abs(x[:, 2]) + x[:, -1] + random.normal(size=800) * 0.1
    names = [f"f{i}" for i in range(width)]
    data = [(i, *(None if random.random() < 0.1 else float(v) for v in r), float(t)) for i, (r, t) in enumerate(zip(x, y))]
    rows = spark.createDataFrame(data, ", ".join(["id long", *(f"{n} double" for n in names), "y double"]))
    return rows, boosting.fit(rows, names, "y", "id", Settings(rounds=15, depth=6)).model


def test_eight_features_equal_all_coalitions(spark):
    rows, model = fitted(spark, 8)
    baseline = {f: 0.1 * i if i != 3 else None for i, f in enumerate(model.features)}
    start = np.array([math.nan if baseline[f] is None else baseline[f] for f in model.features])
    found = explain.tree_shapley_values(model, rows.where("id < 12"), "id", baseline).collect()
    got = {(r.id, r.feature): r for r in found}
    for row in rows.where("id < 12").collect():
        own = np.array([math.nan if row[f] is None else row[f] for f in model.features])
        masks = np.array([[m >> i & 1 for i in range(8)] for m in range(256)], bool)
        scores = model.margins(model.bins(np.where(masks, own, start)))[:, 0]
        for i, f in enumerate(model.features):
            others = [j for j in range(8) if j != i]
            value = 0.0
            for size in range(8):
                weight = math.factorial(size) * math.factorial(7 - size) / math.factorial(8)
                for chosen in combinations(others, size):
                    mask = sum(1 << j for j in chosen)
                    value += weight * (scores[mask | 1 << i] - scores[mask])
            assert got[row.id, f].shap_value == pytest.approx(value, abs=1e-9)


def test_thirty_features_add_up(spark):
    rows, model = fitted(spark, 30)
    found = explain.tree_shapley_values(model, rows, "id", {f: 0.0 for f in model.features}).collect()
    parts: dict[int, float] = {}
    for r in found:
        parts[r.id] = parts.get(r.id, 0.0) + r.shap_value
    assert len(parts) == 800 and len(found) == 24_000
    assert all(parts[r.id] == pytest.approx(r.prediction - r.baseline_prediction, abs=1e-9) for r in found)


def test_rows_of_one_task_are_spread(spark):
    rows, model = fitted(spark, 4)
    found = explain.tree_shapley_values(model, rows.coalesce(1), "id", {f: 0.0 for f in model.features})
    assert found.rdd.getNumPartitions() > 1
