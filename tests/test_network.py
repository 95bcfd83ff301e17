"""The network: exact gradients, and training that learns and repeats, on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tabml.operators import network
from tabml.operators.network import Network


def test_gradients_are_slopes_of_the_loss():
    random = np.random.default_rng(1)
    x, y = random.normal(size=(20, 5)), random.integers(0, 3, 20).astype(float)
    made = Network.new([5, 7, 6, 3], 0.4, 2)
    made.layers = [(w, random.normal(size=b.shape)) for w, b in made.layers]  # no unit right at its bend

    def loss() -> float:
        p = made.forward(x, np.random.default_rng(9))[-1]
        return float(-np.log(p[np.arange(20), y.astype(int)]).sum())

    flat = [part for layer in made.layers for part in layer]
    for part, slope in zip(flat, made.gradients(x, y, np.random.default_rng(9))):
        for at in [tuple(random.integers(0, s) for s in part.shape) for _ in range(4)]:
            part[at] += 1e-6
            above = loss()
            part[at] -= 2e-6
            assert slope[at] == pytest.approx((above - loss()) / 2e-6, abs=1e-4)
            part[at] += 1e-6


def test_training_learns_and_repeats(spark, monkeypatch):
    random = np.random.default_rng(3)
    x = random.normal(size=(1500, 2))
    rows = [(i, r.tolist(), int(r[0] * r[1] > 0), i % 5 == 0) for i, r in enumerate(x)]
    table = spark.createDataFrame(rows, "id int, x array<double>, y int, v boolean")
    monkeypatch.setattr(network, "ROWS_PER_TASK", 400)
    found = [network.fit(table.repartition(n), "x", "y", "id", "v", epochs=4, batches=8, rate=0.02) for n in (2, 5)]
    assert found[0].history == found[1].history
    last = found[0].history[-1]
    assert last["split"] == "validation" and last["accuracy"] > 0.85
