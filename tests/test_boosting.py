"""Boosted trees: laws of the fits, on rows made up for the tests."""

from __future__ import annotations

import math
import pickle

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from tabml.operators import boosting
from tabml.operators.boosting import Booster, Model, Settings


@pytest.fixture(scope="module")
def rows(spark):
    random = np.random.default_rng(1)
    x = random.normal(size=(3000, 3))
    y = np.where(x[:, 0] > 0.3, 5.0, -2.0) * (x[:, 1] > 0) + x[:, 2] + random.normal(size=3000) * 0.3
    tier = np.digitize(y, [-1, 2])
    data = [(i, *(None if random.random() < 0.05 else float(v) for v in r), float(t), int(c), i % 4 == 0) for i, (r, t, c) in enumerate(zip(x, y, tier))]
    return spark.createDataFrame(data, "id long, a double, b double, c double, y double, tier int, v boolean").cache()


def same(a: Model, b: Model) -> bool:
    pairs = [(x, y) for s, t in zip(a.trees, b.trees) for x, y in zip(s, t)]
    return len(a.trees) == len(b.trees) and all((x.feature == y.feature).all() and (x.bin == y.bin).all() and (x.value == y.value).all() for x, y in pairs)


def test_spread_rows_give_the_same_trees(rows):
    settings = [Settings(depth=3, row_sampling=0.7, column_sampling=0.7), Settings(depth=5, rate=0.1, gamma=2.0, min_child_weight=6)]
    found = []
    for size in (10_000, 400):
        booster = Booster(rows, ["a", "b", "c"], "y", "id", "v", block_rows=size)
        trials = [booster.add(s) for s in settings]
        booster.grow(trials, 12)
        booster.grow(trials[:1], 3)
        booster.close()
        found.append(trials)
    assert [len(t.model.trees) for t in found[0]] == [15, 12]
    for one, other in zip(*found):
        assert same(one.model, other.model)
        assert one.history == pytest.approx(other.history)


def test_it_learns_and_its_history_is_the_loss(rows):
    trial = boosting.fit(rows, ["a", "b", "c"], "y", "id", Settings(rounds=40), "v")
    scored = trial.model.predict(rows.where("v"), ["y"])
    loss = scored.select(F.avg((F.col("scores")[0] - F.col("y")) ** 2)).first()[0]
    variance = rows.where("v").select(F.var_pop("y")).first()[0]
    assert trial.history[-1] == pytest.approx(loss) and loss < 0.2 * variance


def test_one_split_by_hand(spark):
    data = spark.createDataFrame([(1, 1.0, 0.0), (2, 2.0, 0.0), (3, 3.0, 6.0), (4, None, 6.0), (5, 9.0, None)], "id int, x double, y double")
    trial = boosting.fit(data, ["x"], "y", "id", Settings(rounds=1, depth=1, rate=1.0, l2=0.0))
    tree = trial.model.trees[0][0]
    # The mean is 3; missing values go with the large ones.
    assert (tree.feature[0], tree.missing_left[0], *tree.value[1:]) == (0, False, -3.0, 3.0)
    assert [r.scores[0] for r in trial.model.predict(data.orderBy("id"), ["id"]).collect()] == [0.0, 0.0, 6.0, 6.0, 6.0]
    none = boosting.fit(data, ["x"], "y", "id", Settings(rounds=1, depth=1, gamma=100.0)).model.trees[0][0]
    assert (none.feature == -1).all()


def test_training_ends_with_the_patience(spark):
    # Labels without any pattern: every further tree only fits the noise of the training rows.
    random = np.random.default_rng(3)
    noise = spark.createDataFrame([(i, float(random.normal()), float(random.normal()), i % 3 == 0) for i in range(600)], "id int, x double, y double, v boolean")
    booster = Booster(noise, ["x"], "y", "id", "v")
    trial = booster.add(Settings(patience=5, rate=0.5))
    booster.grow([trial], 200)
    assert len(trial.model.trees) == trial.best_round + 5 < 50
    kept = boosting.fit(noise, ["x"], "y", "id", Settings(patience=5, rate=0.5), "v")
    assert len(kept.model.trees) == trial.best_round


def test_classes(rows):
    share = max(r["count"] for r in rows.where("v").groupBy("tier").count().collect()) / rows.where("v").count()
    trial = boosting.fit(rows, ["a", "b", "c"], "tier", "id", Settings(rounds=20), "v", "softmax", 4)
    scored = trial.model.predict(rows.where("v"), ["tier"]).collect()
    assert all(math.isclose(sum(r.scores), 1) and len(r.scores) == 4 for r in scored)
    picked = [int(np.argmax(r.scores)) for r in scored]
    assert 3 not in picked  # no training row has that class
    assert np.mean([p == r.tier for p, r in zip(picked, scored)]) > share + 0.1
    binary = boosting.fit(rows.withColumn("up", (F.col("tier") == 2).cast("int")), ["a", "b", "c"], "up", "id", Settings(rounds=20), "v", "logistic")
    assert binary.history[-1] < 0.5 * binary.history[0]


def test_a_saved_model_scores_the_same(spark, rows, tmp_path):
    model = boosting.fit(rows, ["a", "b", "c"], "tier", "id", Settings(rounds=3, depth=4), None, "softmax", 3).model
    model.save(spark, str(tmp_path / "model"))
    again = Model.load(spark, str(tmp_path / "model"))
    assert same(model, again)
    assert model.predict(rows, ["id"]).exceptAll(again.predict(rows, ["id"])).count() == 0


def test_booster_names():
    named = Settings.named({"max_depth": 5, "eta": 0.2, "subsample": 0.8, "lambda": 2.0, "alpha": 1.0, "gamma": 4})
    assert named == Settings(depth=5, rate=0.2, row_sampling=0.8, l2=2.0, l1=1.0, gamma=4)
    with pytest.raises(ValueError, match="depth"):
        Settings.named({"depth": 3})


def test_no_labels(spark):
    with pytest.raises(ValueError):
        Booster(spark.createDataFrame([(1, 2.0, None)], "id int, x double, y double"), ["x"], "y", "id")


def test_one_sum_per_tree_reaches_the_driver(rows, monkeypatch):
    booster = Booster(rows, ["a", "b", "c"], "y", "id", block_rows=75)
    trial, sizes, collect = booster.add(Settings(depth=2)), [], RDD.collect
    monkeypatch.setattr(RDD, "collect", lambda self: sizes.append(len(found := collect(self))) or found)
    booster.growth.rows.sums([boosting.ask(trial, [boosting.Tree.stump(2)], [np.array([0])], True)], booster.growth.step)
    booster.close()
    assert sizes == [2]  # the gradients of its tree, and its loss


def test_no_trial_waits_for_a_deeper_one(rows, monkeypatch):
    booster, passes, sums = Booster(rows, ["a", "b", "c"], "y", "id", block_rows=1500), [], boosting.SpreadRows.sums
    monkeypatch.setattr(boosting.SpreadRows, "sums", lambda self, asks, step: passes.append(len(asks)) or sums(self, asks, step))
    trials = [booster.add(Settings(rounds=6, depth=1)), booster.add(Settings(rounds=2, depth=3))]
    booster.grow(trials)
    assert [len(t.model.trees) for t in trials] == [6, 2] and passes == [2] * 6
    passes.clear()
    more = [booster.add(Settings(rounds=n, depth=1)) for n in (3, 1, 2)]
    booster.grow(more, at_once=2)
    booster.close()
    assert [len(t.model.trees) for t in more] == [3, 1, 2] and passes == [2] * 3


def test_only_splits_reach_the_driver(rows, monkeypatch):
    booster = Booster(rows, ["a", "b", "c"], "y", "id", block_rows=1500)
    trial, sizes, collect = booster.add(Settings(rounds=2, depth=4)), [], RDD.collect
    monkeypatch.setattr(RDD, "collect", lambda self: sizes.append(len(pickle.dumps(found := collect(self)))) or found)
    booster.grow([trial])
    booster.close()
    # One node's sums over three columns of 64 bins would take 3,000 bytes.
    assert len(sizes) == 8 and max(sizes) < 2500
