"""Trained models: they learn, a saved model scores as before, and searches keep to their budget."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml.operators.boosting import Model
from tabml.plans import training


@pytest.fixture(scope="module")
def tables(data_dir) -> str:
    return f"{data_dir}/sf0.01"


def test_reloaded_model_scores_the_same(spark, data_dir, tmp_path):
    row = training.model_round_trip(spark, f"{data_dir}/sf0.001", str(tmp_path / "model")).first()
    assert row.rows > 0 and row.mismatches == 0


def test_epochs_of_the_network(spark, data_dir):
    rows = training.train_mlp_churn(spark, f"{data_dir}/sf0.001", epochs=2).collect()
    assert sorted((r.epoch, r.split) for r in rows) == [(e, s) for e in (1, 2) for s in ("train", "validation")]
    assert all(r.loss > 0 and 0 <= r.accuracy <= 1 for r in rows)


def test_regressor_beats_the_mean(spark, tables):
    [row] = training.train_gbt_regressor(spark, tables).collect()
    assert row.rounds == 100 and row.validation_rmse < 0.8 * row.constant_rmse
    assert row.validation_rows == 90 and row.train_rows == 420


def test_early_stopping_ends_after_its_patience(spark, tables):
    [row] = training.train_early_stopping(spark, tables).collect()
    assert row.stopping_round == min(row.best_round + 10, row.max_rounds)


def test_classifier_ranks_churners_first(spark, data_dir):
    [row] = training.train_gbt_classifier(spark, f"{data_dir}/sf0.1").collect()
    assert row.auc > 0.55 and row.validation_rows > 500


def test_price_tiers(spark, data_dir):
    rows = training.classify_price_tier(spark, f"{data_dir}/sf0.1").collect()
    assert len({(r.actual, r.predicted) for r in rows}) == 9
    actual = {r.actual: r.actual_rows for r in rows}
    assert all(sum(r.rows for r in rows if r.actual == a) == n for a, n in actual.items())
    total = sum(actual.values())
    assert total >= 1000 and sum(r.rows for r in rows if r.actual == r.predicted) > max(actual.values())


def test_search_returns_every_trial(spark, data_dir):
    rows = training.tune_gbt(spark, f"{data_dir}/sf0.001", trials=6).collect()
    assert sorted(r.trial for r in rows) == list(range(1, 7))
    assert [r.validation_rmse for r in rows if r.best] == [min(r.validation_rmse for r in rows)]


def test_search_by_budget(spark, tables):
    rows = training.tuning_trials_by_budget(spark, tables).collect()
    assert [(sum(r.rung == k for r in rows), n) for k, n in enumerate(training.RUNGS, 1)] == [(20, 50), (10, 100), (5, 200), (3, 300)]
    for rung in range(1, 5):
        own = sorted((r for r in rows if r.rung == rung), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
        assert own == sorted(own, key=lambda r: (r.validation_rmse, r.trial))
        assert {r.trial for r in own if r.promoted} == {r.trial for r in rows if r.rung == rung + 1}
        assert all(r.rounds_spent == r.rounds for r in own)
    assert len({(r.trial, r.max_depth, r.learning_rate, r.min_child_weight) for r in rows}) == 20


def test_only_a_good_model_is_registered(spark, tables, tmp_path):
    [bad] = training.train_evaluate_gate(spark, tables, 1.0, str(tmp_path / "none")).collect()
    assert not bad.passed and bad.registered_path is None and not (tmp_path / "none").exists()
    [good] = training.train_evaluate_gate(spark, tables, 1e9, str(tmp_path / "registry")).collect()
    frame = training.house_frame(spark, tables)
    model = Model.load(spark, good.registered_path)
    assert good.passed and training.rmse(model, frame.where(F.col("split") == "test")) == pytest.approx(good.test_rmse)


def test_importance_follows_the_attributions(spark, tables):
    rows = training.feature_importance(spark, tables).orderBy("rank").collect()
    assert sorted(r.feature for r in rows) == sorted(training.HOUSE_FEATURES)
    assert rows[0].feature == "median_income" and np.isclose(sum(r.share for r in rows), 1)


def test_every_line_has_a_prediction(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    found = training.batch_score_payloads(spark, tables).collect()
    requests = spark.read.parquet(f"{tables}/endpoint_requests.parquet").where("endpoint = 'houseprice-rt-prod'")
    lines = {r.request_id: len(r.payload.split("\n")) for r in requests.select("request_id", "payload").distinct().collect()}
    assert len(found) == sum(lines.values())
    assert {(r.request_id, r.line_no) for r in found} == {(i, k + 1) for i, n in lines.items() for k in range(n)}


def test_a_users_model_gives_probabilities(spark, data_dir):
    found = training.score_custom_model(spark, f"{data_dir}/sf0.001").collect()
    assert found and all(0 < r.churn_probability < 1 for r in found)
    assert len({r.churn_probability for r in found}) > 1


def test_synthetic_rows_balance_the_classes(spark, tables):
    found = training.smote(spark, tables).collect()
    customers = training.churn.customers(spark, tables).select(F.lower(F.trim("Churn")).alias("c")).where("c in ('yes', 'no')")
    sizes = dict(customers.groupBy("c").count().collect())
    assert len(found) == abs(sizes["yes"] - sizes["no"])
    assert {r.churn_class for r in found} == {min(sizes, key=sizes.get)}
    own = {r.customerID: r for r in training.churn.customers(spark, tables).collect()}
    for r in found:
        ends = sorted(x for x in (own[r.customerID].tenure, own[r.neighbour].tenure) if x is not None)
        assert r.customerID != r.neighbour
        assert len(ends) < 2 or ends[0] - 1e-9 <= r.tenure <= ends[1] + 1e-9


def test_payloads_are_parsed_before_copies_are_dropped(spark, data_dir):
    plan = training.score_custom_model(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("payload" in line for line in grouped)


def test_payloads_are_parsed_once_for_training_and_scoring(spark, data_dir):
    found = training.score_custom_model(spark, f"{data_dir}/sf0.001")
    assert found.inputFiles() and not any("endpoint_requests" in f for f in found.inputFiles())
