"""Laws of jobs whose membership or output SQL cannot state exactly."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabml.operators import splitting
from tabml.plans import churn, housing, monitoring, training


def _sf(data_dir):
    return f"{data_dir}/sf0.01"


def test_split_random_sizes_and_stability(spark, data_dir):
    a = churn.split_random(spark, _sf(data_dir))
    n = a.count()
    sizes = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    assert sizes == splitting.split_sizes(n)
    b = churn.split_random(spark, _sf(data_dir)).repartition(3)
    assert a.exceptAll(b).count() == 0 and a.select("customerID").distinct().count() == n


def test_split_stratified_quotas(spark, data_dir):
    parts = churn.split_stratified(spark, _sf(data_dir))
    per = {(r["churn_class"], r["split"]): r["count"] for r in parts.groupBy("churn_class", "split").count().collect()}
    classes = {c for c, _ in per}
    sizes = {c: sum(v for (k, _), v in per.items() if k == c) for c in classes}
    totals = splitting.split_sizes(sum(sizes.values()))
    quota = splitting.largest_remainder(sizes, totals)
    for (c, s), v in per.items():
        assert v == quota[(c, s)]


def test_largest_remainder_sums():
    q = splitting.largest_remainder({"yes": 7, "no": 13, None: 1}, splitting.split_sizes(21))
    assert sum(v for (c, _), v in q.items() if c == "yes") == 7
    assert sum(v for (_, s), v in q.items() if s == "test") == splitting.split_sizes(21)["test"]


def test_kfold_balanced(spark, data_dir):
    folds = churn.stratified_kfold(spark, _sf(data_dir))
    spread = folds.groupBy("churn_class", "fold").count().groupBy("churn_class").agg(
        F.min("count").alias("lo"), F.max("count").alias("hi"))
    for r in spread.collect():
        assert r["hi"] - r["lo"] <= 1


def test_rebalance_equal_classes(spark, data_dir):
    out = churn.rebalance_classes(spark, _sf(data_dir))
    sizes = [r["count"] for r in out.groupBy("label").count().collect()]
    assert len(sizes) == 2 and sizes[0] == sizes[1]


def test_split_ordered_cut(spark, data_dir):
    out = housing.split_ordered(spark, _sf(data_dir)).collect()
    ids = sorted(r["block_id"] for r in out)
    train = {r["block_id"] for r in out if r["split"] == "train"}
    cut = math.floor(0.8 * len(ids))
    assert train == set(ids[:cut])


def test_route_variants_share(spark, data_dir):
    out = monitoring.route_variants(spark, _sf(data_dir))
    n = out.count()
    green = out.where(F.col("variant") == "green").count()
    assert abs(green / n - 0.1) <= 3 * math.sqrt(0.1 * 0.9 / n)
    all_blue = monitoring.route_variants(spark, _sf(data_dir), {"blue": 1.0, "green": 0.0})
    assert all_blue.where(F.col("variant") == "green").count() == 0


def test_capture_sample_nested(spark, data_dir):
    small = monitoring.capture_sample(spark, _sf(data_dir), percent=10)
    large = monitoring.capture_sample(spark, _sf(data_dir), percent=50)
    assert small.select("request_id").exceptAll(large.select("request_id")).count() == 0
    assert monitoring.capture_sample(spark, _sf(data_dir), percent=0).count() == 0


def test_impute_knn_matches_brute_force(spark, data_dir):
    import pandas as pd
    blocks = pd.read_parquet(f"{_sf(data_dir)}/housing_blocks.parquet")
    dims = ["total_rooms", "households", "population"]
    z = blocks[["block_id", "total_bedrooms"] + dims].copy()
    for d in dims:
        z[d] = (z[d] - z[d].mean()) / z[d].std(ddof=0)
    complete = z[z["total_bedrooms"].notna()]
    want = {}
    queries = z[z["total_bedrooms"].isna()]
    for qid, qvals in zip(queries["block_id"].tolist(), queries[dims].values):
        dist = ((complete[dims] - qvals) ** 2).sum(axis=1) ** 0.5
        nearest = complete.assign(dist=dist).sort_values(["dist", "block_id"]).head(5)
        want[int(qid)] = nearest["total_bedrooms"].mean()
    got = {r["block_id"]: r["total_bedrooms"] for r in housing.impute_knn(spark, _sf(data_dir))
           .where("filled").collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9)


def test_shapley_values_add_up(spark, data_dir):
    phi = training.shap_values(spark, _sf(data_dir))
    sums = phi.groupBy("block_id").agg(F.sum("shap_value").alias("s"), F.first("prediction").alias("p"),
                                      F.first("baseline_prediction").alias("b"))
    worst = sums.select(F.max(F.abs(F.col("s") - (F.col("p") - F.col("b")))).alias("w")).first()["w"]
    # Prices are around 1e5: additivity holds to floating-point rounding.
    assert worst < 1e-3


def test_model_round_trip_scores_same(spark, data_dir):
    r = training.model_round_trip(spark, _sf(data_dir)).first()
    assert r["rows"] > 0 and r["mismatches"] == 0


def test_clip_is_idempotent(spark, data_dir):
    from tabml.operators.cleaning import clip_columns
    once = churn.clip_charges(spark, _sf(data_dir))
    twice = clip_columns(once, churn.CHARGE_BOUNDS)
    assert once.exceptAll(twice).count() == 0


def test_impute_mean_is_idempotent(spark, data_dir):
    from tabml.operators.cleaning import impute_mean
    once = churn.impute_mean(spark, _sf(data_dir))
    twice = impute_mean(once, churn.NUMERIC)
    assert once.exceptAll(twice).count() == 0


def test_latency_quantiles_within_rank_error(spark, data_dir):
    import pandas as pd
    req = pd.read_parquet(f"{_sf(data_dir)}/endpoint_requests.parquet").drop_duplicates("request_id")
    req = req[req["model_latency_ms"].notna()]
    req["w"] = req["ts"].dt.floor("h").dt.tz_localize(None)
    got = {(r["endpoint"], pd.Timestamp(r["window_start"])): r
           for r in monitoring.latency_quantiles_approx(spark, _sf(data_dir)).collect()}
    for (ep, w), g in req.groupby(["endpoint", "w"]):
        vals = sorted(g["model_latency_ms"])
        n = len(vals)
        row = got[(ep, w)]
        assert row["n"] == n
        for q, v in ((0.5, row["p50"]), (0.99, row["p99"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("percent", [0, 100])
def test_capture_extremes(spark, data_dir, percent):
    out = monitoring.capture_sample(spark, _sf(data_dir), percent=percent)
    n = monitoring.dedupe_requests(spark, _sf(data_dir)).count()
    assert out.count() == (n if percent == 100 else 0)


def test_newest_matching_takes_first_matching_pattern(spark):
    from tabml.plans.registry import newest_matching
    # Made-up run records for the test.
    rows = [(1, "churn-a", "Completed", "2026-03-01 00:00:00"), (2, "churn-b", "Completed", "2026-03-03 00:00:00"),
            (3, "house-a", "Completed", "2026-03-04 00:00:00"), (4, "churn-c", "Failed", "2026-03-05 00:00:00"),
            (5, "churn-d", "Completed", "2026-03-02 00:00:00")]
    df = spark.createDataFrame(rows, "run_id long, run_name string, status string, created_ts string") \
        .withColumn("created_ts", F.to_timestamp("created_ts"))
    got = [(r["rank"], r["run_id"]) for r in newest_matching(df, ["nothing", "churn", "house"], k=2).collect()]
    assert sorted(got) == [(1, 2), (2, 5)]
    assert newest_matching(df, ["nothing"]).count() == 0
