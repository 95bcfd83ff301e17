"""Operators against brute-force versions on small rows built here, odd rows included."""

from __future__ import annotations

import itertools
import math
import random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabml.operators import evaluation, ranking, sequence
from tabml.operators.quantiles import exact_quantiles


def _auc_brute(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.5, 0.9, 1.0]), st.integers(0, 1)),
                min_size=1, max_size=40))
def test_auc_equals_pair_count(spark, rows):
    df = spark.createDataFrame(rows, "score double, y int")
    got = evaluation.roc_auc(df).first()["auc"]
    want = _auc_brute(rows)
    assert (got is None and want is None) or math.isclose(got, want, rel_tol=1e-12)


def test_roc_points_brute_force(spark):
    rng = random.Random(7)
    rows = [(round(rng.random(), 2), rng.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "score double, y int")
    got = {r["threshold"]: (r["fpr"], r["tpr"]) for r in evaluation.roc_points(df).collect()}
    P = sum(y for _, y in rows)
    N = len(rows) - P
    assert got[None] == (0.0, 0.0)
    for t in {s for s, _ in rows}:
        fpr = sum(1 for s, y in rows if y == 0 and s >= t) / N
        tpr = sum(1 for s, y in rows if y == 1 and s >= t) / P
        assert math.isclose(got[t][0], fpr) and math.isclose(got[t][1], tpr)


def test_row_numbers_match_sort(spark):
    rng = random.Random(3)
    # Made-up keys with many repeats of one value, as a hot key would be.
    vals = [(i, rng.choice([5.0] * 20 + [rng.random() for _ in range(5)])) for i in range(500)]
    df = spark.createDataFrame(vals, "id long, v double")
    out = ranking.row_numbers(df, ["v", "id"], range_rows=60)
    got = {r["id"]: r["row_no"] for r in out.collect()}
    want = {i: n + 1 for n, (i, _) in enumerate(sorted(vals, key=lambda t: (t[1], t[0])))}
    assert got == want


def test_carry_last_matches_pandas(spark):
    rng = random.Random(11)
    rows = []
    for key in ["hot"] * 400 + ["a", "b", "c"] * 20:
        t = rng.randint(0, 10_000)
        rows.append((key, t, None if rng.random() < 0.4 else rng.random()))
    rows = list({(k, t): (k, t, v) for k, t, v in rows}.values())
    df = spark.createDataFrame(rows, "k string, t long, v double").withColumn("b", (F.col("t") / 1000).cast("long"))
    got = sequence.carry_last(df, ["k"], ["t"], "b", ["v"]).select("k", "t", "v_carried").toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "t", "v"]).sort_values(["k", "t"])
    pdf["want"] = pdf.groupby("k")["v"].ffill()
    merged = got.merge(pdf, on=["k", "t"])
    assert len(merged) == len(rows)
    assert ((merged["v_carried"].isna() & merged["want"].isna()) | (merged["v_carried"] == merged["want"])).all()


def test_carry_previous_and_backward(spark):
    rows = [("x", 1, 1.0), ("x", 2, None), ("x", 3, 3.0), ("y", 1, None), ("y", 2, None), ("y", 5, 7.0)]
    df = spark.createDataFrame(rows, "k string, t long, v double").withColumn("b", F.col("t"))
    prev = sequence.carry_last(df, ["k"], ["t"], "b", ["v"], include_current=False, suffix="_p")
    got = {(r["k"], r["t"]): r["v_p"] for r in prev.collect()}
    assert got == {("x", 1): None, ("x", 2): 1.0, ("x", 3): 1.0, ("y", 1): None, ("y", 2): None, ("y", 5): None}
    back = sequence.carry_last(df, ["k"], ["t"], "b", ["v"], reverse=True, suffix="_n")
    got = {(r["k"], r["t"]): r["v_n"] for r in back.collect()}
    assert got == {("x", 1): 1.0, ("x", 2): 3.0, ("x", 3): 3.0, ("y", 1): 7.0, ("y", 2): 7.0, ("y", 5): 7.0}


def test_exact_quantiles_match_pandas(spark):
    rng = random.Random(5)
    vals = [rng.choice([1.0, 2.0, 2.0, 3.5, None, float("nan")]) for _ in range(200)] + [rng.random() for _ in range(50)]
    df = spark.createDataFrame([("c", v) for v in vals], "k string, value double").withColumn(
        "value", F.nanvl("value", F.lit(None).cast("double")))
    got = {r["q"]: r["quantile"] for r in exact_quantiles(df, "k", "value", [0.25, 0.5, 0.99]).collect()}
    clean = pd.Series([v for v in vals if v is not None and not math.isnan(v)])
    for q in (0.25, 0.5, 0.99):
        assert math.isclose(got[q], clean.quantile(q, interpolation="linear"), rel_tol=1e-12)


def test_gate_fails_missing_null_and_nan(spark):
    from tabml.operators import gates
    # Made-up model metrics: m1 passes both rules, m2 has NaN RMSE, m3 lacks F1, m4 has NULL F1.
    rows = [("m1", "rmse", 0.3), ("m1", "f1", 0.9), ("m2", "rmse", float("nan")), ("m2", "f1", 0.95),
            ("m3", "rmse", 0.1), ("m4", "rmse", 0.2), ("m4", "f1", None)]
    metrics = spark.createDataFrame(rows, "model string, metric string, value double")
    got = {r["model"]: r["passed"] for r in gates.gate(metrics, [("rmse", "<", 0.5), ("f1", ">", 0.85)]).collect()}
    assert got == {"m1": True, "m2": False, "m3": False, "m4": False}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ019-", min_size=1, max_size=8), min_size=0, max_size=60, unique=True),
       st.integers(1, 5))
def test_split_random_sizes_any_partitioning(spark, keys, parts):
    from tabml.operators import splitting
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(parts)
    got = splitting.split_random(df, "k").collect()
    sizes = {s: 0 for s in ("train", "validation", "test")}
    for r in got:
        sizes[r["split"]] += 1
    assert sizes == splitting.split_sizes(len(keys))
    again = {r["k"]: r["split"] for r in splitting.split_random(df.repartition(1), "k").collect()}
    assert again == {r["k"]: r["split"] for r in got}


@pytest.mark.parametrize("accuracy", [20, 1_000_000])
def test_exact_quantiles_with_coarse_sketch(spark, accuracy):
    rng = random.Random(accuracy)
    rows = [("a", float(rng.randint(0, 50))) for _ in range(2000)] + [("b", rng.random()) for _ in range(777)]
    df = spark.createDataFrame(rows, "k string, value double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r["k"], r["q"]): r["quantile"] for r in exact_quantiles(df, "k", "value", probs, accuracy=accuracy).collect()}
    frame = pd.DataFrame(rows, columns=["k", "value"])
    for k, g in frame.groupby("k"):
        for q in probs:
            assert math.isclose(got[(k, q)], g["value"].quantile(q, interpolation="linear"), rel_tol=1e-12)


def test_a_column_of_nulls_has_an_outlier_row(spark):
    from tabml.operators.quality import iqr_outliers
    df = spark.createDataFrame([(1.0, None), (2.0, float("nan")), (99.0, None), (1.5, None), (1.2, None)], "a double, b double")
    rows = {r.column_name: r for r in iqr_outliers(df, ["a", "b"]).collect()}
    assert rows["a"].outliers == 1 and rows["a"].issue
    assert (rows["b"].q1, rows["b"].lower, rows["b"].outliers, rows["b"].percent, rows["b"].issue) == (None, None, 0, None, False)
