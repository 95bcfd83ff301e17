"""Rows that once gave wrong results, with expected values written by hand."""

from __future__ import annotations

from tabml.functions.payloads import json_features
from tabml.operators.quality import check_rules, duplicate_profile, null_profile
from tabml.operators import splitting


def test_equal_remainders_go_to_the_first_class():
    quota = splitting.largest_remainder({"a": 1, "b": 1, "c": 1}, {"train": 1, "test": 2})
    assert [quota[(c, "test")] for c in "abc"] == [1, 1, 0]
    assert [quota[(c, "train")] for c in "abc"] == [0, 0, 1]


def test_empty_tables_have_profiles(spark):
    empty = spark.createDataFrame([], "k string, x double")
    assert {r.column_name: r.percent for r in null_profile(empty).collect()} == {"k": None, "x": None, "*": None}
    assert not any(r.passed for r in check_rules(empty, "k", 3, "x", 1.0).collect() if r.rule.endswith("completeness"))


def test_nan_and_null_rows_are_copies(spark):
    rows = spark.createDataFrame([("a", float("nan")), ("a", None), ("b", 1.0)], "k string, x double")
    assert {r.subset: r.surplus for r in duplicate_profile(rows, ["k"], "k").collect()} == {"all_columns": 1, "k": 1}


def test_only_arrays_of_numbers_are_features(spark):
    payloads = ['{"features": [1, 2.5]}', '{"features": ["1", "2"]}', '{"features": "[1, 2]"}', '{"features": [1, 2]} x']
    rows = spark.createDataFrame([(p,) for p in payloads], "p string").select(json_features("p", 2).alias("f")).collect()
    assert [r.f for r in rows] == [[1.0, 2.5], None, None, None]
