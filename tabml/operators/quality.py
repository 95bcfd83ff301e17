"""Data-quality checks compiled to a few aggregations, and the quality score.

Rules are plain Python values (column names, bounds, allowed lists).  Each
check returns a long DataFrame; the report counts one issue per failing
column, as the rule set defines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.functions.columns import nan_to_null
from tabml.operators.profiling import long_values
from tabml.operators.quantiles import quantile_columns, unpivot_numeric


@dataclass
class RuleSet:
    """Expected schema, NULL limit, inclusive ranges and allowed categories."""
    schema: dict = field(default_factory=dict)
    null_limit_percent: float = 20.0
    ranges: dict = field(default_factory=dict)
    categories: dict = field(default_factory=dict)
    outlier_columns: Sequence[str] = ()


def check_schema(df: DataFrame, expected: dict) -> DataFrame:
    """Compare columns and simple types with ``expected``; reads no rows.

    status is missing, extra, mismatch or ok.  issue is true for each mismatch
    and for the first missing column by name (missing columns are one issue).
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    missing = sorted(c for c in expected if c not in actual)
    rows = []
    for name in sorted(set(expected) | set(actual)):
        exp, act = expected.get(name), actual.get(name)
        if act is None:
            status, issue = "missing", name == missing[0]
        elif exp is None:
            status, issue = "extra", False
        elif exp != act:
            status, issue = "mismatch", True
        else:
            status, issue = "ok", False
        rows.append((name, exp, act, status, issue))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, expected_type string, actual_type string, status string, issue boolean")


def _missing(df: DataFrame, name: str):
    c = F.col(name)
    if df.schema[name].dataType.typeName() in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame, limit_percent: float = 20.0) -> DataFrame:
    """NULL (and NaN) count, percent and valid count per column plus a table-wide '*' row."""
    cols = df.columns
    stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(_missing(df, c)).alias(c) for c in cols])
    per_col = stats.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in cols])).alias("x")
    ).select("_rows", "x.column_name", "x.nulls")
    per_col = per_col.select(
        "column_name", "nulls",
        F.try_divide(F.lit(100.0) * F.col("nulls"), F.col("_rows")).alias("percent"),
        (F.col("_rows") - F.col("nulls")).alias("valid"),
        (F.lit(100.0) * F.col("nulls") > F.lit(limit_percent) * F.col("_rows")).alias("issue"))
    ncols = len(cols)
    total = stats.select(
        F.lit("*").alias("column_name"),
        sum((F.col(c) for c in cols), F.lit(0)).cast("long").alias("nulls"),
        F.try_divide(F.lit(100.0) * sum((F.col(c) for c in cols), F.lit(0)), F.col("_rows") * ncols).alias("percent"),
        (F.col("_rows") * ncols - sum((F.col(c) for c in cols), F.lit(0))).cast("long").alias("valid"),
        F.lit(False).alias("issue"))
    return per_col.unionByName(total)


def nan_as_null(df: DataFrame) -> DataFrame:
    """``df`` with NULL for NaN in its floating-point columns."""
    return df.select(*(nan_to_null(c).alias(c) if kind in ("double", "float") else c for c, kind in df.dtypes))


def duplicate_profile(df: DataFrame, key_cols: Sequence[str], key_name: str) -> DataFrame:
    """Surplus copies (group size minus one, summed) by whole row and by a key; NaN counts as NULL."""
    df = nan_as_null(df)

    def surplus(cols, name):
        return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
                .agg(F.sum(F.col("n") - 1).alias("surplus"), F.sum("n").alias("rows"))
                .withColumn("subset", F.lit(name)))
    both = surplus(df.columns, "all_columns").unionByName(surplus(key_cols, key_name))
    return both.select("subset", F.coalesce("surplus", F.lit(0)).cast("long").alias("surplus"),
                       F.coalesce(F.try_divide(F.lit(100.0) * F.col("surplus"), F.col("rows")), F.lit(0.0))
                       .alias("percent"))


def range_offenders(df: DataFrame, ranges: dict) -> DataFrame:
    """Per column and distinct offending value (non-NULL, outside inclusive bounds): row count."""
    long_df = unpivot_numeric(df, list(ranges))
    cond = F.lit(False)
    for c, (lo, hi) in ranges.items():
        cond = cond | ((F.col("column_name") == c) & ((F.col("value") < lo) | (F.col("value") > hi)))
    return (long_df.where(F.col("value").isNotNull() & cond)
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))


def category_offenders(df: DataFrame, allowed: dict) -> DataFrame:
    """Per column and distinct non-NULL value outside the allowed list (exact text): row count."""
    long_df = long_values(df, list(allowed))
    cond = F.lit(False)
    for c, values in allowed.items():
        cond = cond | ((F.col("column_name") == c) & ~F.col("value").isin(list(values)))
    return (long_df.where(F.col("value").isNotNull() & cond)
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))


def iqr_outliers(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, fences at k IQR, and the count and share of values strictly outside; a row for every column.

    A column without values has no quartiles, no share and no outliers.
    """
    quart = quantile_columns(df, columns, [0.25, 0.75]).select(
        "column_name", F.col("q_0").alias("q1"), F.col("q_1").alias("q3"))
    fences = (quart.withColumn("iqr", F.col("q3") - F.col("q1"))
              .withColumn("lower", F.col("q1") - k * F.col("iqr"))
              .withColumn("upper", F.col("q3") + k * F.col("iqr")))
    long_df = unpivot_numeric(df, columns).where(F.col("value").isNotNull())
    # One fence row per column: a bounded broadcast.
    counted = (long_df.join(F.broadcast(fences.select("column_name", "lower", "upper")), "column_name")
               .groupBy("column_name").agg(
                   F.count(F.lit(1)).alias("n"),
                   F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
                   .alias("outliers")))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(fences, "column_name", "left").join(counted, "column_name", "left")
            .select("column_name", "q1", "q3", "iqr", "lower", "upper",
                    F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"),
                    F.try_divide(F.lit(100.0) * F.col("outliers"), F.col("n")).alias("percent"),
                    (F.coalesce("outliers", F.lit(0)) > 0).alias("issue")))


def check_rules(df: DataFrame, key: str, key_length: int, spread_col: str, max_std: float) -> DataFrame:
    """Completeness, uniqueness, text length and spread rules; NULL observed fails."""
    k = F.col(key)
    obs = df.agg(
        F.try_divide(F.count(k).cast("double"), F.count(F.lit(1))).alias("completeness"),
        F.try_divide(F.count_distinct(k).cast("double"), F.count(k)).alias("uniqueness"),
        F.try_divide(F.count_if(F.length(k) == key_length).cast("double"), F.count(k)).alias("length"),
        F.stddev_samp(nan_to_null(spread_col)).alias("std"))
    rules = F.array(
        F.struct(F.lit(f"{key}_completeness").alias("rule"), F.col("completeness").alias("observed"),
                 (F.col("completeness") >= 1.0).alias("passed")),
        F.struct(F.lit(f"{key}_uniqueness").alias("rule"), F.col("uniqueness").alias("observed"),
                 (F.col("uniqueness") == 1.0).alias("passed")),
        F.struct(F.lit(f"{key}_length_{key_length}").alias("rule"), F.col("length").alias("observed"),
                 (F.col("length") >= 1.0).alias("passed")),
        F.struct(F.lit(f"{spread_col}_std_max_{max_std:g}").alias("rule"), F.col("std").alias("observed"),
                 (F.col("std") <= max_std).alias("passed")))
    return (obs.select(F.explode(rules).alias("r")).select("r.rule", "r.observed",
                                                          F.coalesce("r.passed", F.lit(False)).alias("passed")))


def rule_tags(df: DataFrame, rules: RuleSet, null_cols: Sequence[str]) -> DataFrame:
    """Add ``broken``: names of the rules each row breaks, in rule order; and ``quarantined``."""
    tags = []
    for c in null_cols:
        tags.append(F.when(_missing(df, c), F.lit(f"null_{c}")))
    for c, (lo, hi) in rules.ranges.items():
        v = nan_to_null(c)
        tags.append(F.when((v < lo) | (v > hi), F.lit(f"range_{c}")))
    for c, values in rules.categories.items():
        tags.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(values)), F.lit(f"category_{c}")))
    broken = F.array_compact(F.array(*tags))
    return df.withColumn("broken", broken).withColumn("quarantined", F.size("broken") > 0)


def quality_report(df: DataFrame, rules: RuleSet) -> DataFrame:
    """One-row quality report: issues per check, duplicates, score and grade.

    score = max(0, 100 - 10 * issues); excellent >= 90, acceptable >= 70, else
    poor.  Duplicate rows are reported but not scored.
    """
    schema_issues = int(check_schema(df, rules.schema).where("issue").count()) if rules.schema else 0
    present = [c for c in rules.schema if c in df.columns]
    def metric(name, value):
        return F.struct(F.lit(name).alias("metric"), value.cast("long").alias("value"))
    def broken(flags):
        return sum((f.cast("int") for f in flags), F.lit(0))
    # NULLs, ranges and categories come from one pass over the table.
    nulls = broken(F.lit(100.0) * F.count_if(_missing(df, c)) > F.lit(rules.null_limit_percent) * F.count("*") for c in present)
    ranges = broken(F.count_if((nan_to_null(c) < lo) | (nan_to_null(c) > hi)) > 0
                    for c, (lo, hi) in rules.ranges.items() if c in df.columns)
    categories = broken(F.count_if(F.col(c).isNotNull() & ~F.col(c).cast("string").isin(list(allowed))) > 0
                        for c, allowed in rules.categories.items() if c in df.columns)
    parts = [
        df.agg(F.array(metric("null_issues", nulls), metric("range_issues", ranges), metric("category_issues", categories))
               .alias("all")).select(F.explode("all").alias("m")),
        iqr_outliers(df, [c for c in rules.outlier_columns if c in df.columns]).agg(
            metric("outlier_issues", F.count_if("issue")).alias("m")),
        nan_as_null(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")).agg(
            metric("duplicate_rows", F.coalesce(F.sum(F.col("n") - 1), F.lit(0))).alias("m")),
    ]
    long_parts = parts[0]
    for p in parts[1:]:
        long_parts = long_parts.unionByName(p)
    # Few one-row results side by side: a single aggregation over them.
    one = long_parts.agg(*[F.max(F.when(F.col("m.metric") == n, F.col("m.value"))).alias(n) for n in
                           ("null_issues", "range_issues", "category_issues", "outlier_issues", "duplicate_rows")])
    issues = (F.lit(schema_issues) + F.col("null_issues") + F.col("range_issues")
              + F.col("category_issues") + F.col("outlier_issues"))
    score = F.greatest(F.lit(0), F.lit(100) - F.lit(10) * issues)
    return one.select(
        F.lit(schema_issues).cast("int").alias("schema_issues"),
        F.col("null_issues").cast("int").alias("null_issues"),
        F.col("range_issues").cast("int").alias("range_issues"),
        F.col("category_issues").cast("int").alias("category_issues"),
        F.col("outlier_issues").cast("int").alias("outlier_issues"),
        issues.cast("int").alias("issues"),
        F.col("duplicate_rows").cast("long").alias("duplicate_rows"),
        score.cast("int").alias("score"),
        F.when(score >= 90, "excellent").when(score >= 70, "acceptable").otherwise("poor").alias("grade"))
