"""Feature engineering, encoding and scaling.

Data-dependent encoders and scalers are split into a fit (one aggregation
whose small result reaches the driver) and a transform (one projection).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.functions.columns import col_, div_or_zero, nan_to_null, safe_div
from tabml.operators.joins import broadcast_if_small
from tabml.operators.profiling import long_values
from tabml.session import ensure_checkpoint_dir

# Tenure bands of the churn preparation: right-closed (lo, hi] months.
TENURE_EDGES = [0, 12, 24, 48, 72, float("inf")]
TENURE_LABELS = ["0-12m", "13-24m", "25-48m", "49-72m", "72m+"]

# Left-closed tiers of the house-sale job.
SIZE_TIERS = [(1500, "small"), (3000, "medium")]
SIZE_TOP = "large"
PRICE_TIERS = [(300000, "budget"), (700000, "mid_range")]
PRICE_TOP = "luxury"


def bin_right_closed(c, edges: Sequence[float], labels: Sequence[str],
                     include_lowest: bool = False) -> Column:
    """Label of the (lo, hi] bin holding c; outside every bin or NULL gives NULL."""
    c = col_(c)
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        low_ok = (c >= lo) if (include_lowest and i == 0) else (c > lo)
        cond = low_ok if hi == float("inf") else low_ok & (c <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def tier_left_closed(c, tiers: Sequence[tuple], top: str) -> Column:
    """Left-closed tiers: the first tier whose upper bound exceeds c; NULL falls in ``top``."""
    c = col_(c)
    expr = None
    for bound, label in tiers:
        expr = F.when(c < bound, F.lit(label)) if expr is None else expr.when(c < bound, F.lit(label))
    return expr.otherwise(F.lit(top))


def threshold_flag(cond: Column) -> Column:
    """1 where the condition holds, else 0 (NULL gives 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def log1p_missing_zero(c) -> Column:
    """ln(1 + x) with NULL and NaN read as 0; NULL where x <= -1."""
    v = F.coalesce(nan_to_null(c), F.lit(0.0))
    return F.when(v > -1, F.log1p(v))


def churn_derived_features(df: DataFrame, keep: Sequence[str] = ("customerID",)) -> DataFrame:
    """Tenure band, charges per month, log total charges and the new-customer flag, beside the columns ``keep``."""
    total = nan_to_null("TotalCharges")
    return df.select(
        *keep,
        bin_right_closed("tenure", TENURE_EDGES, TENURE_LABELS).alias("tenure_band"),
        div_or_zero(total, F.col("tenure")).alias("charges_per_month"),
        log1p_missing_zero("TotalCharges").alias("log_total_charges"),
        threshold_flag(F.col("tenure") <= 6).alias("is_new_customer"))


def ratio_features(df: DataFrame, ratios: dict, products: dict | None = None,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Named ratios (NULL on a zero divisor or NULL side) and products of columns."""
    exprs = [F.col(c) for c in keep]
    exprs += [safe_div(a, b).alias(name) for name, (a, b) in ratios.items()]
    exprs += [(F.col(a).cast("double") * F.col(b).cast("double")).alias(name)
              for name, (a, b) in (products or {}).items()]
    return df.select(*exprs)


def fit_binary_columns(df: DataFrame, columns: Sequence[str], yes: str = "Yes", no: str = "No") -> list[str]:
    """Columns whose non-NULL values are all exactly yes/no, with at least one value."""
    if not columns:
        return []
    row = df.agg(*[F.struct(
        F.coalesce(F.bool_and(F.col(c).isin(yes, no)), F.lit(False)).alias("ok"),
        F.count(F.col(c)).alias("n")).alias(c) for c in columns]).first()
    return [c for c in columns if row[c]["ok"] and row[c]["n"] > 0]


def encode_yes_no(c, yes: str = "Yes", no: str = "No") -> Column:
    c = col_(c)
    return F.when(c == yes, F.lit(1)).when(c == no, F.lit(0))


def fit_levels(df: DataFrame, columns: Sequence[str]) -> dict:
    """Sorted distinct non-NULL values per column (code-point order), for encodings with a column per level."""
    distinct = long_values(df, columns, value="level").where(F.col("level").isNotNull()).distinct()
    levels = {c: [] for c in columns}
    for r in distinct.collect():
        levels[r["column_name"]].append(r["level"])
    # Code-point order, as Spark compares strings (UTF-8 bytes).
    return {c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in levels.items()}


def level_vectors(fitted_on: DataFrame, df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """``df`` with a sparse one-hot vector per column, and the names of the vectors.

    Columns may have any number of levels; NULL and levels not seen in
    ``fitted_on`` give zeros.
    """
    indexes, vectors = [f"{c}_index" for c in columns], [f"{c}_levels" for c in columns]
    stages = [StringIndexer(inputCols=list(columns), outputCols=indexes, handleInvalid="keep",
                            stringOrderType="alphabetAsc"),
              OneHotEncoder(inputCols=indexes, outputCols=vectors)]
    return Pipeline(stages=stages).fit(fitted_on).transform(df).drop(*indexes), vectors


def label_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, each distinct non-NULL value with its rank 0..k-1 in code-point order.

    Runs as a distributed distinct plus a window per column over the distinct
    values only.
    """
    from pyspark.sql import Window
    levels = long_values(df, columns, value="level").where(F.col("level").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("level")
    return levels.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def one_hot_long(df: DataFrame, id_col: str, columns: Sequence[str], drop_first: bool = True) -> DataFrame:
    """Long one-hot rows ``(id, feature, value)``: feature = column + '_' + level.

    NULL gives 0 for every level; the first level of each column (code-point
    order) is dropped.  The levels stay a table, so a column may have any number.
    """
    ensure_checkpoint_dir(df.sparkSession)
    levels = long_values(df, columns, value="level").where(F.col("level").isNotNull()).distinct().checkpoint()
    if drop_first:
        first = levels.groupBy("column_name").agg(F.min("level").alias("level"))
        levels = levels.join(first, ["column_name", "level"], "left_anti")
    own = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("_own"))
                              for c in columns])).alias("x")
    cells = df.select(id_col, own).select(id_col, "x.column_name", "x._own").join(broadcast_if_small(levels), "column_name")
    return cells.select(id_col, F.concat_ws("_", "column_name", "level").alias("feature"),
                        F.coalesce((F.col("_own") == F.col("level")).cast("int"), F.lit(0)).alias("value"))


def one_hot_wide(df: DataFrame, levels: dict, drop_first: bool = True) -> DataFrame:
    """Replace each encoded column by 0/1 columns ``<col>_<level>`` (one projection)."""
    keep = [F.col(c) for c in df.columns if c not in levels]
    taken = {c.lower() for c in df.columns if c not in levels}
    cells = []
    for c, lv in levels.items():
        for level in (lv[1:] if drop_first else lv):
            name = indicator_name(c, level, taken)
            cells.append(F.coalesce((F.col(c) == F.lit(level)).cast("int"), F.lit(0)).alias(name))
    return df.select(*keep, *cells)


def indicator_name(column: str, level: str, taken: set) -> str:
    """``<column>_<level>``, with a numeric suffix when names would clash ignoring case."""
    name = f"{column}_{level}"
    base, i = name, 1
    while name.lower() in taken:
        i += 1
        name = f"{base}_{i}"
    taken.add(name.lower())
    return name


def fit_standard(df: DataFrame, columns: Sequence[str]) -> dict:
    """Mean and population standard deviation per column over non-NULL values."""
    row = df.agg(*[F.struct(F.avg(nan_to_null(c)).alias("mean"),
                            F.stddev_pop(nan_to_null(c)).alias("std")).alias(c) for c in columns]).first()
    return {c: (row[c]["mean"], row[c]["std"]) for c in columns}


def standard_scaled(c: str, mean: float | None, std: float | None) -> Column:
    """(x - mean) / std; 0 when std is 0; NULL stays NULL."""
    v = nan_to_null(c)
    if mean is None:
        return F.lit(None).cast("double")
    if not std:
        return F.when(v.isNotNull(), F.lit(0.0))
    return (v - F.lit(mean)) / F.lit(std)


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> dict:
    row = df.agg(*[F.struct(F.min(nan_to_null(c)).alias("lo"),
                            F.max(nan_to_null(c)).alias("hi")).alias(c) for c in columns]).first()
    return {c: (row[c]["lo"], row[c]["hi"]) for c in columns}


def minmax_scaled(c: str, lo: float | None, hi: float | None) -> Column:
    """(x - min) / (max - min); 0 when max = min; NULL stays NULL."""
    v = nan_to_null(c)
    if lo is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(v.isNotNull(), F.lit(0.0))
    return (v - F.lit(lo)) / F.lit(hi - lo)


def scale_long(df: DataFrame, id_col: str, columns: Sequence[str], method: str = "standard") -> DataFrame:
    """Scaled features in long form ``(id, feature, scaled)``; fitted on ``df``."""
    if method == "standard":
        stats = fit_standard(df, columns)
        cells = [standard_scaled(c, *stats[c]) for c in columns]
    else:
        stats = fit_minmax(df, columns)
        cells = [minmax_scaled(c, *stats[c]) for c in columns]
    arr = F.array(*[F.struct(F.lit(c).alias("feature"), e.alias("scaled")) for c, e in zip(columns, cells)])
    return df.select(id_col, F.explode(arr).alias("x")).select(id_col, "x.feature", "x.scaled")
