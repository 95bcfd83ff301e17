"""Cleaning and imputation: deduplication, fills, clipping, dropping rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.functions.columns import clamp, nan_to_null
from tabml.operators.quantiles import quantile_columns


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Exact duplicates removed: every column equal, NULL equal to NULL, NaN to NaN.

    ``dropDuplicates`` aggregates partially before the shuffle, so a row
    repeated a million times costs one row per map task in the exchange.
    """
    return df.dropDuplicates()


def dedupe_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows read, kept and removed by a deduplication: one row."""
    n_in = before.agg(F.count(F.lit(1)).alias("n")).withColumn("side", F.lit("in"))
    n_out = after.agg(F.count(F.lit(1)).alias("n")).withColumn("side", F.lit("out"))
    both = n_in.unionByName(n_out).agg(
        F.max(F.when(F.col("side") == "in", F.col("n"))).alias("input_rows"),
        F.max(F.when(F.col("side") == "out", F.col("n"))).alias("output_rows"))
    return both.withColumn("removed", F.col("input_rows") - F.col("output_rows"))


def latest_per_key(df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_cols``.

    Uses ``max(struct(order, row))`` in an aggregation rather than a window, so
    the aggregation combines map-side and a hot key never gathers in one task.
    Remaining ties are broken by the other columns, deterministically.
    """
    keys = list(key_cols)
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(c) for c in rest]).alias("_row")
    return (df.groupBy(*keys).agg(F.max(packed).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])
            .select(*df.columns))


def fill_values(df: DataFrame, fills: dict) -> DataFrame:
    """Replace NULL in each column by its fill value (fitted state is a small dict)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in fills.items() if v is not None})


def fit_means(df: DataFrame, columns: Sequence[str]) -> dict:
    """Mean of each column over non-missing values (NaN is missing): one aggregation."""
    row = df.agg(*[F.avg(nan_to_null(c)).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def impute_mean(df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Missing values (NULL or NaN) become the column mean, as double, kept fractional."""
    means = fit_means(fit_on if fit_on is not None else df, columns)
    out = df.withColumns({c: nan_to_null(c) for c in columns})
    return fill_values(out, means)


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict:
    """Most frequent non-NULL value per column, smallest by code point on ties.

    Values are counted in one distributed aggregation over (column, value);
    only the winner per column reaches the driver.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v"))
                                for c in columns])).alias("p")
    counts = (df.select(pairs).select("p.k", "p.v").where(F.col("v").isNotNull())
              .groupBy("k", "v").agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy("k").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("v"))).alias("b"))
    return {r["k"]: r["b"]["v"] for r in best.collect()}


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL becomes the column's mode; other values unchanged."""
    return fill_values(df, fit_modes(df, columns))


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict:
    """Exact median per column (mean of the two middle values for an even count)."""
    rows = quantile_columns(df, columns, [0.5]).collect()
    return {r["column_name"]: r["q_0"] for r in rows}


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Missing values (NULL or NaN) become the column median, as double."""
    medians = fit_medians(df, columns)
    out = df.withColumns({c: nan_to_null(c) for c in columns})
    return fill_values(out, medians)


def clip_columns(df: DataFrame, bounds: dict) -> DataFrame:
    """Clamp each column into its inclusive (lo, hi) range as double; NULL and NaN give NULL."""
    return df.withColumns({c: clamp(c, lo, hi) for c, (lo, hi) in bounds.items()})


def drop_missing(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows holding a value in every required column (NaN counts as missing)."""
    cond = F.lit(True)
    for c in required:
        field = df.schema[c].dataType.typeName()
        present = F.col(c).isNotNull()
        if field in ("double", "float"):
            present = present & ~F.isnan(F.col(c))
        cond = cond & present
    return df.where(cond)


def columns_over_null_share(df: DataFrame, limit: float = 0.2) -> DataFrame:
    """Columns whose NULL share (NaN included) exceeds ``limit``: one aggregation."""
    total = F.count(F.lit(1))
    aggs = []
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if f.dataType.typeName() in ("double", "float"):
            miss = miss | F.isnan(F.col(f.name))
        aggs.append(F.struct(F.lit(f.name).alias("column_name"),
                             (F.count_if(miss) / total).alias("null_share")))
    return (df.agg(F.array(*aggs).alias("a")).select(F.explode("a").alias("s"))
            .select("s.*").where(F.col("null_share") > limit))


def rename_columns(df: DataFrame, mapping: dict) -> DataFrame:
    """Rename by mapping; names absent from the table are ignored."""
    return df.withColumnsRenamed({old: new for old, new in mapping.items() if old in df.columns})


def select_by_type(df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Only the columns whose simple type name is one of ``kinds`` (e.g. int, double, string)."""
    return df.select(*[f.name for f in df.schema.fields if f.dataType.simpleString() in kinds])
