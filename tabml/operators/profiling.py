"""Profiles of a table: overview, describe, value counts, class balance, distinct values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabml.functions.columns import nan_to_null
from tabml.operators.cleaning import select_by_type
from tabml.operators.quantiles import quantile_columns


def overview(df: DataFrame) -> DataFrame:
    """One row per column: position, name, simple type, and the table's row and column counts."""
    spark = df.sparkSession
    schema_rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    cols = spark.createDataFrame(schema_rows, "position int, column_name string, data_type string")
    n_rows = df.count()
    return (cols.withColumn("table_rows", F.lit(n_rows).cast("long"))
            .withColumn("table_columns", F.lit(len(schema_rows)).cast("int")))


def first_rows(df: DataFrame, order_cols: Sequence[str], n: int = 5) -> DataFrame:
    """The first n rows in an explicit order (a top-k, not a full sort)."""
    return df.orderBy(*order_cols).limit(n)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column."""
    stats = df.agg(*[F.struct(
        F.count(nan_to_null(c)).alias("count"), F.avg(nan_to_null(c)).alias("mean"),
        F.stddev_samp(nan_to_null(c)).alias("std"), F.min(nan_to_null(c)).alias("min"),
        F.max(nan_to_null(c)).alias("max")).alias(c) for c in columns])
    long_stats = stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("s")) for c in columns])).alias("x")
    ).select("x.column_name", "x.s.*")
    quart = quantile_columns(df, columns, [0.25, 0.5, 0.75])
    return (long_stats.join(quart, "column_name", "left")
            .select("column_name", "count", "mean", "std", "min",
                    F.col("q_0").alias("p25"), F.col("q_1").alias("p50"), F.col("q_2").alias("p75"), "max"))


def long_values(df: DataFrame, columns: Sequence[str], key: str = "column_name",
                value: str = "value") -> DataFrame:
    """Long form ``(column_name, value string)`` of the given columns, NULL kept."""
    pairs = [F.struct(F.lit(c).alias(key), F.col(c).cast("string").alias(value)) for c in columns]
    return df.select(F.explode(F.array(*pairs)).alias("_p")).select(f"_p.{key}", f"_p.{value}")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency per non-NULL value of each column, with rank 1 for the most frequent.

    Ties rank by value in code-point order.  The window partitions by column
    name over the already aggregated counts (one row per distinct value).
    """
    counts = (long_values(df, columns).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value"))
    return counts.withColumn("rank", F.row_number().over(w))


def imbalance_ratio(df: DataFrame, label: str) -> DataFrame:
    """Number of classes, smallest and largest class count, and their ratio."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.count(F.lit(1)).cast("int").alias("classes"),
                      F.min("n").alias("smallest"), F.max("n").alias("largest")) \
        .withColumn("ratio", F.try_divide(F.col("smallest").cast("double"), F.col("largest")))


def grouped_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Row count per occurring combination of the columns, NULL as its own group."""
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("count"))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values per column, exact text."""
    return long_values(df, columns).where(F.col("value").isNotNull()).distinct()


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [c for c in select_by_type(df, ["string"]).columns if c not in exclude]
