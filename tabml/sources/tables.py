"""Reading the input tables: one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabml.session import use_utc


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    use_utc(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
