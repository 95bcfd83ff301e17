"""House-sale ETL and housing-block feature jobs."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import is_unparsable, parse_decimal, round_half_up, safe_div, truncate_int
from tabml.operators import cleaning, features, neighbors, splitting
from tabml.session import run_dir
from tabml.sources import files
from tabml.sources.tables import read_table

log = logging.getLogger(__name__)

RAW_NUMERIC = ["price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "yr_built", "yr_renovated"]
# Source name -> (output name, output type) of the house-sale job.
RENAMES = {
    "price": ("sale_price", "double"),
    "bedrooms": ("num_bedrooms", "int"),
    "bathrooms": ("num_bathrooms", "double"),
    "sqft_living": ("sq_ft_living", "int"),
    "sqft_lot": ("sq_ft_lot", "int"),
    "yr_built": ("year_built", "int"),
    "yr_renovated": ("year_renovated", "int"),
    "zipcode": ("zip_code", "string"),
}
AS_OF_YEAR = 2024
ETL_COLUMNS = ["sale_price", "num_bedrooms", "num_bathrooms", "sq_ft_living", "sq_ft_lot", "year_built",
               "year_renovated", "zip_code", "price_per_sqft", "property_age", "size_category", "price_category",
               "was_renovated", "processed_timestamp"]
PARTITION_KEYS = ["price_category", "size_category"]
BLOCK_FEATURES = ["housing_median_age", "total_rooms", "total_bedrooms", "population", "households",
                  "median_income"]
BLOCK_LABEL = "median_house_value"
CHANNEL_FEATURES = ["longitude", "latitude", "housing_median_age", "total_rooms", "total_bedrooms",
                    "population", "households", "median_income"]
KNN_DIMS = ["total_rooms", "households", "population"]


def raw_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "house_sales_raw")


def blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "housing_blocks")


# -- the house-sale job -----------------------------------------------------------

def typed_sales(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename and type: plain decimals parse, anything else is NULL; ints truncate toward zero."""
    renamed = cleaning.rename_columns(raw, {src: dst for src, (dst, _) in RENAMES.items()})
    cols = []
    for dst, kind in RENAMES.values():
        if kind == "string":
            cols.append(F.trim(F.col(dst)).alias(dst))
        elif kind == "int":
            cols.append(truncate_int(parse_decimal(dst)).alias(dst))
        else:
            cols.append(parse_decimal(dst).alias(dst))
    return renamed.select(*cols, *keep)


def valid_sales(typed: DataFrame) -> F.Column:
    return (F.col("num_bedrooms").between(1, 10) & (F.col("sale_price") > 0)
            & (F.col("sq_ft_living") > 0))


def enrich_sales(kept: DataFrame, run_epoch: int, keep: Sequence[str] = ()) -> DataFrame:
    return kept.select(
        "*",
        round_half_up(safe_div("sale_price", "sq_ft_living"), 2).alias("price_per_sqft"),
        (F.lit(AS_OF_YEAR) - F.col("year_built")).cast("int").alias("property_age"),
        features.tier_left_closed("sq_ft_living", features.SIZE_TIERS, features.SIZE_TOP).alias("size_category"),
        features.tier_left_closed("sale_price", features.PRICE_TIERS, features.PRICE_TOP).alias("price_category"),
        features.threshold_flag(F.col("year_renovated") > 0).alias("was_renovated"),
        F.lit(int(run_epoch)).cast("long").alias("processed_timestamp"),
    ).select(*ETL_COLUMNS, *keep)


def transform_sales(raw: DataFrame, run_epoch: int, keep: Sequence[str] = ()) -> DataFrame:
    """The whole per-row job: type, validate, enrich; columns ``keep`` stay.  Used by batch and stream alike."""
    typed = typed_sales(raw, keep)
    return enrich_sales(typed.where(valid_sales(typed)), run_epoch, keep)


def run_sales_etl(raw: DataFrame, out_dir: str, run_epoch: int | None = None, keep: Sequence[str] = ()) -> dict:
    """Write the job's output partitioned by price then size category; return retention counts.

    Counts are observed during the single write pass.  The ``_PROGRESS`` marker
    is written only after the data write succeeded.
    """
    run_epoch = int(time.time()) if run_epoch is None else run_epoch
    read_obs, kept_obs = Observation("rows_read"), Observation("rows_kept")
    observed = raw.observe(read_obs, F.count(F.lit(1)).alias("n"))
    out = transform_sales(observed, run_epoch, keep).observe(kept_obs, F.count(F.lit(1)).alias("n"))
    out.write.mode("append").partitionBy(*PARTITION_KEYS).parquet(out_dir)
    n_read, n_kept = read_obs.get["n"], kept_obs.get["n"]
    counts = {"rows_read": n_read, "rows_kept": n_kept, "rows_dropped": n_read - n_kept,
              "kept_percent": 100.0 * n_kept / n_read if n_read else 0.0, "processed_timestamp": run_epoch}
    spark = raw.sparkSession
    spark.createDataFrame([counts]).coalesce(1).write.mode("overwrite").json(f"{out_dir}/_PROGRESS")
    log.info("house-sale job: %s", counts)
    return counts


def housing_etl(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type, validate and enrich house-sale rows; write partitioned Parquet; return the written rows."""
    path = out_dir or run_dir(spark, "housing_etl")
    run_sales_etl(raw_sales(spark, base_dir), path)
    back = spark.read.parquet(path)
    return back.select(*ETL_COLUMNS)


def etl_from_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The house-sale job on every CSV file below ``folder``; each row keeps its file's path below it.

    Files have a header with the source names.  Blank and missing fields are
    the same in CSV, so both are NULL.
    """
    path = out_dir or run_dir(spark, "housing_etl_from_csv")
    raw = files.read_csv_tree(spark, folder, ", ".join(f"{c} string" for c in RENAMES))
    raw = raw.withColumn("zipcode", F.nullif(F.trim("zipcode"), F.lit("")))
    run_sales_etl(raw.withColumnRenamed("source_path", "source_file"), path, keep=["source_file"])
    return spark.read.parquet(path).select(*ETL_COLUMNS, "source_file")


def coerce_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = raw_sales(spark, base_dir)
    stats = raw.agg(F.count(F.lit(1)).alias("_rows"), *[
        F.struct(F.count_if(F.col(c).isNull()).alias("nulls"), F.count_if(is_unparsable(c)).alias("failures"))
        .alias(c) for c in RAW_NUMERIC])
    long_stats = stats.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("s")) for c in RAW_NUMERIC])).alias("x"))
    return long_stats.select("x.column_name", F.col("_rows").alias("rows"), "x.s.nulls", "x.s.failures",
                             (F.col("_rows") - F.col("x.s.nulls") - F.col("x.s.failures")).alias("parsed"))


def source_file_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = raw_sales(spark, base_dir)
    day = F.to_date(F.regexp_extract("source_file", r"dt=(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    return raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "day", F.when(F.col("source_file").rlike(r"dt=\d{4}-\d{2}-\d{2}"), day))


# -- housing blocks ------------------------------------------------------------------

def block_ratio_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.ratio_features(
        blocks(spark, base_dir),
        ratios={"rooms_per_household": ("total_rooms", "households"),
                "bedrooms_per_room": ("total_bedrooms", "total_rooms"),
                "population_per_household": ("population", "households")},
        products={"income_x_age": ("median_income", "housing_median_age")}, keep=["block_id"])


def scale_standard(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.scale_long(blocks(spark, base_dir), "block_id", BLOCK_FEATURES, "standard")


def scale_minmax(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.scale_long(blocks(spark, base_dir), "block_id", BLOCK_FEATURES, "minmax")


def split_ordered(spark: SparkSession, base_dir: str) -> DataFrame:
    return splitting.split_ordered(blocks(spark, base_dir).select("block_id"), "block_id", 0.8)


def channel_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocks with a 70/15/15 split by hash of block_id, label first."""
    parts = splitting.split_random(blocks(spark, base_dir), "block_id")
    return parts.select("block_id", "split", BLOCK_LABEL, *CHANNEL_FEATURES)


def write_training_channels(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split rows, also written as headerless label-first CSV, one folder per split."""
    rows = channel_rows(spark, base_dir)
    files.write_channels(rows, out_dir or run_dir(spark, "training_channels"), BLOCK_LABEL, CHANNEL_FEATURES)
    return rows


def read_label_first_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Channels written from the blocks, read back with the declared schema (label first)."""
    path = out_dir or run_dir(spark, "training_channels")
    files.write_channels(channel_rows(spark, base_dir), path, BLOCK_LABEL, CHANNEL_FEATURES)
    schema = blocks(spark, base_dir).schema
    feats = [(c, schema[c].dataType.simpleString()) for c in CHANNEL_FEATURES]
    return files.read_label_first(spark, path, (BLOCK_LABEL, "double"), feats)


def convert_format(spark: SparkSession, base_dir: str, target: str = "csv", out_dir: str | None = None) -> DataFrame:
    """Blocks written in ``target`` format and read back with the source schema."""
    src = blocks(spark, base_dir)
    path = out_dir or run_dir(spark, f"convert_{target}")
    files.convert_format(src, path, target)
    return files.read_format(spark, path, target, src.schema)


def impute_knn(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """NULL total_bedrooms filled with the mean of the k nearest complete blocks (exact kNN)."""
    b = blocks(spark, base_dir)
    stats = features.fit_standard(b, KNN_DIMS)
    z = b.select("block_id", "total_bedrooms",
                 *[features.standard_scaled(d, *stats[d]).alias(d) for d in KNN_DIMS])
    queries = z.where(F.col("total_bedrooms").isNull())
    points = z.where(F.col("total_bedrooms").isNotNull()).withColumnRenamed("block_id", "nb_id")
    nn = neighbors.knn(queries, points, "block_id", "nb_id", KNN_DIMS, k)
    fills = (nn.join(points.select("nb_id", F.col("total_bedrooms").alias("nb_value")), "nb_id")
             .groupBy("block_id").agg(F.avg("nb_value").alias("_fill")))
    return (b.select("block_id", "total_bedrooms").join(fills, "block_id", "left")
            .select("block_id", F.coalesce(F.col("total_bedrooms").cast("double"), F.col("_fill"))
                    .alias("total_bedrooms"),
                    (F.col("total_bedrooms").isNull() & F.col("_fill").isNotNull()).alias("filled")))


def fill_numeric_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocks with NULL numeric features filled by their means (used before model training)."""
    return cleaning.impute_mean(blocks(spark, base_dir), BLOCK_FEATURES)
