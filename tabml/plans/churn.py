"""Jobs over the customer churn extract: cleaning, profiling, quality, encoding, splits, bias.

The extract holds one row per customer per extraction; "customers" means the
newest extract of each customer.  NaN in the charges counts as missing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.functions.columns import churn_class, is_female
from tabml.operators import bias, cleaning, features, profiling, quality, splitting
from tabml.session import run_dir
from tabml.sources.files import write_json_report
from tabml.sources.tables import read_table

log = logging.getLogger(__name__)

TABLE = "churn_records"
KEY = "customerID"
NUMERIC = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]
CHARGE_BOUNDS = {"tenure": (0, 120), "MonthlyCharges": (0, 1000), "TotalCharges": (0, 100000)}
# Allowed category values of the quality rules (exact text).
ALLOWED = {"gender": ["Male", "Female", "Other"], "Churn": ["Yes", "No"],
           "Contract": ["Month-to-month", "One year", "Two year"]}
# Expected schema of the quality rules.
EXPECTED_SCHEMA = {"customerID": "string", "gender": "string", "tenure": "int", "MonthlyCharges": "double",
                   "TotalCharges": "double", "Churn": "string"}
RULES = quality.RuleSet(
    schema=EXPECTED_SCHEMA, null_limit_percent=20.0, ranges=CHARGE_BOUNDS,
    categories={"gender": ALLOWED["gender"], "Churn": ALLOWED["Churn"]},
    outlier_columns=["tenure", "MonthlyCharges", "TotalCharges"])
ONE_HOT_COLUMNS = ["Contract", "InternetService", "PaymentMethod", "MultipleLines", "OnlineSecurity",
                   "TechSupport", "gender"]


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest extract per customer (copies sharing customer and time are identical)."""
    return cleaning.latest_per_key(records(spark, base_dir), [KEY], ["extracted_at"])


def _labelled_class(df: DataFrame) -> DataFrame:
    return df.withColumn("churn_class", churn_class("Churn"))


# -- cleaning ---------------------------------------------------------------

def drop_duplicate_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct rows of the extract, written once; rows read and removed are counted during that write.

    The returned rows are read back from the written table, so later steps start
    from it instead of recomputing the deduplication.
    """
    from pyspark.sql import Observation
    read_obs, kept_obs = Observation("rows_read"), Observation("rows_kept")
    src = records(spark, base_dir).observe(read_obs, F.count(F.lit(1)).alias("n"))
    out = cleaning.drop_duplicate_rows(src).observe(kept_obs, F.count(F.lit(1)).alias("n"))
    path = out_dir or run_dir(spark, "drop_duplicate_rows")
    out.write.mode("errorifexists").parquet(path)
    n_read, n_kept = read_obs.get["n"], kept_obs.get["n"]
    log.info("drop_duplicate_rows: read %d, kept %d, removed %d", n_read, n_kept, n_read - n_kept)
    return spark.read.parquet(path)


def drop_duplicate_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows read, kept and removed by :func:`drop_duplicate_rows`."""
    src = records(spark, base_dir)
    return cleaning.dedupe_report(src, cleaning.drop_duplicate_rows(src))


def latest_customer_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers(spark, base_dir)


def impute_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    df = records(spark, base_dir).select(KEY, "extracted_at", *NUMERIC)
    return cleaning.impute_mean(df, NUMERIC)


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["gender", "TechSupport", "Churn"]
    df = records(spark, base_dir).select(KEY, "extracted_at", *cols)
    return cleaning.impute_mode(df, cols)


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["tenure", "MonthlyCharges", "TotalCharges"]
    df = records(spark, base_dir).select(KEY, "extracted_at", *cols)
    return cleaning.impute_median(df, cols)


def drop_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with every modelling column present; columns over 20 % NULL are logged."""
    required = ["gender", "tenure", "MonthlyCharges", "TotalCharges", "Churn"]
    df = records(spark, base_dir)
    over = [r["column_name"] for r in cleaning.columns_over_null_share(df, 0.2).collect()]
    log.info("drop_missing: columns with NULL share above 20%%: %s", over)
    return cleaning.drop_missing(df, required).select(KEY, "extracted_at", *required)


def columns_over_null_limit(spark: SparkSession, base_dir: str, limit: float = 0.2) -> DataFrame:
    """Columns of the extract whose NULL share exceeds ``limit``."""
    return cleaning.columns_over_null_share(records(spark, base_dir), limit)


def clip_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    df = records(spark, base_dir).select(KEY, "extracted_at", *CHARGE_BOUNDS)
    return cleaning.clip_columns(df, CHARGE_BOUNDS)


# -- profiling --------------------------------------------------------------

def overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns with types and the table's size; the first five rows are logged."""
    df = records(spark, base_dir)
    for row in profiling.first_rows(df, [KEY, "extracted_at"], 5).collect():
        log.info("overview: %s", row.asDict())
    return profiling.overview(df)


def overview_head(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first n rows by customer then extraction time."""
    return profiling.first_rows(records(spark, base_dir), [KEY, "extracted_at"], n)


def describe(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.describe(records(spark, base_dir), NUMERIC)


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.value_counts(records(spark, base_dir),
                                  ["gender", "Contract", "InternetService", "PaymentMethod", "Churn"])


def imbalance_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.imbalance_ratio(records(spark, base_dir), "Churn")


def grouped_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.grouped_counts(records(spark, base_dir), ["gender", "Churn"])


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    df = records(spark, base_dir)
    return profiling.distinct_values(df, profiling.string_columns(df, exclude=[KEY]))


# -- quality ------------------------------------------------------------------

def check_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    expected = dict(EXPECTED_SCHEMA, Age="double")
    return quality.check_schema(records(spark, base_dir), expected)


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.null_profile(records(spark, base_dir), 20.0)


def duplicate_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_profile(records(spark, base_dir), [KEY], KEY)


def check_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.range_offenders(records(spark, base_dir), CHARGE_BOUNDS)


def check_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.category_offenders(records(spark, base_dir), ALLOWED)


def iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.iqr_outliers(records(spark, base_dir), ["tenure", "MonthlyCharges", "TotalCharges"])


def check_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_rules(records(spark, base_dir), KEY, 10, "MonthlyCharges", 100.0)


def quarantine_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rule names broken by each row; clean and quarantined rows go to separate folders."""
    df = records(spark, base_dir)
    tagged = quality.rule_tags(df, RULES, ["gender", "tenure", "MonthlyCharges", "TotalCharges", "Churn"])
    out_dir = out_dir or run_dir(spark, "quarantine_rows")
    tagged.write.mode("errorifexists").partitionBy("quarantined").parquet(out_dir)
    back = spark.read.parquet(out_dir)
    return back.select(KEY, "extracted_at", "broken", F.col("quarantined").cast("boolean").alias("quarantined"))


def churn_quality_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One-row quality report, written as JSON and read back."""
    report, path = quality.quality_report(records(spark, base_dir), RULES), out_dir or run_dir(spark, "churn_quality_report")
    write_json_report(report, path)
    return spark.read.schema(report.schema).json(path)


# -- features -------------------------------------------------------------------

def tenure_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers(spark, base_dir).select(
        KEY, "tenure", features.bin_right_closed("tenure", features.TENURE_EDGES, features.TENURE_LABELS)
        .alias("tenure_band"))


def churn_derived_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.churn_derived_features(customers(spark, base_dir))


def encode_binary(spark: SparkSession, base_dir: str) -> DataFrame:
    cust = customers(spark, base_dir)
    candidates = profiling.string_columns(cust, exclude=[KEY])
    binary = features.fit_binary_columns(cust, candidates)
    if not binary:
        return spark.createDataFrame([], "customerID string, column_name string, value int")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), features.encode_yes_no(c).alias("value"))
                      for c in binary])
    return cust.select(KEY, F.explode(cells).alias("x")).select(KEY, "x.column_name", "x.value")


def encode_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.label_codes(records(spark, base_dir), ["Contract", "InternetService", "PaymentMethod", "gender"])


def encode_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.one_hot_long(customers(spark, base_dir), KEY, ONE_HOT_COLUMNS)


# -- splits and resampling ----------------------------------------------------------

def split_random(spark: SparkSession, base_dir: str) -> DataFrame:
    return splitting.split_random(customers(spark, base_dir).select(KEY), KEY)


def _stratified(spark: SparkSession, base_dir: str) -> DataFrame:
    cust = _labelled_class(customers(spark, base_dir).select(KEY, "Churn"))
    return splitting.split_stratified(cust, KEY, "churn_class")


def split_stratified(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stratified(spark, base_dir).select(KEY, "churn_class", "split")


def split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = _stratified(spark, base_dir)
    counts = parts.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                        F.avg(F.when(F.col("churn_class") == "yes", 1.0).otherwise(0.0))
                                        .alias("positive_rate"))
    # A window over the three split rows.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("split", "rows", (F.col("rows") / total).alias("share"), "positive_rate")


def stratified_kfold(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    cust = _labelled_class(customers(spark, base_dir).select(KEY, "Churn"))
    return splitting.stratified_folds(cust, KEY, "churn_class", k).select(KEY, "churn_class", "fold")


def _binary_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    cust = _labelled_class(customers(spark, base_dir))
    return (cust.where(F.col("churn_class").isin("yes", "no"))
            .withColumn("label", F.when(F.col("churn_class") == "yes", 1).otherwise(0)))


def rebalance_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    cust = _binary_customers(spark, base_dir).select(KEY, "label")
    return splitting.oversample_minority(cust, KEY, "label").select(KEY, "label", "copy")


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    cust = _labelled_class(customers(spark, base_dir)).where(F.col("churn_class").isin("yes", "no"))
    return splitting.class_weights(cust, "churn_class")


# -- bias -------------------------------------------------------------------------

def _bias_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _labelled_class(records(spark, base_dir))
    return df.where(F.col("churn_class").isin("yes", "no"))


def churn_bias_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """CI, DPL, KL, JS, LP, TVD and KS of the churn label, female customers against the rest."""
    rows = _bias_rows(spark, base_dir)
    counts = bias.facet_counts(rows, is_female("gender"), F.col("churn_class") == "yes")
    report = bias.label_bias_metrics(counts)
    write_json_report(report, out_dir or run_dir(spark, "churn_bias_report"))
    return report


def bias_cddl(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _bias_rows(spark, base_dir)
    return bias.conditional_disparity(rows, is_female("gender"), F.col("churn_class") == "yes", "Contract")


def churn_rate_by_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """After cleaning, the churn rate per tenure band in each split.

    Newest extract per customer (which leaves no duplicates), missing tenure
    filled with its mean, tenure banded, customers split 70/15/15 by churn
    class, then one aggregation by split and band.
    """
    cust = cleaning.latest_per_key(records(spark, base_dir).select(KEY, "extracted_at", "tenure", "Churn"),
                                   [KEY], ["extracted_at"])
    cust = cleaning.impute_mean(cust, ["tenure"])
    banded = _labelled_class(cust).withColumn(
        "tenure_band", features.bin_right_closed("tenure", features.TENURE_EDGES, features.TENURE_LABELS,
                                                 include_lowest=False))
    parts = splitting.split_stratified(banded, KEY, "churn_class")
    return parts.groupBy("split", "tenure_band").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.when(F.col("churn_class") == "yes", 1.0).otherwise(0.0)).alias("churn_rate"))


PREP_NUMERIC = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]
PREP_CATEGORICAL = ["gender", "Contract", "InternetService", "PaymentMethod", "MultipleLines", "OnlineSecurity",
                    "TechSupport", "Partner", "Dependents", "PhoneService", "PaperlessBilling"]


def churn_feature_prep(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Impute, deduplicate, derive, one-hot encode, split and scale; write label-first channels.

    The scaler is fitted on the training split only and applied to all splits.
    Returns the prepared rows with their split.
    """
    from tabml.sources.files import write_channels
    df = customers(spark, base_dir)
    df = cleaning.impute_mean(df, PREP_NUMERIC)
    df = cleaning.impute_mode(df, PREP_CATEGORICAL)
    df = features.churn_derived_features(df, keep=df.columns)
    df = _labelled_class(df).where(F.col("churn_class").isin("yes", "no")).withColumn(
        "label", F.when(F.col("churn_class") == "yes", 1).otherwise(0))
    df = splitting.split_stratified(df, KEY, "churn_class")
    levels = features.fit_levels(df.where(F.col("split") == "train"), PREP_CATEGORICAL + ["tenure_band"])
    encoded = features.one_hot_wide(df.drop("Churn", "churn_class", "extracted_at"), levels)
    numeric = PREP_NUMERIC + ["charges_per_month", "log_total_charges"]
    stats = features.fit_standard(encoded.where(F.col("split") == "train"), numeric)
    scaled = encoded.withColumns({c: features.standard_scaled(c, *stats[c]) for c in numeric})
    feature_cols = [c for c in scaled.columns if c not in (KEY, "label", "split")]
    path = out_dir or run_dir(spark, "churn_feature_prep")
    scaled.select(KEY, "split", "label", *feature_cols).write.mode("errorifexists").parquet(f"{path}/rows")
    prepared = spark.read.parquet(f"{path}/rows")
    write_channels(prepared, f"{path}/channels", "label", feature_cols)
    return prepared
