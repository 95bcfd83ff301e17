"""Evaluation jobs of the deployed models against labels that arrived later."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.functions.columns import is_female, parse_decimal, utc_day
from tabml.functions.payloads import is_one_line
from tabml.operators import bias, evaluation
from tabml.operators.quantiles import exact_quantiles
from tabml.plans import churn, traffic

CUTOFFS = [0.3, 0.5, 0.7]
# What a variant must reach before it is promoted.
PROMOTION_P99_MS, PROMOTION_F1, PROMOTION_DPL = 100.0, 0.85, 0.1


def _predicted(threshold: float = traffic.THRESHOLD):
    return F.col("score") >= threshold


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = traffic.scored_churn(spark, base_dir)
    return evaluation.confusion_counts(scored, "y", _predicted(), by=["endpoint"])


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = confusion_matrix(spark, base_dir)
    return evaluation.rates(counts, keep=["endpoint"])


def grade_model(spark: SparkSession, base_dir: str) -> DataFrame:
    m = classification_metrics(spark, base_dir)
    return m.select("endpoint", "accuracy", "recall",
                    evaluation.grade(F.col("accuracy"), F.col("recall")).alias("grade"))


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics at each cut-off from one pass: the cut-offs are exploded beside each row."""
    scored = traffic.scored_churn(spark, base_dir)
    swept = scored.select("y", "score", F.explode(F.array(*[F.lit(c) for c in CUTOFFS])).alias("cutoff"))
    counts = evaluation.confusion_counts(swept, "y", F.col("score") >= F.col("cutoff"), by=["cutoff"])
    return evaluation.rates(counts, keep=["cutoff"]).select(
        "cutoff", "accuracy", "precision", "recall", "f1", "specificity")


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.roc_points(traffic.scored_churn(spark, base_dir))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.roc_auc(traffic.scored_churn(spark, base_dir), by=["endpoint"])


def youden_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.youden(roc_curve(spark, base_dir))


def log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.log_loss(traffic.scored_churn(spark, base_dir))


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.regression_errors(traffic.house_predictions(spark, base_dir))


def attach_ground_truth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct request with its final label by id (left join; labels of unknown ids drop)."""
    req = traffic.requests(spark, base_dir, ["endpoint", "ts", "response"])
    return req.join(traffic.final_labels(spark, base_dir), "request_id", "left").select(
        "request_id", "endpoint", "ts", "response", "actual", "label_ts")


def apply_threshold(spark: SparkSession, base_dir: str, threshold: float = traffic.THRESHOLD) -> DataFrame:
    """Yes/No classes of churn-rt-prod scores with an inclusive and a strict cut."""
    req = (traffic.requests(spark, base_dir, ["endpoint", "status_code", "response"])
           .where((F.col("endpoint") == "churn-rt-prod") & (F.col("status_code") == 200)
                  & F.col("response").isNotNull() & is_one_line("response"))
           .select("request_id", parse_decimal("response").alias("score"))
           .where(F.col("score").isNotNull()))
    return req.select("request_id", "score", yes_no(F.col("score") >= threshold).alias("inclusive"),
                      yes_no(F.col("score") > threshold).alias("strict"))


def yes_no(cond) -> F.Column:
    return F.when(cond, "Yes").otherwise("No")


def _caller_facets(spark: SparkSession, base_dir: str, by_day: bool) -> DataFrame:
    """Predicted positives per caller (and day), joined to the caller's newest extract.

    Requests are aggregated per caller before the join, so a caller sending a
    large share of the traffic becomes one row per day, not a skewed join key.
    """
    scored = traffic.scored_churn(spark, base_dir)
    keys = ["customer_id"] + (["day"] if by_day else [])
    if by_day:
        scored = scored.withColumn("day", utc_day("ts"))
    per_caller = scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                           F.count_if(_predicted()).alias("pos"))
    return _with_gender(spark, base_dir, per_caller)


def _with_gender(spark: SparkSession, base_dir: str, per_caller: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``is_d`` (female) and the columns ``keep`` of each caller's newest extract; callers without one stay."""
    people = churn.customers(spark, base_dir).select(F.col("customerID").alias("customer_id"), "gender", *keep)
    return per_caller.join(people, "customer_id", "left").withColumn("is_d", is_female("gender"))


def _facet_rates(facets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    counts = facets.groupBy(*by).agg(*[
        F.coalesce(F.sum(F.when(side, F.col(c))), F.lit(0)).alias(f"{c}_{name}")
        for c in ("n", "pos") for name, side in (("a", ~F.col("is_d")), ("d", F.col("is_d")))])
    return bias.prediction_rates(counts, by)


def bias_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _facet_rates(_caller_facets(spark, base_dir, by_day=False))


def bias_cddpl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Disparity of predicted churn for female customers in each contract subgroup, and over all."""
    callers = traffic.scored_churn(spark, base_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_predicted()).alias("pos"))
    facets = _with_gender(spark, base_dir, callers, ["Contract"]).withColumn("neg", F.col("n") - F.col("pos"))
    counts = facets.groupBy(F.col("Contract").alias("subgroup")).agg(
        F.sum("n").alias("rows"), F.sum("neg").alias("neg"), F.sum("pos").alias("pos"),
        *[F.sum(F.when(F.col("is_d"), F.col(c)).otherwise(0)).alias(f"{c}_d") for c in ("neg", "pos")])
    return bias.subgroup_disparity(counts)


def promotion_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each served variant against the promotion criteria; ``promote`` when it meets all of them.

    Current traffic is judged: latency everywhere, F1 and fairness of the churn
    variants, and the price variant's error against its own in the baseline period.
    """
    served = ["endpoint", "variant"]
    now = ~traffic.baseline_flag()
    req = traffic.requests(spark, base_dir, [*served, "ts", "model_latency_ms"]).where(now)
    key = F.to_json(F.struct(*served)).alias("served")
    p99 = exact_quantiles(req.select(key, "model_latency_ms"), "served", "model_latency_ms", [0.99])
    # One row per endpoint and variant from here on.
    current = req.select(*served, key).distinct().join(p99.select("served", "quantile"), "served", "left")

    scored = traffic.scored_churn(spark, base_dir, keep=["variant"]).where(now)
    f1 = evaluation.rates(evaluation.confusion_counts(scored, "y", _predicted(), by=served), keep=served)
    callers = scored.groupBy(*served, "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_predicted()).alias("pos"))
    fairness = _facet_rates(_with_gender(spark, base_dir, callers), served)
    houses = traffic.house_predictions(spark, base_dir, keep=["endpoint", "variant", "ts"])
    errors = houses.withColumn("e", F.pow(F.col("prediction") - F.col("actual"), 2)).groupBy(*served).agg(
        F.sqrt(F.avg(F.when(now, F.col("e")))).alias("rmse"), F.sqrt(F.avg(F.when(~now, F.col("e")))).alias("rmse_before"))
    found = (current.join(f1.select(*served, "f1"), served, "left")
             .join(fairness.select(*served, F.abs("dppl").alias("dpl")), served, "left").join(errors, served, "left"))

    churns, prices = F.col("endpoint").isin(*traffic.CHURN_ENDPOINTS), F.col("endpoint") == traffic.HOUSE_ENDPOINT
    criteria = [("p99_latency", F.lit(True), F.col("quantile"), F.lit(PROMOTION_P99_MS)),
                ("f1", churns, F.col("f1"), F.lit(PROMOTION_F1)), ("dpl", churns, F.col("dpl"), F.lit(PROMOTION_DPL)),
                ("rmse", prices, F.col("rmse"), F.col("rmse_before"))]
    cells = F.array(*[F.struct(F.lit(name).alias("criterion"), applies.alias("applies"), value.alias("value"),
                               limit.alias("limit_value")) for name, applies, value, limit in criteria])
    rows = found.select(*served, F.explode(cells).alias("c")).where("c.applies").select(*served, "c.*").drop("applies")
    value, limit = F.col("value"), F.col("limit_value")
    passed = F.coalesce(F.when(F.col("criterion") == "f1", value > limit).otherwise(value < limit), F.lit(False))
    return rows.withColumn("passed", passed).withColumn(
        "promote", F.bool_and("passed").over(Window.partitionBy(*served)))


def drift_bias(spark: SparkSession, base_dir: str) -> DataFrame:
    facets = _caller_facets(spark, base_dir, by_day=True)
    counts = facets.groupBy("day").agg(
        F.coalesce(F.sum(F.when(~F.col("is_d"), F.col("n"))), F.lit(0)).alias("n_a"),
        F.coalesce(F.sum(F.when(F.col("is_d"), F.col("n"))), F.lit(0)).alias("n_d"),
        F.sum(F.when(~F.col("is_d"), F.col("pos"))).alias("pos_a"),
        F.sum(F.when(F.col("is_d"), F.col("pos"))).alias("pos_d"))
    q_a = F.try_divide(F.col("pos_a").cast("double"), F.col("n_a"))
    q_d = F.try_divide(F.col("pos_d").cast("double"), F.col("n_d"))
    dppl = q_a - q_d
    return counts.select("day", "n_a", "n_d", dppl.alias("dppl"),
                         F.coalesce(F.abs(dppl) > 0.1, F.lit(False)).alias("flagged"))


def drift_model_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = traffic.scored_churn(spark, base_dir)
    correct = F.when(_predicted() == (F.col("y") == 1), 1.0).otherwise(0.0)
    in_base = traffic.baseline_flag()
    daily = scored.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"), F.avg(correct).alias("accuracy"),
        F.sum(F.when(in_base, correct)).alias("_base_ok"), F.count_if(in_base).alias("_base_n"))
    # The baseline accuracy comes from the per-day sums: a window over one row per day.
    every_day = Window.partitionBy()
    base = F.sum("_base_ok").over(every_day) / F.sum("_base_n").over(every_day)
    return daily.select("day", "n", "mean_score", "accuracy", (1 - F.col("accuracy")).alias("error_rate"),
                        (F.col("accuracy") - base).alias("delta_accuracy"))
