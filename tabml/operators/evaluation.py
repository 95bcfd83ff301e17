"""Model evaluation over scored rows: confusion counts, rates, ROC, AUC, regression errors.

Every metric takes optional ``by`` columns so one job evaluates many models or
segments.  Counts are aggregated in Spark; ROC points use the bucketed running
sum so no window covers all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.operators.joins import broadcast_if_small
from tabml.session import ensure_checkpoint_dir
from tabml.operators.ranking import running_sums, spread


def confusion_counts(df: DataFrame, label: str = "y", predicted: Column | None = None,
                     by: Sequence[str] = ()) -> DataFrame:
    """tn, fp, fn, tp per group; ``predicted`` defaults to column ``pred``."""
    p = predicted if predicted is not None else F.col("pred")
    y = F.col(label) == 1
    return df.groupBy(*by).agg(
        F.count_if(~y & ~p).alias("tn"), F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"), F.count_if(y & p).alias("tp"))


def _ratio0(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def rates(counts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """accuracy, precision, recall, f1, specificity, actual and predicted positive rates.

    A zero denominator gives 0.
    """
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    precision = _ratio0(tp, tp + fp)
    recall = _ratio0(tp, tp + fn)
    return counts.select(
        *keep, n.alias("n"),
        _ratio0(tp + tn, n).alias("accuracy"), precision.alias("precision"), recall.alias("recall"),
        _ratio0(2 * precision * recall, precision + recall).alias("f1"),
        _ratio0(tn, tn + fp).alias("specificity"),
        _ratio0(tp + fn, n).alias("actual_rate"), _ratio0(tp + fp, n).alias("predicted_rate"))


def grade(accuracy: Column, recall: Column) -> Column:
    """strong if accuracy > 0.85 and recall > 0.80; acceptable if accuracy > 0.75; else needs_improvement."""
    return (F.when((accuracy > 0.85) & (recall > 0.80), "strong")
            .when(accuracy > 0.75, "acceptable").otherwise("needs_improvement"))


def score_groups(df: DataFrame, score: str = "score", label: str = "y", by: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per distinct score (the input of ROC and AUC)."""
    return df.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))


def _materialized(groups: DataFrame) -> DataFrame:
    """Write the per-score counts once to the shared checkpoint folder.

    They are read several times (bucket totals, running sums, class totals);
    the reliable checkpoint keeps the scored rows from being recomputed each
    time and survives the loss of an executor.  One row per distinct score.
    """
    ensure_checkpoint_dir(groups.sparkSession)
    return groups.checkpoint(eager=True)


def roc_points(df: DataFrame, score: str = "score", label: str = "y", by: Sequence[str] = ()) -> DataFrame:
    """FPR and TPR at each distinct score (positive when score >= t), plus the (0, 0) start.

    Collinear points are kept.  The start row has threshold NULL.
    """
    groups = _materialized(score_groups(df, score, label, by))
    spread_groups, bucket = spread(groups.withColumn("_neg_score", -F.col(score)), "_neg_score", by)
    desc = running_sums(spread_groups, [F.col("_neg_score")], bucket, ["pos", "neg"], partition_cols=by)
    totals = groups.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    if by:
        # One totals row per group (endpoints, models): broadcast after a size check.
        pts = desc.join(broadcast_if_small(totals), list(by))
    else:
        t = totals.first()
        pts = desc.withColumn("P", F.lit(t["P"] if t else 0)).withColumn("N", F.lit(t["N"] if t else 0))
    out = pts.select(*by, F.col(score).alias("threshold"),
                     F.try_divide(F.col("neg_cum").cast("double"), F.col("N")).alias("fpr"),
                     F.try_divide(F.col("pos_cum").cast("double"), F.col("P")).alias("tpr"))
    start = totals.select(*by, F.lit(None).cast("double").alias("threshold"),
                          F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
                          F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return start.unionByName(out)


def roc_auc(df: DataFrame, score: str = "score", label: str = "y", by: Sequence[str] = ()) -> DataFrame:
    """Exact AUC: (pairs a positive scores higher + half the ties) / (P * N); NULL with one class."""
    groups = _materialized(score_groups(df, score, label, by))
    spread_groups, bucket = spread(groups, score, by)
    asc = running_sums(spread_groups, [F.col(score)], bucket, ["neg"], partition_cols=by)
    wins = asc.select(*by, (F.col("pos") * (F.col("neg_cum") - F.col("neg") + F.col("neg") / 2.0)).alias("w"),
                      "pos", "neg")
    return wins.groupBy(*by).agg(
        F.try_divide(F.sum("w"), (F.sum("pos") * F.sum("neg")).cast("double")).alias("auc"))


def youden(points: DataFrame) -> DataFrame:
    """The ROC point with the largest tpr - fpr; the highest threshold on ties."""
    cand = points.where(F.col("threshold").isNotNull()).withColumn("j", F.col("tpr") - F.col("fpr"))
    best = cand.agg(F.max(F.struct("j", "threshold", "tpr", "fpr")).alias("b"))
    return best.select("b.threshold", "b.tpr", "b.fpr", "b.j").where(F.col("threshold").isNotNull())


def regression_errors(df: DataFrame, actual: str = "actual", predicted: str = "prediction",
                      by: Sequence[str] = ()) -> DataFrame:
    """n, RMSE, MAE, R^2 (1 - MSE / population variance), MAPE in percent over non-zero actuals."""
    err = F.col(predicted) - F.col(actual)
    nz = F.col(actual) != 0
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("_mse"), F.var_pop(actual).alias("_var"),
        (F.lit(100.0) * F.avg(F.when(nz, F.abs(err) / F.abs(F.col(actual))))).alias("mape"),
        F.count_if(~nz).alias("zero_actuals"),
    ).select(*by, "n", "rmse", "mae",
             F.when(F.col("_var") != 0, 1 - F.col("_mse") / F.col("_var")).alias("r2"),
             "mape", "zero_actuals")


def log_loss(df: DataFrame, score: str = "score", label: str = "y") -> DataFrame:
    """Binary cross-entropy (each log floored at -100) and accuracy with a strict 0.5 cut."""
    p = F.col(score)
    y = F.col(label)
    ln_p = F.greatest(F.coalesce(F.when(p > 0, F.log(p)), F.lit(-100.0)), F.lit(-100.0))
    ln_q = F.greatest(F.coalesce(F.when(p < 1, F.log(1 - p)), F.lit(-100.0)), F.lit(-100.0))
    return df.agg(F.count(F.lit(1)).alias("n"),
                  F.avg(-(y * ln_p + (1 - y) * ln_q)).alias("loss"),
                  F.avg(F.when((p > 0.5) == (y == 1), 1.0).otherwise(0.0)).alias("accuracy"))
