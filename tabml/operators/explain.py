"""Exact Shapley values against one baseline row.

:func:`tree_shapley_values` explains boosted trees of any width.  It follows the
paths to the leaves: a leaf counts for the features on its path where the row and
the baseline part ways, and its share depends only on how many of them side with each.

:func:`shapley_values` explains any Spark ML model of few features.  For d features, every row is expanded into its 2^d coalitions with an
``explode`` (a fixed fan-out per row, no join).  In a coalition the features of
the subset take the row's values and the others the baseline's.  Because a
Shapley value is a fixed linear combination of the 2^d predictions,

    phi_i = sum over S of f(S) * c_i(S),
    c_i(S) = w(|S| - 1) if i in S, else -w(|S|),   w(s) = s! (d - s - 1)! / d!,

one aggregation per row turns predictions into attributions.  The
coefficients form a broadcast table of 2^d rows, at most 1024.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.operators.boosting import MISSING, Model, Tree, matrix, values

MAX_EXACT_FEATURES = 10


def _weights(d: int) -> list[float]:
    return [math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d) for s in range(d)]


def coalition_coefficients(d: int) -> list[list[float]]:
    """c[i][mask] for feature i and subset bit mask."""
    w = _weights(d)
    out = []
    for i in range(d):
        row = []
        for mask in range(1 << d):
            size = bin(mask).count("1")
            row.append(w[size - 1] if mask >> i & 1 else -w[size])
        out.append(row)
    return out


def shapley_values(model, df: DataFrame, id_col: str, features: Sequence[str], baseline: dict,
                   assemble, prediction_col: str = "prediction") -> DataFrame:
    """Long table ``(id, feature, shap_value)`` plus each row's prediction and the baseline's.

    ``assemble`` turns a DataFrame with the feature columns into the model's
    input (for example a VectorAssembler's transform).
    """
    d = len(features)
    if d > MAX_EXACT_FEATURES:
        raise ValueError(f"exact Shapley values are limited to {MAX_EXACT_FEATURES} features")
    masks = F.sequence(F.lit(0), F.lit((1 << d) - 1))
    expanded = df.select(id_col, *features, F.explode(masks).alias("_mask"))
    mixed = expanded.select(id_col, "_mask", *[
        F.when(F.col("_mask").bitwiseAND(F.lit(1 << i)) != 0, F.col(f).cast("double"))
        .otherwise(F.lit(float(baseline[f]))).alias(f) for i, f in enumerate(features)])
    scored = model.transform(assemble(mixed)).select(id_col, "_mask", F.col(prediction_col).alias("_f"))
    coefs = coalition_coefficients(d)
    table = df.sparkSession.createDataFrame(
        [(m, *[coefs[i][m] for i in range(d)]) for m in range(1 << d)],
        ["_mask", *[f"_c{i}" for i in range(d)]])
    # 2^d coefficient rows: a bounded broadcast.
    scored = scored.join(F.broadcast(table), "_mask")
    aggs = [F.sum(F.col("_f") * F.col(f"_c{i}")).alias(f) for i, f in enumerate(features)]
    full = (1 << d) - 1
    per_row = scored.groupBy(id_col).agg(
        *aggs,
        F.max(F.when(F.col("_mask") == full, F.col("_f"))).alias("prediction"),
        F.max(F.when(F.col("_mask") == 0, F.col("_f"))).alias("baseline_prediction"))
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("shap_value")) for f in features])
    return per_row.select(id_col, "prediction", "baseline_prediction", F.explode(cells).alias("x")) \
        .select(id_col, "x.feature", "x.shap_value", "prediction", "baseline_prediction")


def path_contributions(tree: Tree, x: np.ndarray, baseline: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Each feature's part in ``tree(row) - tree(baseline)`` for rows of bins.

    ``share[a, b]`` is (a - 1)! b! / (a + b)!.  A path is dropped once neither
    row nor baseline can take it.
    """
    out = np.zeros(x.shape)
    todo = [(0, {}, np.ones(len(x), bool))]  # node; per feature, whether row and baseline keep to the path; rows still on it
    while todo:
        node, path, alive = todo.pop()
        if not alive.any():
            continue
        feature = tree.feature[node]
        if feature < 0:
            if not path:
                continue
            own = {f: row & ~base for f, (row, base) in path.items()}
            other = {f: ~row & base for f, (row, base) in path.items()}
            with_row, with_base = sum(map(np.int64, own.values())), sum(map(np.int64, other.values()))
            gain = np.where(alive, tree.value[node] * share[with_row, with_base], 0)
            loss = np.where(alive, tree.value[node] * share[with_base, with_row], 0)
            for f in path:
                out[:, f] += gain * own[f] - loss * other[f]
            continue
        goes = [np.where(b == MISSING, tree.missing_left[node], b <= tree.bin[node]) for b in (x[:, feature], baseline[feature])]
        row, base = path.get(feature, (True, True))
        for child, left in ((2 * node + 1, True), (2 * node + 2, False)):
            kept = row & (goes[0] == left), base & (goes[1] == left)
            todo.append((child, {**path, feature: kept}, alive & (kept[0] | kept[1])))
    return out


def tree_shapley_values(model: Model, df: DataFrame, id_col: str, baseline: dict, output: int = 0) -> DataFrame:
    """Long table ``(id, feature, shap_value)`` plus each row's prediction and the baseline's.

    Explains the margin of one ``output`` of the boosted trees: the value itself
    for squared error, log odds for classes.  ``baseline`` maps each feature to a value; None stands for a missing one.
    """
    names = model.features
    start = model.bins(np.array([[math.nan if baseline[f] is None else float(baseline[f]) for f in names]]))
    trees = [t[output] for t in model.trees]
    deepest = max((len(t.value).bit_length() for t in trees), default=1)
    share = np.array([[math.factorial(a - 1) * math.factorial(b) / math.factorial(a + b) if a else 0.0
                       for b in range(deepest + 1)] for a in range(deepest + 1)])

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_start = float(model.margins(start)[0, output])
        for batch in batches:
            x = model.bins(matrix(batch.column("_x"), len(names)))
            parts = np.zeros(x.shape)
            for tree in trees:
                parts += path_contributions(tree, x, start[0], share)
            made = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(names), parts.ravel())
            scores = pa.array(model.margins(x)[:, output])
            yield pa.RecordBatch.from_arrays([batch.column(0), made, scores, pa.array(np.full(len(x), at_start))],
                                             [id_col, "_parts", "prediction", "baseline_prediction"])

    kind = df.schema[id_col].dataType.simpleString()
    # A small file of many rows is read by one task, but every row walks through all trees: that takes the whole cluster.
    spark = df.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = df.select(id_col, values(names).alias("_x")).repartition(tasks, id_col).mapInArrow(
        explain, f"`{id_col}` {kind}, _parts array<double>, prediction double, baseline_prediction double")
    cells = F.explode(F.arrays_zip(F.array(*map(F.lit, names)).alias("feature"), F.col("_parts").alias("shap_value")))
    return found.select(id_col, cells.alias("x"), "prediction", "baseline_prediction") \
        .select(id_col, "x.feature", "x.shap_value", "prediction", "baseline_prediction")
