"""Model training, tuning, evaluation and explanation, with boosted trees of this library and Spark MLlib.

Models cannot reproduce another library's fits, so these jobs are checked by
invariants: a model beats a constant predictor, a reloaded model scores the
same, Shapley values add up to the prediction minus the baseline prediction.
"""

from __future__ import annotations

import json
import logging
import math
import random

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.payloads import CHURN_FIELDS, HOUSE_FIELDS, csv_numbers, is_one_line
from tabml.operators import boosting, evaluation, explain, features, network, splitting
from tabml.operators.boosting import Booster, Model, Settings, Trial
from tabml.operators.ranking import row_numbers
from tabml.plans import churn, housing, traffic
from tabml.session import run_dir
from tabml.sources.files import json_lines

log = logging.getLogger(__name__)

HOUSE_FEATURES = ["longitude", "latitude", "housing_median_age", "total_rooms", "total_bedrooms", "population",
                  "households", "median_income"]
LABEL = "median_house_value"
SEED = 42
HOUSE_TREES = Settings(rounds=100, depth=5, rate=0.2, row_sampling=0.8, column_sampling=0.8)
EARLY_STOP = Settings(rounds=200, depth=5, rate=0.1, row_sampling=0.8, min_child_weight=6, gamma=4, patience=10)
CHURN_TREES = Settings(rounds=50, depth=5, rate=0.1)
# Search ranges of the tuning jobs; the rate is drawn on a log scale.
TUNING_RANGES = {"depth": (3, 10), "rate": (0.01, 0.5), "rounds": (50, 300), "row_sampling": (0.5, 1.0),
                 "column_sampling": (0.5, 1.0), "min_child_weight": (1, 10)}
TRIALS, PARALLEL = 20, 4
# Boosting rounds of each rung of the search by budget.
RUNGS = [50, 100, 200, 300]
PRICE_TIERS = ["budget", "mid_range", "luxury"]
RMSE_GATE = 50000.0
CHURN_NUMERIC = ["tenure", "MonthlyCharges", "TotalCharges", "SeniorCitizen"]
CHURN_CATEGORICAL = ["Contract", "InternetService", "PaymentMethod"]


# -- data preparation ----------------------------------------------------------------

def house_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocks with NULL features filled by the training split's means, and a 70/15/15 split."""
    blocks = housing.blocks(spark, base_dir)
    parts = splitting.split_random(blocks, "block_id")
    means = features.fit_standard(parts.where(F.col("split") == "train"), HOUSE_FEATURES)
    filled = parts.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(means[f][0])) for f in HOUSE_FEATURES})
    return filled.withColumn(LABEL, F.col(LABEL).cast("double"))


def churn_frame(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    """Customers with a yes/no label, numeric gaps filled, categoricals one-hot encoded, and a split."""
    cust = churn.customers(spark, base_dir).withColumn("churn_class", F.lower(F.trim("Churn")))
    cust = cust.where(F.col("churn_class").isin("yes", "no")).withColumn(
        "label", F.when(F.col("churn_class") == "yes", 1.0).otherwise(0.0))
    parts = splitting.split_stratified(cust, "customerID", "churn_class")
    train = parts.where(F.col("split") == "train")
    means = features.fit_standard(train, CHURN_NUMERIC)
    filled = parts.withColumns({c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")),
                                              F.lit(means[c][0])) for c in CHURN_NUMERIC})
    encoded, vectors = features.level_vectors(train, filled, CHURN_CATEGORICAL)
    return encoded, CHURN_NUMERIC + vectors


def fit_house_trees(frame: DataFrame, settings: Settings) -> Trial:
    """Squared-error trees on the training split, with the loss on the validation split after each round."""
    rows = frame.where(F.col("split").isin("train", "validation")).withColumn("validates", F.col("split") == "validation")
    return boosting.fit(rows, HOUSE_FEATURES, LABEL, "block_id", settings, "validates")


def rmse(model: Model, rows: DataFrame) -> float | None:
    """Root mean squared error; None without rows."""
    error = F.col("scores")[0] - F.col(LABEL)
    return model.predict(rows, [LABEL]).select(F.sqrt(F.avg(error * error))).first()[0]


# -- jobs ----------------------------------------------------------------------------------

def train_gbt_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Squared-error boosted trees on the training split; validation RMSE and a constant baseline."""
    frame = house_frame(spark, base_dir)
    trial = fit_house_trees(frame, HOUSE_TREES)
    valid = frame.where(F.col("split") == "validation")
    constant = valid.select(F.sqrt(F.avg((F.col(LABEL) - float(trial.model.base[0])) ** 2)), F.count("*")).first()
    row = ("gbt_regressor", len(trial.model.trees), frame.where(F.col("split") == "train").count(), constant[1],
           rmse(trial.model, valid), constant[0])
    return spark.createDataFrame([row], "model string, rounds int, train_rows long, validation_rows long, "
                                        "validation_rmse double, constant_rmse double")


def train_early_stopping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted trees that train until ten rounds bring no validation gain; no later round is fitted."""
    trial = fit_house_trees(house_frame(spark, base_dir), EARLY_STOP)
    best = math.sqrt(trial.history[trial.best_round - 1]) if trial.history else None
    return spark.createDataFrame([(trial.best_round, len(trial.history), EARLY_STOP.rounds, best)],
                                 "best_round int, stopping_round int, max_rounds int, validation_rmse double")


def train_gbt_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted-tree churn classifier; validation AUC, accuracy and log loss."""
    frame, _ = churn_frame(spark, base_dir)
    codes = [f"{c}_code" for c in CHURN_CATEGORICAL]
    indexer = StringIndexer(inputCols=CHURN_CATEGORICAL, outputCols=codes, handleInvalid="keep", stringOrderType="alphabetAsc")
    rows = indexer.fit(frame.where(F.col("split") == "train")).transform(frame)
    model = boosting.fit(rows.where(F.col("split") == "train"), [*CHURN_NUMERIC, *codes], "label", churn.KEY, CHURN_TREES, objective="logistic").model
    scored = model.predict(rows.where(F.col("split") == "validation"), ["label"]).select(
        F.col("scores")[0].alias("score"), F.col("label").cast("int").alias("y"))
    auc = evaluation.roc_auc(scored).first()["auc"]
    loss = evaluation.log_loss(scored).first()
    return spark.createDataFrame([{"model": "gbt_classifier", "validation_rows": loss["n"], "auc": auc,
                                   "accuracy": loss["accuracy"], "log_loss": loss["loss"]}])


def classify_price_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted trees that tell a house's price tier from its other properties, as a confusion table.

    The first four fifths of the source files, by name, train; the rest validate.
    Every pair of tiers has a row.  Nothing that holds the price is a feature.
    """
    sales = housing.transform_sales(housing.raw_sales(spark, base_dir), 0, keep=["source_file"])
    sales = sales.withColumn("zip_area", F.substring("zip_code", 1, 5).cast("double")).withColumn("key", F.xxhash64(*sales.columns))
    tier = F.array_position(F.array(*map(F.lit, PRICE_TIERS)), F.col("price_category")).cast("int") - 1
    files = row_numbers(sales.select("source_file").distinct(), ["source_file"], name="file_no")
    files = files.withColumn("validates", F.col("file_no") > files.count() * 4 // 5)
    rows = sales.withColumn("tier", tier).join(files, "source_file")
    names = ["num_bedrooms", "num_bathrooms", "sq_ft_living", "sq_ft_lot", "year_built", "year_renovated", "zip_area"]
    model = boosting.fit(rows.where("not validates"), names, "tier", "key", HOUSE_TREES, objective="softmax", classes=len(PRICE_TIERS)).model
    guess = F.array_position("scores", F.array_max("scores")).cast("int") - 1
    found = model.predict(rows.where("validates"), ["tier"]).groupBy("tier", guess.alias("guess")).count().collect()
    counts = {(r.tier, r.guess): r["count"] for r in found}
    pairs = [(a, p, counts.get((i, j), 0), sum(n for (t, _), n in counts.items() if t == i))
             for i, a in enumerate(PRICE_TIERS) for j, p in enumerate(PRICE_TIERS)]
    return spark.createDataFrame(pairs, "actual string, predicted string, rows long, actual_rows long")


def train_mlp_churn(spark: SparkSession, base_dir: str, epochs: int = 10) -> DataFrame:
    """Two 64-unit hidden layers with dropout on standardised features; loss and accuracy after each epoch."""
    frame, cols = churn_frame(spark, base_dir)
    raw = VectorAssembler(inputCols=cols, outputCol="raw").transform(frame)
    scaler = StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True).fit(raw.where(F.col("split") == "train"))
    rows = scaler.transform(raw).where(F.col("split") != "test").select(
        churn.KEY, "label", vector_to_array("scaled").alias("features"), (F.col("split") == "validation").alias("validates"))
    trained = network.fit(rows, "features", "label", churn.KEY, "validates", hidden=(64, 64), epochs=epochs, dropout=0.3)
    return spark.createDataFrame([(h["epoch"], h["split"], h["loss"], h["accuracy"]) for h in trained.history],
                                 "epoch int, split string, loss double, accuracy double")


def drawn_settings(rng: random.Random, rounds: int | None = None) -> Settings:
    """Random settings within the search ranges; ``rounds`` are drawn too unless given."""
    r = TUNING_RANGES
    return Settings(depth=rng.randint(*r["depth"]), rate=math.exp(rng.uniform(*map(math.log, r["rate"]))),
                    row_sampling=rng.uniform(*r["row_sampling"]), column_sampling=rng.uniform(*r["column_sampling"]),
                    min_child_weight=rng.randint(*r["min_child_weight"]), rounds=rounds or rng.randint(*r["rounds"]), seed=SEED)


def tune_gbt(spark: SparkSession, base_dir: str, trials: int = TRIALS, parallel: int = PARALLEL) -> DataFrame:
    """Seeded random search, ``parallel`` trials at a time; all trials with the best flagged."""
    rows = house_frame(spark, base_dir).where(F.col("split") != "test").withColumn("validates", F.col("split") == "validation")
    booster, rng = Booster(rows, HOUSE_FEATURES, LABEL, "block_id", "validates"), random.Random(SEED)
    tried = [booster.add(drawn_settings(rng)) for _ in range(trials)]
    booster.grow(tried, at_once=parallel)
    booster.close()
    errors = [math.sqrt(t.history[-1]) if t.history else None for t in tried]
    best = min(range(trials), key=lambda i: (errors[i] is None, errors[i], i))
    found = [(i + 1, t.settings.depth, t.settings.rate, t.settings.rounds, t.settings.row_sampling, t.settings.column_sampling,
              int(t.settings.min_child_weight), errors[i], i == best) for i, t in enumerate(tried)]
    return spark.createDataFrame(found, "trial int, max_depth int, learning_rate double, rounds int, row_sampling double, "
                                        "column_sampling double, min_child_weight int, validation_rmse double, best boolean")


def tuning_trials_by_budget(spark: SparkSession, base_dir: str, trials: int = TRIALS) -> DataFrame:
    """Successive halving: after each rung the better half of the trials goes on, from where it is, to more rounds.

    One row per rung and trial in it.  No round is ever fitted twice, so a
    trial's rounds are also what it has cost.
    """
    blocks = splitting.split_ordered(housing.blocks(spark, base_dir), "block_id")
    indexer = StringIndexer(inputCol="ocean_proximity", outputCol="ocean_code", handleInvalid="keep", stringOrderType="alphabetAsc")
    blocks = indexer.fit(blocks).transform(blocks).withColumn("validates", F.col("split") == "validation")
    booster, rng = Booster(blocks, [*HOUSE_FEATURES, "ocean_code"], LABEL, "block_id", "validates"), random.Random(SEED)
    going, found = [booster.add(drawn_settings(rng, RUNGS[-1])) for _ in range(trials)], []
    for rung, rounds in enumerate(RUNGS, start=1):
        booster.grow(going, rounds - len(going[0].model.trees))
        going.sort(key=lambda t: (t.history[-1], t.number))
        kept = 0 if rounds == RUNGS[-1] else -(-len(going) // 2)
        for rank, t in enumerate(going, start=1):
            s = t.settings
            found.append((rung, rank, t.number + 1, s.depth, s.rate, s.row_sampling, s.column_sampling, int(s.min_child_weight),
                          rounds, len(t.model.trees), math.sqrt(t.history[-1]), rank <= kept))
        going = going[:kept]
    booster.close()
    return spark.createDataFrame(found, "rung int, rank int, trial int, max_depth int, learning_rate double, row_sampling double, "
                                        "column_sampling double, min_child_weight int, rounds int, rounds_spent int, "
                                        "validation_rmse double, promoted boolean")


def model_round_trip(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Save the churn pipeline (scaler included) and its metadata; reload; compare every score."""
    frame, cols = churn_frame(spark, base_dir)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
                            GBTClassifier(labelCol="label", seed=SEED, maxDepth=4, maxIter=20)])
    model = pipe.fit(frame.where(F.col("split") == "train"))
    path = path or run_dir(spark, "churn_model")
    model.write().save(f"{path}/model")
    meta = {"features": cols, "label": "Churn", "classes": ["no", "yes"], "model": "gbt_classifier"}
    spark.createDataFrame([(json.dumps(meta),)], "metadata string").coalesce(1).write.text(f"{path}/metadata")
    loaded = PipelineModel.load(f"{path}/model")
    a = model.transform(frame).select("customerID", vector_to_array("probability")[1].alias("p1"))
    b = loaded.transform(frame).select("customerID", vector_to_array("probability")[1].alias("p2"))
    both = a.join(b, "customerID")
    return both.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col("p1") != F.col("p2")).alias("mismatches"),
                    F.max(F.abs(F.col("p1") - F.col("p2"))).alias("max_abs_diff"))


def shap_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact Shapley values of the house-price model for every block, baseline = feature means."""
    frame = house_frame(spark, base_dir)
    means = features.fit_standard(frame.where(F.col("split") == "train"), HOUSE_FEATURES)
    model = fit_house_trees(frame, HOUSE_TREES).model
    return explain.tree_shapley_values(model, frame, "block_id", {f: means[f][0] for f in HOUSE_FEATURES})


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features ranked by mean absolute Shapley value; share of the total attribution."""
    from pyspark.sql import Window
    phi = shap_values(spark, base_dir)
    imp = phi.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
    # Windows over one row per feature.
    return imp.select("feature", "mean_abs_shap",
                      (F.col("mean_abs_shap") / F.sum("mean_abs_shap").over(Window.partitionBy())).alias("share"),
                      F.row_number().over(Window.orderBy(F.col("mean_abs_shap").desc(), "feature")).alias("rank"))


def train_evaluate_gate(spark: SparkSession, base_dir: str, threshold: float = RMSE_GATE,
                        registry_dir: str | None = None) -> DataFrame:
    """Prepare, split, train, test, gate; the model is registered only when the gate passes."""
    frame = house_frame(spark, base_dir)
    model = fit_house_trees(frame, HOUSE_TREES).model
    test_rmse = rmse(model, frame.where(F.col("split") == "test"))
    passed = test_rmse is not None and test_rmse < threshold
    registered = None
    if passed:
        root = registry_dir or run_dir(spark, "model_registry")
        registered = f"{root}/house-price/model"
        model.save(spark, registered)
        spark.createDataFrame([{"package_group": "house-price", "model_path": registered,
                                "test_rmse": test_rmse, "approval_status": "Approved"}]) \
            .write.mode("append").json(f"{root}/events")
    return spark.createDataFrame([{"test_rmse": test_rmse, "threshold": threshold, "passed": passed,
                                   "registered_path": registered}],
                                 "test_rmse double, threshold double, passed boolean, registered_path string")


# -- batch scoring with a trained model ---------------------------------------------------------

def _labelled_house_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    req = (traffic.requests(spark, base_dir, ["endpoint", "payload"])
           .where((F.col("endpoint") == traffic.HOUSE_ENDPOINT) & is_one_line("payload"))
           .withColumn("_x", csv_numbers("payload", len(HOUSE_FIELDS))).where(F.col("_x").isNotNull()))
    labels = traffic.final_labels(spark, base_dir).select("request_id", F.col("actual").alias("label"))
    return req.join(labels, "request_id").select(*[F.col("_x")[i].alias(f) for i, f in enumerate(HOUSE_FIELDS)],
                                                 "label")


def batch_score_payloads(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train a price model on labelled single-line requests, score every line of every payload."""
    from tabml.operators.scoring import payload_lines
    assembler = VectorAssembler(inputCols=HOUSE_FIELDS, outputCol="features")
    model = LinearRegression(labelCol="label").fit(assembler.transform(_labelled_house_lines(spark, base_dir)))
    req = traffic.requests(spark, base_dir, ["endpoint", "payload"]).where(F.col("endpoint") == traffic.HOUSE_ENDPOINT)
    lines = payload_lines(req.select("request_id", "payload"))
    parsed = lines.withColumn("_x", csv_numbers("line", len(HOUSE_FIELDS)))
    ok = parsed.where(F.col("_x").isNotNull()).select(
        "request_id", "line_no", *[F.col("_x")[i].alias(f) for i, f in enumerate(HOUSE_FIELDS)])
    scored = model.transform(assembler.transform(ok)).select("request_id", "line_no", "prediction")
    bad = parsed.where(F.col("_x").isNull()).select("request_id", "line_no",
                                                    F.lit(None).cast("double").alias("prediction"))
    return json_lines(scored.unionByName(bad), out_dir or run_dir(spark, "batch_score_payloads"))


def score_custom_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user model loaded once per executor and applied to Arrow batches of churn request features.

    The model here is a logistic scorer whose weights are fitted on labelled
    churn requests; any callable taking a NumPy batch works the same way.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector, predict_batch_udf
    feats = traffic.churn_features(spark, base_dir, stored=True)
    train = traffic.labelled_churn_features(spark, base_dir, feats)
    lr = LogisticRegression(labelCol="label", maxIter=50).fit(train.select(array_to_vector("x").alias("features"), "label"))
    coef = lr.coefficients.toArray().tolist()
    intercept = float(lr.intercept)

    def make_predict_fn():
        import numpy as np
        w = np.asarray(coef)

        def predict(batch):
            z = batch @ w + intercept
            return 1.0 / (1.0 + np.exp(-z))
        return predict

    from pyspark.sql.types import DoubleType
    scorer = predict_batch_udf(make_predict_fn, return_type=DoubleType(), batch_size=4096,
                               input_tensor_shapes=[[len(CHURN_FIELDS)]])
    return feats.select("request_id", "endpoint", scorer(F.col("x")).alias("churn_probability"))


SMOTE_FEATURES = ["tenure", "MonthlyCharges", "TotalCharges"]
SMOTE_K = 5


def smote(spark: SparkSession, base_dir: str, k: int = SMOTE_K) -> DataFrame:
    """Synthetic minority rows interpolated towards one of the k nearest minority neighbours.

    Neighbours come from the exact grid kNN join in standardised space.  The
    minority class gets M - m synthetic rows in total, spread evenly over its
    rows; the neighbour and the interpolation factor of each synthetic row are
    hashes of (customer, copy), so the result is reproducible.
    """
    from tabml.functions.columns import hash_unit
    from tabml.operators import neighbors
    cust = churn.customers(spark, base_dir).withColumn("churn_class", F.lower(F.trim("Churn")))
    cust = cust.where(F.col("churn_class").isin("yes", "no"))
    cust = cust.withColumns({c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in SMOTE_FEATURES})
    means = features.fit_standard(cust, SMOTE_FEATURES)
    cust = cust.withColumns({c: F.coalesce(F.col(c), F.lit(means[c][0])) for c in SMOTE_FEATURES})
    sizes = {r["churn_class"]: r["n"] for r in cust.groupBy("churn_class").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return spark.createDataFrame([], "customerID string, copy int, neighbour string, tenure double, "
                                         "MonthlyCharges double, TotalCharges double, churn_class string")
    (minority, m), (_, big) = sorted(sizes.items(), key=lambda kv: (kv[1], kv[0]))
    need = big - m
    base, extra = divmod(need, m)
    minor = cust.where(F.col("churn_class") == minority).select("customerID", *SMOTE_FEATURES)
    z = minor.select("customerID", *[features.standard_scaled(c, *means[c]).alias(c) for c in SMOTE_FEATURES])
    nn = neighbors.knn(z, z.withColumnRenamed("customerID", "nb_id"), "customerID", "nb_id",
                       SMOTE_FEATURES, k, exclude_self=True)
    ranked = splitting._hash_rank(minor, "customerID", "smote-extra")
    copies = F.lit(base) + F.when(F.col("_rank") <= extra, 1).otherwise(0)
    per_row = ranked.withColumn("_copies", copies).where(F.col("_copies") > 0)
    expanded = per_row.select("customerID", *SMOTE_FEATURES,
                              F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))
    n_nb = nn.groupBy("customerID").agg(F.count(F.lit(1)).alias("_k"))
    pick = expanded.join(n_nb, "customerID").withColumn(
        "rank", (F.floor(hash_unit("smote-neighbour", "customerID", "copy") * F.col("_k")) + 1).cast("int"))
    chosen = pick.join(nn.select("customerID", "rank", "nb_id"), ["customerID", "rank"])
    nb_vals = minor.select(F.col("customerID").alias("nb_id"), *[F.col(c).alias(f"nb_{c}") for c in SMOTE_FEATURES])
    u = hash_unit("smote-gap", "customerID", "copy")
    out = chosen.join(nb_vals, "nb_id").select(
        "customerID", F.col("copy").cast("int"), F.col("nb_id").alias("neighbour"),
        *[(F.col(c) + u * (F.col(f"nb_{c}") - F.col(c))).alias(c) for c in SMOTE_FEATURES])
    return out.withColumn("churn_class", F.lit(minority))
