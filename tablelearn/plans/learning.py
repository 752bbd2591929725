"""Training, scoring, evaluating and saving models.

Each job reads its table, keeps valid rows (copies once), splits with a keyed
seeded draw when it holds out a test part, fits a ``pyspark.ml`` model with
fixed parameters and returns one scored row per point.  ``*_write`` variants
also save the model, reload it and write side outputs.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassificationModel, DecisionTreeClassifier, LinearSVC, LinearSVCModel,
    LogisticRegression, LogisticRegressionModel, NaiveBayes, NaiveBayesModel,
)
from pyspark.ml.clustering import KMeans, KMeansModel, LDA
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions import vectors as V
from tablelearn.functions.checks import (
    finite_vector, is_finite, non_negative_vector, strictly_ascending, valid_rating,
)
from tablelearn.functions.text import tokens
from tablelearn.functions.timeparts import utc_micros
from tablelearn.operators.factorisation import Factorisation
from tablelearn.operators.learning import (
    LinearWeights, dense_vectors, gradient_descent_least_squares, kmeans_by_size, sparse_vectors, spread,
)
from tablelearn.operators import bayes, metrics
from tablelearn.operators.sampling import split_column
from tablelearn.operators.linalg import ridge_from_moments, squared_error
from tablelearn.operators.stats import collect_moments, independence_tests
from tablelearn.operators.sgd import HINGE, LOGISTIC, sgd_fit, sparse_margin
from tablelearn.operators.topics import topic_mixtures
from tablelearn.plans.ratings import catalogue, merge_current, normalised_genre, ratings
from tablelearn.plans.statistics import valid_embeddings
from tablelearn.plans.vectors import WIDTH, valid_vectors
from tablelearn.session import checkpoint_root, new_work_dir, remove_own_folder
from tablelearn.sources.sinks import append_unseen
from tablelearn.sources.tables import read_table
from tablelearn.sources.text_lines import lines_under, parse_labeled_points

SPLIT_SEED = 11
FIT_SEED = 0
SPARSE_WIDTH = 300
TERMS = 24
LDA_TOPICS = 3
DOC_VOCABULARY = 1000
TOP_ITEMS = 10
LIKED = 4.0
RANKING_CUT = (2026, 10, 1)
PENALTIES, FOLDS = (0.0, 0.001, 0.01, 0.1, 1.0), 5
KMEANS_SIZES, KMEANS_STARTS = range(2, 9), 6


def _split(df: DataFrame, key: str, train_share: float, seed: int = SPLIT_SEED):
    tagged = df.withColumn("_part", split_column(key, [train_share, 1 - train_share], seed))
    return tagged.where("_part = 0").drop("_part"), tagged.where("_part = 1").drop("_part")


# ------------------------------------------------------------ linear regression

def regression_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct regression points with a finite label and 8 finite features."""
    return read_table(spark, data_dir, "regression_points").where(
        is_finite("label") & finite_vector("features", 8)
    ).dropDuplicates(["point_id"])


def fit_linear(spark: SparkSession, data_dir: str) -> tuple[LinearWeights, DataFrame]:
    pts = regression_points(spark, data_dir)
    return gradient_descent_least_squares(pts, "features", "label", 8), pts


def _fold_moments(points: DataFrame) -> list[tuple]:
    """Row count, sums and cross products of (features, label) for every fold of ``point_id``."""
    fold = F.pmod("point_id", F.lit(FOLDS))
    return [collect_moments(points.where(fold == k), "features", 8, ["label"]) for k in range(FOLDS)]


def linear_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error on unseen points of ten linear models, by five-fold cross-validation.

    Each fold is summed up once; training sums are those of the other folds, so no model
    needs a pass of its own.
    """
    folds = _fold_moments(regression_points(spark, data_dir))
    n, rows = sum(f[0] for f in folds), []
    for intercept in (False, True) if n else ():
        for penalty in PENALTIES:
            error = 0.0
            for k, held_out in enumerate(folds):
                rest = [sum(parts) for parts in zip(*(f for i, f in enumerate(folds) if i != k))]
                error += squared_error(held_out, *ridge_from_moments(rest, penalty, intercept))
            rows.append((intercept, penalty, math.sqrt(error / n)))
    best = min(rows, key=lambda r: (round(r[2], 9), -r[1], r[0]), default=None)
    return spark.createDataFrame([(*r, r is best) for r in rows], "intercept boolean, penalty double, rmse double, chosen boolean")


def linear_model_selection_write(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Fit the chosen setting to all points, save the model and reload it."""
    chosen = linear_model_selection(spark, data_dir).where("chosen").first()
    moments = [sum(parts) for parts in zip(*_fold_moments(regression_points(spark, data_dir)))]
    weights, intercept = ridge_from_moments(moments, chosen["penalty"], chosen["intercept"])
    model = LinearWeights(weights, intercept=intercept)
    model.save(spark, f"{out_dir}/model")
    again = LinearWeights.load(spark, f"{out_dir}/model")
    return {"rmse": chosen["rmse"], "reloaded_equal": (again.weights, again.intercept) == (model.weights, model.intercept)}


def score_lines(spark: SparkSession, lines: DataFrame, model_path: str) -> tuple[DataFrame, DataFrame]:
    """Score ``label,f1 ... f8`` lines with a saved linear model; returns (scored, quarantine)."""
    model, parsed = LinearWeights.load(spark, model_path), parse_labeled_points(lines)
    scored = model.transform(parsed.good.join(lines.select("line_id", "path"), "line_id"))
    return scored.select("line_id", "path", "label", "prediction"), parsed.quarantine


def score_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the linear model and apply the reloaded one to the stored point files."""
    folder = new_work_dir(spark, "linear-model")
    fit_linear(spark, data_dir)[0].save(spark, folder)
    scored, _ = score_lines(spark, lines_under(read_table(spark, data_dir, "raw_lines"), "ml/points/"), folder)
    remove_own_folder(spark, folder)
    return scored


def score_arrived_files(spark: SparkSession, lines: DataFrame, model_path: str, out_dir: str) -> dict:
    """Score newly arrived lines once: a rerun adds only lines that aren't in the output yet."""
    scored, rejected = score_lines(spark, lines, model_path)
    return {"scored": append_unseen(spark, scored, f"{out_dir}/scored", "line_id"),
            "quarantined": append_unseen(spark, rejected, f"{out_dir}/quarantine", "line_id")}


def linear_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-batch gradient descent least squares (no intercept); every point scored."""
    model, pts = fit_linear(spark, data_dir)
    return pts.select("point_id", "label", model.predict("features").alias("prediction"))


def linear_regression_write(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Fit, report RMSE, write weights, save and reload the model."""
    model, pts = fit_linear(spark, data_dir)
    scored = pts.select("point_id", "label", model.predict("features").alias("prediction"))
    rmse = scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))).collect()[0][0]
    model.weights_table(spark).write.mode("overwrite").parquet(f"{out_dir}/weights")
    model.save(spark, f"{out_dir}/model")
    reloaded = LinearWeights.load(spark, f"{out_dir}/model")
    return {"rmse": rmse, "iterations": model.iterations, "reloaded_equal": reloaded.weights == model.weights}


# ------------------------------------------------------------ sparse binary examples

def sparse_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid sparse examples with a 300-wide sparse ``features`` vector."""
    sp = read_table(spark, data_dir, "sparse_points").where(
        F.col("label").isin(0.0, 1.0)
        & (F.size("indices") == F.size("values"))
        & strictly_ascending("indices")
        & F.forall("indices", lambda i: (i >= 1) & (i <= SPARSE_WIDTH))
        & finite_vector("values")
    ).dropDuplicates(["point_id"])
    zero_based = F.transform("indices", lambda i: i - 1)
    return sp.select("point_id", "label", zero_based.alias("_idx"), "values").select(
        "point_id", "label", sparse_vectors("_idx", "values", SPARSE_WIDTH).alias("features")
    )


def sparse_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid sparse examples as 0-based index and value arrays."""
    sp = read_table(spark, data_dir, "sparse_points").where(
        F.col("label").isin(0.0, 1.0)
        & (F.size("indices") == F.size("values"))
        & strictly_ascending("indices")
        & F.forall("indices", lambda i: (i >= 1) & (i <= SPARSE_WIDTH))
        & finite_vector("values")
    ).dropDuplicates(["point_id"])
    return sp.select("point_id", "label", F.transform("indices", lambda i: i - 1).alias("idx"), "values")


def logistic_sgd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression by mini-batch gradient descent (100 steps, step 1, half the rows per step)."""
    train, test = _split(spread(sparse_arrays(spark, data_dir)), "point_id", 0.6)
    w, _ = sgd_fit(train, "point_id", "idx", "values", "label", SPARSE_WIDTH, LOGISTIC,
                   iterations=100, step=1.0, fraction=0.5, reg=0.0)
    margin = sparse_margin("idx", "values", w)
    return test.select("point_id", "label", F.when(1.0 / (1.0 + F.exp(-margin)) > 0.5, 1.0).otherwise(0.0)
                       .alias("prediction"))


def svm_sgd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM by subgradient descent (100 steps, step 1, L2 0.01, full batches), with margins."""
    train, test = _split(spread(sparse_arrays(spark, data_dir)), "point_id", 0.6)
    w, _ = sgd_fit(train, "point_id", "idx", "values", "label", SPARSE_WIDTH, HINGE,
                   iterations=100, step=1.0, fraction=1.0, reg=0.01)
    margin = sparse_margin("idx", "values", w)
    return test.select("point_id", "label", F.when(margin > 0, 1.0).otherwise(0.0).alias("prediction"),
                       margin.alias("margin"))


def fit_logistic(spark, data_dir):
    train, test = _split(sparse_examples(spark, data_dir), "point_id", 0.6)
    model = LogisticRegression(family="binomial", fitIntercept=False, regParam=0.0, maxIter=100,
                               standardization=False).fit(train)
    return model, test


def logistic_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary logistic regression (no intercept or penalty) scored on the 40% test part."""
    model, test = fit_logistic(spark, data_dir)
    return model.transform(test).select("point_id", "label", "prediction")


def linear_svm(train: DataFrame) -> LinearSVCModel:
    return LinearSVC(regParam=0.01, fitIntercept=False, standardization=False, maxIter=100).fit(train)


def fit_svm(spark, data_dir):
    train, test = _split(sparse_examples(spark, data_dir), "point_id", 0.6)
    return linear_svm(train), test


def svm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM (hinge loss, L2 0.01, no intercept) on the test part, with margins."""
    model, test = fit_svm(spark, data_dir)
    scored = model.transform(test)
    margin = vector_to_array("rawPrediction")[1]
    return scored.select("point_id", "label", F.when(margin > 0, 1.0).otherwise(0.0).alias("prediction"),
                         margin.alias("margin"))


def svm_area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the SVM margins on the test part (ties count half)."""
    model, test = fit_svm(spark, data_dir)
    scored = model.transform(test).persist()
    n_test = scored.count()
    auc = None
    if n_test:
        auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                            metricName="areaUnderROC", numBins=0).evaluate(scored)
    scored.unpersist()
    return spark.createDataFrame([(auc, n_test)], "auc double, n_test bigint")


CALIBRATION_SPLIT = [0.6, 0.2, 0.2]


def fit_calibrated_svm(examples: DataFrame) -> tuple[LinearSVCModel, IsotonicRegressionModel | None, DataFrame]:
    """A linear SVM, the monotone fit of labels to margins, and the margins of points it has not seen.

    The fit is None when no point fell to the calibration part.
    """
    tagged = examples.withColumn("part", split_column("point_id", CALIBRATION_SPLIT, SPLIT_SEED))
    svm = linear_svm(tagged.where("part = 0"))
    unseen = svm.transform(tagged.where("part > 0")).select(
        "point_id", F.when(F.col("part") == 1, "calibration").otherwise("test").alias("part"), "label",
        vector_to_array("rawPrediction")[1].alias("margin"),
    )
    known = unseen.where("part = 'calibration'").select("label", F.col("margin").alias("feature"), F.lit(1.0).alias("weight"))
    return svm, None if known.isEmpty() else fit_isotonic(known), unseen


def calibrated(curve: IsotonicRegressionModel | None, unseen: DataFrame) -> DataFrame:
    """Add ``probability``; null when there was nothing to calibrate with."""
    if curve is None:
        return unseen.withColumn("probability", F.lit(None).cast("double"))
    scored = curve.transform(unseen.withColumn("feature", F.col("margin"))).drop("feature")
    return scored.withColumnRenamed("prediction", "probability")


def svm_calibrated_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margins of a linear SVM as probabilities, for the points that it has not seen."""
    _, curve, unseen = fit_calibrated_svm(sparse_examples(spark, data_dir))
    return calibrated(curve, unseen)


def svm_calibration_write(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Save and reload both models; report the test part's mean squared error and that of the mean label."""
    svm, curve, unseen = fit_calibrated_svm(sparse_examples(spark, data_dir))
    if curve is None:
        raise ValueError("no valid point fell to the calibration part")
    rows = calibrated(curve, unseen)
    usual = rows.where("part = 'calibration'").agg(F.avg("label")).first()[0]
    error = rows.where("part = 'test'").agg(
        F.avg((F.col("probability") - F.col("label")) ** 2), F.avg((F.lit(usual) - F.col("label")) ** 2)
    ).first()
    svm.write().overwrite().save(f"{out_dir}/svm")
    curve.write().overwrite().save(f"{out_dir}/curve")
    again = LinearSVCModel.load(f"{out_dir}/svm"), IsotonicRegressionModel.load(f"{out_dir}/curve")
    equal = (again[0].coefficients, again[1].boundaries, again[1].predictions) == (
        svm.coefficients, curve.boundaries, curve.predictions)
    return {"mse": error[0], "mse_of_mean_label": error[1], "reloaded_equal": equal}


def fit_tree(spark, data_dir):
    train, test = _split(sparse_examples(spark, data_dir), "point_id", 0.7)
    model = DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32, seed=FIT_SEED).fit(train)
    return model, test


def decision_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini classification tree (depth 5, 32 bins) scored on the 30% test part."""
    model, test = fit_tree(spark, data_dir)
    return model.transform(test).select("point_id", "label", "prediction")


def tree_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted tree's splits and leaves, one line per row."""
    model, _ = fit_tree(spark, data_dir)
    lines = model.toDebugString.splitlines()
    return spark.createDataFrame(list(enumerate(lines)), "line_no int, line string")


def liked_examples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and test pairs with the item's genre and the user's mean training rating.

    ``features`` declares the genre as an unordered category in its column metadata.
    """
    items = catalogue(spark, data_dir).select("item_id", normalised_genre().alias("genre"))
    pairs = current_pairs(spark, data_dir).join(items, "item_id").withColumn(
        "label", (F.col("rating") >= LIKED).cast("double"))
    pairs = pairs.withColumn("_key", F.concat_ws(":", "user_id", "item_id"))
    train, test = _split(pairs, "_key", 0.7)
    means = train.groupBy("user_id").agg(F.avg("rating").alias("user_mean"))
    overall = train.agg(F.avg("rating")).first()[0] or 0.0
    genres = StringIndexer(inputCol="genre", outputCol="genre_number", stringOrderType="alphabetAsc").fit(items)
    assembler = VectorAssembler(inputCols=["genre_number", "user_mean"], outputCol="features")

    def prepared(part: DataFrame) -> DataFrame:
        known = part.join(means, "user_id", "left").fillna(overall, ["user_mean"])
        return assembler.transform(genres.transform(known)).select("user_id", "item_id", "label", "features")

    return prepared(train), prepared(test)


def fit_liked_tree(spark: SparkSession, data_dir: str) -> tuple[DecisionTreeClassificationModel | None, DataFrame]:
    """A Gini tree (depth 5, 32 bins, or one per genre if there are more); none without training pairs."""
    train, test = liked_examples(spark, data_dir)
    if train.isEmpty():
        return None, test
    genres = train.schema["features"].metadata["ml_attr"]["attrs"]["nominal"][0]["vals"]
    tree = DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=max(32, len(genres)), seed=FIT_SEED)
    return tree.fit(train), test


def liked_rating_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a user will rate an item 4 and more, from its genre and the user's mean rating."""
    model, test = fit_liked_tree(spark, data_dir)
    scored = model.transform(test) if model else test.withColumn("prediction", F.lit(0.0))
    return scored.select("user_id", "item_id", "label", "prediction")


# ------------------------------------------------------------ naive Bayes

def term_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct term-count documents with 24 finite non-negative counts."""
    return read_table(spark, data_dir, "term_counts").where(
        finite_vector("counts", TERMS) & non_negative_vector("counts")
    ).dropDuplicates(["doc_id"])


def term_category_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the presence of each vocabulary term depends on the document category."""
    docs = term_documents(spark, data_dir).where(F.col("category").isin(0.0, 1.0, 2.0))
    tests = independence_tests(docs, "counts", "category", TERMS)
    return spark.createDataFrame(tests, "term int, statistic double, dof int, p_value double")


def fit_naive_bayes(spark, data_dir):
    docs = term_documents(spark, data_dir).where(F.col("category").isin(0.0, 1.0, 2.0)).select(
        "doc_id", F.col("category").alias("label"), "category", dense_vectors("counts").alias("features"))
    train, test = _split(docs, "doc_id", 0.6)
    # The trainer numbers classes from 0, so a class missing from the training part must not leave a gap.
    classes = sorted(r.label for r in train.select("label").distinct().collect())
    place = F.array_position(F.array(*map(F.lit, classes)), F.col("label")) - 1
    train = train.withColumn("label", place.cast("double"))
    model = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(train)
    return model, test, classes


def label_of(classes: list[float], prediction: str = "prediction") -> Column:
    """The original label of a predicted class number."""
    return F.element_at(F.array(*map(F.lit, classes)), F.col(prediction).cast("int") + 1)


def naive_bayes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) on the 40% test documents."""
    model, test, classes = fit_naive_bayes(spark, data_dir)
    return model.transform(test).select("doc_id", "category", label_of(classes).alias("prediction"))


def document_quality_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document quality from word counts over every distinct term, naive Bayes, 40% test part.

    Terms stay on the executors: training and scoring are joins and
    aggregates over (document, term, count) rows (``operators.bayes``).
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").where(F.col("text").isNotNull())
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality").where(F.col("quality").isin(0, 1))
    kept = docs.join(labels, "doc_id").select("doc_id", "quality", tokens("text").alias("terms"))
    counts = bayes.term_counts(kept, "doc_id", "terms").persist()
    vocabulary = counts.select("term").distinct().count()
    train, test = _split(kept.select("doc_id", "quality"), "doc_id", 0.6)
    train_counts = counts.join(train.select("doc_id"), "doc_id", "left_semi")
    test_counts = counts.join(test.select("doc_id"), "doc_id", "left_semi")
    predicted = bayes.fit_and_score(train_counts, train, test_counts, "doc_id", "quality", vocabulary, 1.0)
    # A document without words says nothing, so the more frequent class is its prediction.
    prior = train.groupBy("quality").count().orderBy(F.desc("count"), "quality").first()
    usual = F.lit(prior.quality if prior else None)
    return test.join(predicted, "doc_id", "left").select(
        "doc_id", "quality", F.coalesce("prediction", usual).cast("int").alias("prediction"))


# ------------------------------------------------------------ isotonic regression

def weighted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct weighted points: finite label and feature, weight null (1) or positive."""
    wp = read_table(spark, data_dir, "weighted_points").where(
        is_finite("label") & is_finite("feature") & (F.col("weight").isNull() | (F.col("weight") > 0))
    ).dropDuplicates(["point_id"])
    return wp.withColumn("weight", F.coalesce("weight", F.lit(1.0)))


def pooled(points: DataFrame) -> DataFrame:
    """Points with equal feature pooled: weighted mean label, summed weight."""
    return points.groupBy("feature").agg(
        (F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).alias("label"),
        F.sum("weight").alias("weight"),
    )


def fit_isotonic(points: DataFrame) -> IsotonicRegressionModel:
    return IsotonicRegression(isotonic=True, featuresCol="feature", labelCol="label",
                              weightCol="weight").fit(pooled(points))


def isotonic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The increasing weighted least-squares fit at every distinct feature."""
    pts = weighted_points(spark, data_dir)
    model = fit_isotonic(pts)
    return model.transform(pooled(pts)).select("feature", F.col("prediction").alias("fitted"), "weight")


# The fit at distinct feature i is max over j <= i of min over k >= i of the
# weighted mean label of features j..k; prefix sums give each mean, a
# suffix-min window the inner minimum.  Quadratic in distinct features.
_ISOTONIC_FIT_CTE = """
v AS (SELECT DISTINCT ON (point_id) label, feature, coalesce(weight, 1.0) AS weight FROM weighted_points
      WHERE isfinite(label) AND isfinite(feature) AND (weight IS NULL OR weight > 0)),
p AS (SELECT feature, sum(label * weight) / sum(weight) AS y, sum(weight) AS w FROM v GROUP BY feature),
r AS (SELECT feature, y, w, row_number() OVER (ORDER BY feature) AS idx,
             sum(y * w) OVER (ORDER BY feature) AS cyw, sum(w) OVER (ORDER BY feature) AS cw FROM p),
m AS (SELECT a.idx AS j, b.idx AS k, (b.cyw - a.cyw + a.y * a.w) / (b.cw - a.cw + a.w) AS mean
      FROM r a JOIN r b ON a.idx <= b.idx),
s AS (SELECT j, k, min(mean) OVER (PARTITION BY j ORDER BY k DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             AS suffix_min FROM m),
f AS (SELECT r.feature, r.w AS weight, max(s.suffix_min) AS fitted FROM s JOIN r ON r.idx = s.k
      GROUP BY r.feature, r.w)"""

ISOTONIC_FIT_SQL = f"WITH {_ISOTONIC_FIT_CTE} SELECT feature, fitted, weight FROM f"

ISOTONIC_GRID = 2401


def isotonic_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the full fit on the grid x = -0.1 + 0.0005 k, k = 0..2400."""
    model = fit_isotonic(weighted_points(spark, data_dir))
    grid = spark.range(ISOTONIC_GRID).select((F.lit(-0.1) + F.lit(0.0005) * F.col("id")).alias("feature"))
    return model.transform(grid).select(F.col("feature").alias("x"), "prediction")


ISOTONIC_PREDICT_SQL = f"""
WITH {_ISOTONIC_FIT_CTE},
g AS (SELECT CAST(-0.1 AS DOUBLE) + CAST(0.0005 AS DOUBLE) * CAST(k AS DOUBLE) AS x FROM range({ISOTONIC_GRID}) t(k)),
lo AS (SELECT g.x, f.feature AS f0, f.fitted AS y0 FROM g ASOF LEFT JOIN f ON g.x >= f.feature),
hi AS (SELECT g.x, f.feature AS f1, f.fitted AS y1 FROM g ASOF LEFT JOIN f ON g.x <= f.feature),
e AS (SELECT min(feature) AS first_f, max(feature) AS last_f, arg_min(fitted, feature) AS first_y,
             arg_max(fitted, feature) AS last_y FROM f)
SELECT lo.x, CASE WHEN lo.f0 IS NULL THEN e.first_y WHEN hi.f1 IS NULL THEN e.last_y
                  WHEN hi.f1 = lo.f0 THEN lo.y0
                  ELSE lo.y0 + (hi.y1 - lo.y0) * (lo.x - lo.f0) / (hi.f1 - lo.f0) END AS prediction
FROM lo JOIN hi ON lo.x = hi.x, e
"""


def isotonic_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increasing isotonic fit on 60% of the points, predicted on the rest."""
    train, test = _split(weighted_points(spark, data_dir), "point_id", 0.6)
    model = fit_isotonic(train)
    return model.transform(test).select("point_id", "label", "feature", "prediction")


# ------------------------------------------------------------ k-means

def _distances(features: str, centres) -> Column:
    return F.array(*[V.squared_distance(features, F.array(*[F.lit(float(x)) for x in c])) for c in centres])


def assign_nearest(df: DataFrame, features: str, centres: list[list[float]]) -> DataFrame:
    """Nearest centre (ties to the lower number) and squared distance, JVM-side."""
    with_d = df.withColumn("_d", _distances(features, centres))
    return with_d.withColumn("sq_distance", F.array_min("_d")).withColumn(
        "cluster", (F.array_position("_d", F.col("sq_distance")) - 1).cast("int")
    ).drop("_d")


def fit_kmeans(df: DataFrame, k: int, seed: int = FIT_SEED) -> KMeansModel:
    data = df.select(dense_vectors("features").alias("features"))
    return KMeans(k=k, maxIter=100, tol=1e-9, seed=seed, initMode="k-means||").fit(data)


def _centres(model: KMeansModel) -> list[list[float]]:
    return [list(map(float, c)) for c in model.clusterCenters()]


def kmeans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-cluster k-means of the measurement vectors; cluster and squared distance per vector."""
    v = valid_vectors(spark, data_dir).select("vec_id", "features")
    model = fit_kmeans(v, 4)
    return assign_nearest(v, "features", _centres(model)).select("vec_id", "cluster", "sq_distance")


def kmeans_write(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Fit, write centres as (cluster, dim, value), report cost, save and reload."""
    v = valid_vectors(spark, data_dir).select("vec_id", "features")
    model = fit_kmeans(v, 4)
    centres = _centres(model)
    spark.createDataFrame(
        [(c, d, centres[c][d]) for c in range(len(centres)) for d in range(WIDTH)], "cluster int, dim int, value double"
    ).write.mode("overwrite").parquet(f"{out_dir}/centres")
    cost = assign_nearest(v, "features", centres).agg(F.sum("sq_distance")).collect()[0][0]
    model.write().overwrite().save(f"{out_dir}/model")
    reloaded = KMeansModel.load(f"{out_dir}/model")
    return {"cost": cost, "reloaded_equal": _centres(reloaded) == centres}


def kmeans_cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cost of the best k-means fit for 2 to 8 clusters."""
    v = valid_vectors(spark, data_dir).select("features")
    found = kmeans_by_size(v, "features", KMEANS_SIZES, KMEANS_STARTS)
    costs = [F.sum(F.array_min(_distances("features", c))) for c in found.values()]
    total = v.agg(*costs).first() if found else []
    # One more centre never costs more, so a size whose fits end higher keeps the centres of the one before.
    kept = np.minimum.accumulate(np.array(total, float)).tolist()
    return spark.createDataFrame(list(zip(found, kept)), "k int, cost double")


def kmeans_assign_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of four given centres: the valid vectors with the four smallest vec_id."""
    v = valid_vectors(spark, data_dir).select("vec_id", "features")
    centres = [list(r["features"]) for r in v.orderBy("vec_id").limit(4).collect()]
    if not centres:
        return spark.createDataFrame([], "vec_id bigint, cluster int, sq_distance double")
    return assign_nearest(v, "features", centres).select("vec_id", "cluster", "sq_distance")


KMEANS_ASSIGN_COST_SQL = """
WITH dv AS (SELECT DISTINCT ON (vec_id) vec_id, features FROM dense_vectors
            WHERE len(features) = 6 AND list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))),
c AS (SELECT row_number() OVER (ORDER BY vec_id) - 1 AS cluster, features AS centre FROM dv ORDER BY vec_id LIMIT 4),
d AS (SELECT dv.vec_id, c.cluster,
             list_sum(list_transform(range(1, 7), lambda k: (dv.features[k] - c.centre[k]) ^ 2)) AS sq FROM dv CROSS JOIN c)
SELECT vec_id, CAST(arg_min(cluster, (sq, cluster)) AS INTEGER) AS cluster, min(sq) AS sq_distance FROM d GROUP BY vec_id
"""


def embeddings_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-cluster k-means of the embedding vectors."""
    e = valid_embeddings(spark, data_dir).select("vec_id", "features")
    model = fit_kmeans(e, 10)
    return assign_nearest(e, "features", _centres(model)).select("vec_id", "cluster", "sq_distance")


# ------------------------------------------------------------ topic models

def topic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid term-count documents with at least one positive count, as vectors."""
    docs = term_documents(spark, data_dir).where(F.exists("counts", lambda x: x > 0))
    return docs.select("doc_id", dense_vectors("counts").alias("features"))


def fit_lda(docs: DataFrame, k: int = LDA_TOPICS):
    checkpoint_root(docs.sparkSession)
    lda = LDA(k=k, optimizer="em", docConcentration=[5.0], topicConcentration=5.0, maxIter=20, seed=FIT_SEED,
              checkpointInterval=10, featuresCol="features")
    return lda.fit(spread(docs))


def _topic_rows(model):
    m = model.topicsMatrix().toArray()
    totals = m.sum(axis=0)
    return m, totals


def lda_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term-by-topic expected counts and per-topic probabilities of a 3-topic EM fit."""
    model = fit_lda(topic_documents(spark, data_dir))
    m, totals = _topic_rows(model)
    rows = [(t, k, float(m[t, k]), float(m[t, k] / totals[k]) if totals[k] else 0.0)
            for t in range(m.shape[0]) for k in range(m.shape[1])]
    return spark.createDataFrame(rows, "term int, topic int, weight double, probability double")


def lda_describe_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four most probable terms of each topic (ties to the smaller term)."""
    model = fit_lda(topic_documents(spark, data_dir))
    m, totals = _topic_rows(model)
    rows = []
    for k in range(m.shape[1]):
        probs = m[:, k] / totals[k] if totals[k] else np.zeros(m.shape[0])
        order = sorted(range(m.shape[0]), key=lambda t: (-probs[t], t))[:4]
        rows += [(k, r + 1, t, float(probs[t])) for r, t in enumerate(order)]
    return spark.createDataFrame(rows, "topic int, rank int, term int, probability double")


def lda_document_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic mixture of every valid term-count document."""
    docs = topic_documents(spark, data_dir)
    model = fit_lda(docs)
    return model.transform(docs).select("doc_id", vector_to_array("topicDistribution").alias("mixture"))


def lda_topics_write(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the topic matrix, the top terms and the document mixtures."""
    lda_topics_job(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/topics")
    lda_describe_topics(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/top_terms")
    lda_document_topics(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/mixtures")


def documents_lda_topics(spark: SparkSession, data_dir: str, vocabulary: int = DOC_VOCABULARY) -> DataFrame:
    """Topic mixtures of text documents over the terms found in the most documents."""
    docs = read_table(spark, data_dir, "documents").where(F.col("text").isNotNull()).select(
        "doc_id", tokens("text").alias("terms"))
    df = docs.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").count()
    vocab = [r["term"] for r in df.orderBy(F.desc("count"), "term").limit(vocabulary).collect()]
    if not vocab:
        return spark.createDataFrame([], "doc_id bigint, mixture array<double>")
    cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="terms", outputCol="features")
    counted = cv.transform(docs).select("doc_id", F.unwrap_udt("features").alias("features")).where(
        F.size("features.indices") > 0)
    return topic_mixtures(spread(counted), "doc_id", "features.indices", "features.values", len(vocab), LDA_TOPICS, seed=FIT_SEED)


# ------------------------------------------------------------ multinomial logistic regression

def logistic_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-class logistic regression on embeddings, scored on the 40% test part."""
    e = valid_embeddings(spark, data_dir).where(F.col("label").between(0, 9)).select(
        "vec_id", "label", F.col("label").cast("double").alias("_y"), dense_vectors("features").alias("features"))
    train, test = _split(e, "vec_id", 0.6)
    model = LogisticRegression(family="multinomial", labelCol="_y", maxIter=100, regParam=0.0).fit(train)
    scored = model.transform(test)
    return scored.select("vec_id", "label", F.col("prediction").cast("int").alias("prediction"),
                         F.array_max(vector_to_array("probability")).alias("probability"))


# ------------------------------------------------------------ matrix factorisation

def current_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (user, item) pair valued by its latest valid rating."""
    return merge_current(ratings(spark, data_dir)).select("user_id", "item_id", "rating")


def als_predictions(train: DataFrame, test: DataFrame, user: str, item: str, rating: str) -> DataFrame:
    """Fit on ``train`` and score the pairs of ``test`` whose user and item it knows."""
    model = Factorisation.fit(train, user, item, rating)
    scored = model.fitted if test is train else model.transform(test)
    return scored.select(user, item, rating, "prediction")


def als_recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-10 explicit factorisation of the current ratings, scored on its own pairs."""
    pairs = current_pairs(spark, data_dir)
    return als_predictions(pairs, pairs, "user_id", "item_id", "rating")


def als_top_items_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items that the factorisation scores highest among those a user hasn't rated."""
    pairs = current_pairs(spark, data_dir)
    return Factorisation.fit(pairs, "user_id", "item_id", "rating").top_unseen(pairs, TOP_ITEMS)


def ranking_lists(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ten items per user from ratings before the cut, by factorisation and by popularity.

    Also returns the relevant pairs: items that a user with earlier ratings first rated
    after the cut, and liked.
    """
    valid = ratings(spark, data_dir).where(valid_rating("rating"))
    early = F.unix_micros("rated_at") < utc_micros(*RANKING_CUT)
    train, later = (merge_current(valid.where(part)).select("user_id", "item_id", "rating").checkpoint() for part in (early, ~early))
    pairs = train.select("user_id", "item_id")
    relevant = later.where(F.col("rating") >= LIKED).select("user_id", "item_id").join(pairs, ["user_id", "item_id"], "left_anti")
    relevant = relevant.join(pairs.select("user_id").distinct(), "user_id").checkpoint()
    model = Factorisation.fit(train, "user_id", "item_id", "rating")
    return model.top_unseen(pairs, TOP_ITEMS), model.most_rated_unseen(pairs, TOP_ITEMS), relevant


def recommender_ranking_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and NDCG of ten recommendations against what users liked later."""
    checkpoint_root(spark)
    factorised, popular, relevant = ranking_lists(spark, data_dir)
    gains = [1 / math.log2(place + 1) for place in range(1, TOP_ITEMS + 1)]
    best = F.element_at(F.array(*map(F.lit, np.cumsum(gains).tolist())), F.least("relevant", F.lit(TOP_ITEMS)).cast("int"))
    totals = relevant.groupBy("user_id").agg(F.count("*").alias("relevant"))

    def measured(lists: DataFrame, name: str) -> DataFrame:
        hits = lists.join(relevant, ["user_id", "item_id"]).groupBy("user_id").agg(
            F.count("*").alias("hits"), F.sum(1 / F.log2(F.col("position") + 1)).alias("gain"))
        users = totals.join(hits, "user_id", "left").fillna(0, ["hits", "gain"])
        return users.agg(
            F.count("*").alias("users"), F.avg(F.col("hits") / TOP_ITEMS).alias("precision"),
            F.avg(F.col("hits") / F.col("relevant")).alias("recall"), F.avg(F.col("gain") / best).alias("ndcg"),
        ).where("users > 0").select(F.lit(name).alias("recommender"), "*")

    return measured(factorised, "factorisation").union(measured(popular, "popularity"))


def ranking_lists_write(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write both recommendation lists: recommender, user, position, item and score."""
    checkpoint_root(spark)
    factorised, popular, _ = ranking_lists(spark, data_dir)
    both = factorised.select(F.lit("factorisation").alias("recommender"), "*").union(
        popular.select(F.lit("popularity").alias("recommender"), "*"))
    both.write.parquet(f"{out_dir}/recommendations")


def als_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorisation trained on 80% of current pairs, scored on the rest (unknown ids dropped)."""
    pairs = current_pairs(spark, data_dir)
    tagged = pairs.withColumn("_part", split_column(
        F.concat_ws(":", F.col("user_id").cast("string"), F.col("item_id").cast("string")), [0.8, 0.2], SPLIT_SEED))
    train = tagged.where("_part = 0").drop("_part")
    test = tagged.where("_part = 1").drop("_part")
    return als_predictions(train, test, "user_id", "item_id", "rating")


def customer_part_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorisation of summed purchase quantities per (customer, part), every pair scored."""
    li = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey", "l_quantity")
    orders = read_table(spark, data_dir, "orders").select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey")
    j = li.join(orders, "l_orderkey").where(
        F.col("o_custkey").isNotNull() & F.col("l_partkey").isNotNull() & F.col("l_quantity").isNotNull())
    pairs = j.groupBy(F.col("o_custkey").alias("customer"), F.col("l_partkey").alias("part")).agg(
        F.sum("l_quantity").cast("double").alias("quantity"))
    return als_predictions(pairs, pairs, "customer", "part", "quantity")


# ------------------------------------------------------------ persistence check

def _mismatches(a: DataFrame, b: DataFrame, key: list[str], col: str = "prediction") -> tuple[int, int]:
    j = a.select(*key, F.col(col).alias("_a")).join(b.select(*key, F.col(col).alias("_b")), key, "full_outer")
    r = j.agg(F.count(F.lit(1)).alias("n"),
              F.count(F.when(~F.col("_a").eqNullSafe(F.col("_b")), 1)).alias("m")).collect()[0]
    return r["n"], r["m"]


def _rescored(model, again, rows: DataFrame) -> tuple[int, int]:
    """The number of rows, and of those that ``again`` scores otherwise than ``model``; both score a row by itself."""
    once = model.transform(rows).select(*rows.columns, F.col("prediction").alias("_first"))
    differs = ~F.col("_first").eqNullSafe(F.col("prediction"))
    return tuple(again.transform(once).agg(F.count(F.lit(1)), F.count(F.when(differs, 1))).first())


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each of eight model types, reload it and count rows scored differently."""
    root = new_work_dir(spark, "models")
    results = []

    model, pts = fit_linear(spark, data_dir)
    model.save(spark, f"{root}/linear")
    again = LinearWeights.load(spark, f"{root}/linear")
    results.append(("linear", *_rescored(model, again, pts)))

    sparse = sparse_examples(spark, data_dir).persist()
    for name, fitted, loader in [
        ("logistic", fit_logistic(spark, data_dir)[0], LogisticRegressionModel),
        ("svm", fit_svm(spark, data_dir)[0], LinearSVCModel),
        ("tree", fit_tree(spark, data_dir)[0], DecisionTreeClassificationModel),
    ]:
        fitted.write().overwrite().save(f"{root}/{name}")
        results.append((name, *_rescored(fitted, loader.load(f"{root}/{name}"), sparse)))

    iso_pts = weighted_points(spark, data_dir)
    iso = fit_isotonic(iso_pts)
    iso.write().overwrite().save(f"{root}/isotonic")
    results.append(("isotonic", *_rescored(iso, IsotonicRegressionModel.load(f"{root}/isotonic"), iso_pts)))

    nb, _, _ = fit_naive_bayes(spark, data_dir)
    nb_docs = term_documents(spark, data_dir).select("doc_id", dense_vectors("counts").alias("features"))
    nb.write().overwrite().save(f"{root}/naive_bayes")
    results.append(("naive_bayes", *_rescored(nb, NaiveBayesModel.load(f"{root}/naive_bayes"), nb_docs)))

    vv = valid_vectors(spark, data_dir).select("vec_id", dense_vectors("features").alias("features"))
    km = KMeans(k=4, maxIter=100, tol=1e-9, seed=FIT_SEED).fit(vv)
    km.write().overwrite().save(f"{root}/kmeans")
    results.append(("kmeans", *_rescored(km, KMeansModel.load(f"{root}/kmeans"), vv)))

    pairs = current_pairs(spark, data_dir).persist()
    als = Factorisation.fit(pairs, "user_id", "item_id", "rating")
    als.save(f"{root}/als")
    again = Factorisation.load(spark, f"{root}/als").transform(pairs)
    results.append(("als", *_mismatches(als.transform(pairs), again, ["user_id", "item_id"])))
    sparse.unpersist()
    pairs.unpersist()
    remove_own_folder(spark, root)
    return spark.createDataFrame(results, "model string, rows_scored bigint, mismatches bigint")


# ------------------------------------------------------------ job reports

def _saved_and_reloaded(model, loader, path: str, rows: DataFrame, key: list[str]) -> bool:
    """Save ``model`` to ``path``, load it back and check it scores ``rows`` identically."""
    model.write().overwrite().save(path)
    _, mismatches = _mismatches(model.transform(rows), loader.load(path).transform(rows), key)
    return mismatches == 0


def logistic_regression_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Test micro precision; model saved to ``out_dir/model`` and reloaded with equal predictions."""
    model, test = fit_logistic(spark, data_dir)
    scored = model.transform(test)
    return {"precision": metrics.micro_precision(scored),
            "reloaded_equal": _saved_and_reloaded(model, LogisticRegressionModel, f"{out_dir}/model", test,
                                                  ["point_id"])}


def svm_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Test accuracy (reported as accuracy); model saved and reloaded."""
    scored = svm_job(spark, data_dir)
    model, test = fit_svm(spark, data_dir)
    return {"accuracy": metrics.accuracy(scored),
            "reloaded_equal": _saved_and_reloaded(model, LinearSVCModel, f"{out_dir}/model", test, ["point_id"])}


def naive_bayes_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    model, test, classes = fit_naive_bayes(spark, data_dir)
    scored = model.transform(test).withColumn("prediction", label_of(classes))
    return {"accuracy": metrics.accuracy(scored, label="category"),
            "reloaded_equal": _saved_and_reloaded(model, NaiveBayesModel, f"{out_dir}/model", test, ["doc_id"])}


def _tree_report(spark: SparkSession, model, test: DataFrame, key: list[str], out_dir: str) -> dict:
    spark.createDataFrame([(line,) for line in model.toDebugString.splitlines()], "line string") \
        .coalesce(1).write.mode("overwrite").text(f"{out_dir}/tree")
    return {"error_rate": metrics.error_rate(model.transform(test)), "depth": model.depth,
            "reloaded_equal": _saved_and_reloaded(model, DecisionTreeClassificationModel, f"{out_dir}/model", test, key)}


def decision_tree_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Test error rate, the readable tree written as text, model saved and reloaded."""
    return _tree_report(spark, *fit_tree(spark, data_dir), ["point_id"], out_dir)


def liked_tree_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """As ``decision_tree_report``, for the tree of liked ratings."""
    return _tree_report(spark, *fit_liked_tree(spark, data_dir), ["user_id", "item_id"], out_dir)


def isotonic_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Test mean squared error against the label; model saved and reloaded."""
    train, test = _split(weighted_points(spark, data_dir), "point_id", 0.6)
    model = fit_isotonic(train)
    scored = model.transform(test)
    return {"mse": metrics.mse(scored),
            "reloaded_equal": _saved_and_reloaded(model, IsotonicRegressionModel, f"{out_dir}/model", test,
                                                  ["point_id"])}


def als_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Training mean squared error and recommendations; model saved and reloaded with equal predictions."""
    pairs = current_pairs(spark, data_dir).persist()
    model = Factorisation.fit(pairs, "user_id", "item_id", "rating")
    model.save(f"{out_dir}/model")
    scored, again = model.transform(pairs), Factorisation.load(spark, f"{out_dir}/model")
    again.top_unseen(pairs, TOP_ITEMS).write.parquet(f"{out_dir}/top_items")
    _, mismatches = _mismatches(scored, again.transform(pairs), ["user_id", "item_id"])
    report = {"mse": metrics.mse(scored, label="rating"), "reloaded_equal": mismatches == 0}
    pairs.unpersist()
    return report


def als_holdout_report(spark: SparkSession, data_dir: str) -> dict:
    return {"mse": metrics.mse(als_holdout_evaluation(spark, data_dir), label="rating")}
