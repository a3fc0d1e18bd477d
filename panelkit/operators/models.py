"""Pooled forecasters of next-period return with MLlib.

One model serves every series: the series is not a feature.  Training rows
are assembled into a feature vector column; fitting is MLlib's distributed
aggregation (normal equations for the linear model, histogram aggregation
per tree level for boosting), so no training rows pass through the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import SparkContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.scan import ordered_scan

FEATURES = ["r_1w", "r_4w", "r_12w", "flow_z", "vol_4w"]
# Dates are few: spread over many partitions, numbering them would mostly start tasks.
DATES_PER_PARTITION = 100_000


def assemble_training_set(features: DataFrame, cols: list[str] = FEATURES, label: str = "target",
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """``(date, series, features ARRAY<DOUBLE>, label)`` for rows with every feature and the label.

    Future rows are included whenever their (filled) label is present.  The
    columns named in ``keep`` follow unchanged.
    """
    complete = features.dropna(subset=[*cols, label])
    return complete.select(
        "date", "series", F.array(*[F.col(c).cast("double") for c in cols]).alias("features"),
        F.col(label).cast("double").alias("label"), *keep,
    )


def with_vector(df: DataFrame, array_col: str = "features", out: str = "features_vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(array_col)))


def validation_split(df: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Mark about ``fraction`` of rows as validation, from a hash of seed, series and date.

    The choice depends on nothing but the key, so reruns, row order and
    partitioning never change it; rows are shuffled across time.
    """
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("series"), F.col("date")), F.lit(buckets))
    return df.withColumn("is_validation", draw < F.lit(int(round(fraction * buckets))))


def validation_split_by_time(df: DataFrame, fraction: float = 0.2, dates: DataFrame | None = None) -> DataFrame:
    """The latest ``ceil(fraction * m)`` of the ``m`` distinct dates are validation dates.

    A caller that has the distinct dates of ``df`` at hand can pass them as
    ``dates``, which saves two passes over ``df``.
    """
    dates = df.select("date").distinct() if dates is None else dates
    m = dates.count()
    numbered = ordered_scan(dates, ["date"], {"_n": ("count", "date")}, partitions=1 + m // DATES_PER_PARTITION)
    held = math.ceil(fraction * m)
    marks = numbered.select("date", (F.col("_n") > F.lit(m - held)).alias("is_validation"))
    # One row per day of the calendar, so the rows stay where they are.
    return df.join(F.broadcast(marks), "date")


@dataclass(frozen=True)
class LinearForecaster:
    """A fitted or given linear forecaster of next-period return."""

    intercept: float
    weights: dict[str, float]

    def predict(self) -> F.Column:
        expr = F.lit(self.intercept)
        for name, w in self.weights.items():
            expr = expr + F.lit(w) * F.col(name)
        return expr

    def as_rows(self) -> list[tuple[str, float]]:
        return [("intercept", self.intercept), *self.weights.items()]


# A fixed linear forecaster used for scoring reports: intercept and weights
# for r_1w, r_4w, r_12w, flow_z and vol_4w.
REPORT_FORECASTER = LinearForecaster(
    intercept=0.001,
    weights={"r_1w": 0.1, "r_4w": 0.2, "r_12w": 0.3, "flow_z": 0.0001, "vol_4w": -0.05},
)


def score_linear(features: DataFrame, model: LinearForecaster = REPORT_FORECASTER,
                 out: str = "predicted_return") -> DataFrame:
    """Add the linear prediction; rows missing any of the model's features are dropped."""
    return features.dropna(subset=list(model.weights)).withColumn(out, model.predict())


def elastic_net_params(alpha: float, l1_ratio: float, label_std: float) -> tuple[float, float]:
    """MLlib ``(regParam, elasticNetParam)`` for the unscaled elastic-net objective.

    Target objective: ``RSS / 2n + alpha * l1_ratio * |w|_1 + alpha * (1 - l1_ratio) / 2 * |w|^2``.
    MLlib's normal-equation solver divides the label by its population
    standard deviation ``s`` and penalizes the scaled weights, which in the
    original units is ``RSS / 2n + lambda * e * |w|_1 + lambda * (1 - e) / (2 s) * |w|^2``.
    Matching both terms gives ``lambda = alpha * l1_ratio + alpha * (1 - l1_ratio) * s``
    and ``e = alpha * l1_ratio / lambda``.
    """
    s = label_std if label_std > 0 else 1.0
    reg = alpha * l1_ratio + alpha * (1.0 - l1_ratio) * s
    if reg == 0:
        return 0.0, 0.0
    return reg, alpha * l1_ratio / reg


def fit_elastic_net(train: DataFrame, alpha: float = 0.1, l1_ratio: float = 0.5,
                    cols: list[str] = FEATURES) -> tuple[LinearRegressionModel, LinearForecaster]:
    """Elastic net on all rows, features not standardized, intercept not penalized."""
    vec = with_vector(train).select("features_vec", "label").persist()
    try:
        label_std = vec.agg(F.stddev_pop("label")).collect()[0][0] or 0.0
        reg, mix = elastic_net_params(alpha, l1_ratio, label_std)
        lr = LinearRegression(
            featuresCol="features_vec", labelCol="label", regParam=reg, elasticNetParam=mix,
            standardization=False, fitIntercept=True, solver="normal", tol=1e-12, maxIter=1000,
        )
        model = lr.fit(vec)
    finally:
        vec.unpersist()
    weights = dict(zip(cols, (float(w) for w in model.coefficients.toArray())))
    return model, LinearForecaster(float(model.intercept), weights)


def coefficient_table(spark, forecaster: LinearForecaster) -> DataFrame:
    """``(term, weight)`` rows: the intercept, then one per feature."""
    return spark.createDataFrame(forecaster.as_rows(), "term string, weight double")


@dataclass
class BoostedFit:
    model: GBTRegressionModel
    rounds_used: int
    curve: list[float]  # validation RMSE after each evaluated round


def _gbt(rounds: int, rate: float, depth: int, min_rows: int, seed: int) -> GBTRegressor:
    # MLlib's squared loss fits trees to twice the residual, so a learning
    # rate r of leaf-wise boosters corresponds to stepSize r / 2.
    return GBTRegressor(
        featuresCol="features_vec", labelCol="label", lossType="squared", maxIter=rounds,
        stepSize=rate / 2.0, maxDepth=depth, minInstancesPerNode=min_rows, maxBins=255,
        subsamplingRate=1.0, featureSubsetStrategy="all", seed=seed,
    )


def stopping_round(curve: list[float], patience: int) -> tuple[int, bool]:
    """Best round (1-based) and whether ``patience`` rounds passed without a lower RMSE."""
    best, best_value = 0, math.inf
    for i, value in enumerate(curve):
        if value < best_value:
            best, best_value = i, value
        elif i - best >= patience:
            return best + 1, True
    return best + 1, False


def fit_boosted_trees(split: DataFrame, max_rounds: int = 200, rate: float = 0.05, depth: int = 4,
                      min_rows: int = 20, patience: int = 20, seed: int = 42,
                      first_chunk: int = 60) -> BoostedFit:
    """Squared-loss boosted trees with early stopping on the validation rows.

    MLlib grows trees by depth and has no leaf limit; depth 4 (at most 16
    leaves) is the deepest setting that keeps every tree within 31 leaves,
    since depth 5 allows 32.  MLlib has no patience-based
    stopping, so the ensemble is grown in doubling chunks (it is
    deterministic, so a longer fit extends a shorter one), the validation
    RMSE after every round is read with ``evaluateEachIteration``, and once 20
    rounds pass without a lower RMSE or the round budget is spent, the model is
    cut at its best round.
    """
    data = with_vector(split).persist()
    try:
        train = data.where(~F.col("is_validation"))
        valid = data.where(F.col("is_validation"))
        rounds = min(first_chunk, max_rounds)
        while True:
            model = _gbt(rounds, rate, depth, min_rows, seed).fit(train)
            curve = [math.sqrt(v) for v in model.evaluateEachIteration(valid, "squared")]
            best, stopped = stopping_round(curve, patience)
            if stopped or rounds >= max_rounds:
                break
            rounds = min(rounds * 2, max_rounds)
    finally:
        data.unpersist()
    return BoostedFit(first_rounds(model, best), best, curve)


def first_rounds(model: GBTRegressionModel, rounds: int) -> GBTRegressionModel:
    """The model as it was after ``rounds`` rounds: boosting never changes an earlier tree."""
    fitted, gateway = model._java_obj, SparkContext._active_spark_context._gateway
    classes = gateway.jvm.org.apache.spark.ml.regression
    trees = gateway.new_array(classes.DecisionTreeRegressionModel, rounds)
    weights = gateway.new_array(gateway.jvm.double, rounds)
    all_trees, all_weights = fitted.trees(), fitted.treeWeights()
    for i in range(rounds):
        trees[i], weights[i] = all_trees[i], all_weights[i]
    return GBTRegressionModel(classes.GBTRegressionModel(fitted.uid(), trees, weights, fitted.numFeatures()))


def score_model(df: DataFrame, model, out: str = "prediction") -> DataFrame:
    """Score rows carrying a ``features`` array column with a fitted MLlib regressor."""
    scored = model.setFeaturesCol("features_vec").setPredictionCol(out).transform(with_vector(df))
    return scored.drop("features_vec")


def score_features_with(features: DataFrame, model, cols: list[str] = FEATURES,
                        out: str = "predicted_return") -> DataFrame:
    """Score feature-table rows (five feature columns) with a fitted MLlib regressor.

    Rows missing a feature are dropped, as the model needs every input.
    """
    complete = features.dropna(subset=cols).withColumn("features", F.array(*[F.col(c).cast("double") for c in cols]))
    return score_model(complete, model, out).drop("features")


def save_model(model, path: str) -> None:
    model.write().overwrite().save(path)


def load_boosted(path: str) -> GBTRegressionModel:
    return GBTRegressionModel.load(path)


def load_linear(path: str) -> LinearRegressionModel:
    return LinearRegressionModel.load(path)
