"""Model training, scoring the feature table, and the staged end-to-end run."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import models as M
from panelkit.operators.rank import head_rows, tail_rows
from panelkit.operators.reports import prediction_correlation
from panelkit.operators.select import select_features
from panelkit.operators.signal import backtest, detail_columns
from panelkit.plans.panel import feature_table, weekly_panel
from panelkit.sources import schemas
from panelkit.sources.tables import read_table, write_parquet

ELASTIC_NET = "elastic_net"
BOOSTED_TREES = "boosted_trees"


@dataclass
class TrainedModels:
    linear: M.LinearForecaster
    linear_model: object
    boosted: M.BoostedFit
    training_rows: int
    features: list[str]


def train_models(features: DataFrame, model_dir: str | None = None, max_rounds: int = 200) -> TrainedModels:
    """Fit the elastic net on all training rows and the boosted trees with a validation hold-out.

    Those of the model features that exist are used.  Both models are stored
    under ``model_dir`` when given.  The training set is persisted once and
    shared by both fits.
    """
    names = select_features(features)
    training = M.assemble_training_set(features, names).persist()
    try:
        rows = training.count()
        linear_model, linear = M.fit_elastic_net(training, cols=names)
        boosted = M.fit_boosted_trees(M.validation_split(training), max_rounds=max_rounds)
    finally:
        training.unpersist()
    if model_dir is not None:
        M.save_model(linear_model, f"{model_dir}/{ELASTIC_NET}")
        M.save_model(boosted.model, f"{model_dir}/{BOOSTED_TREES}")
    return TrainedModels(linear, linear_model, boosted, rows, names)


def model_summary(spark: SparkSession, trained: TrainedModels) -> DataFrame:
    """One row per model: training rows, rounds and the final validation RMSE of boosting."""
    rows = [
        (ELASTIC_NET, trained.training_rows, None, None),
        (BOOSTED_TREES, trained.training_rows, trained.boosted.rounds_used,
         trained.boosted.curve[trained.boosted.rounds_used - 1]),
    ]
    return spark.createDataFrame(rows, "model string, training_rows bigint, rounds int, validation_rmse double")


def backtest_features(features: DataFrame, model) -> DataFrame:
    """Score feature rows with a fitted regressor and run the strategy on them.

    Rows without a date or a feature are dropped; the feature table's
    ``r_1w`` is the realized return.
    """
    scored = M.score_features_with(features.where(F.col("date").isNotNull()), model)
    return detail_columns(backtest(scored.select("series", "date", "predicted_return", "r_1w")))


STAGES = ["panel", "features", "models", "backtest"]


def _manifest_path(root: str, stage: str) -> str:
    return f"{root}/_stages/{stage}"


def stage_manifest(spark: SparkSession, root: str, stage: str):
    """``(rows_out, path)`` of a completed stage, or ``None``."""
    try:
        row = spark.read.json(_manifest_path(root, stage)).first()
    except AnalysisException:
        return None
    return None if row is None else (int(row["rows_out"]), row["path"])


def _publish(spark: SparkSession, root: str, stage: str, rows_out: int, path: str) -> None:
    # The stage wrote its output to a fresh folder; this manifest names it.
    # Spark's commit protocol makes the manifest readable only once its write
    # succeeds, so publishing the manifest is the atomic step: readers see
    # either the previous output or the complete new one.
    spark.createDataFrame([(stage, rows_out, path)], "stage string, rows_out bigint, path string").coalesce(1).write.mode(
        "overwrite"
    ).json(_manifest_path(root, stage))


def stage_output(spark: SparkSession, root: str, stage: str) -> str:
    """Folder holding a completed stage's output."""
    found = stage_manifest(spark, root, stage)
    if found is None:
        raise FileNotFoundError(f"stage {stage} has no complete output under {root}")
    return found[1]


def run_all_stages(spark: SparkSession, prices_path: str, flows_path: str, root: str,
                   max_rounds: int = 200, stop_after: str | None = None) -> DataFrame:
    """Run panel, features, models and backtest in order under ``root``.

    Each stage reads what the previous one published.  A stage writes to a
    fresh folder and is published by its manifest, so a stage is either
    complete or absent; a rerun skips published stages and resumes at the
    first unpublished one; a failing stage raises and later stages do not
    run.  ``stop_after`` ends the run early after the named stage.  Returns
    ``(stage, rows_out)`` for the completed stages.
    """
    for stage in STAGES:
        if stage_manifest(spark, root, stage) is None:
            out = f"{root}/{stage}-{uuid.uuid4().hex[:12]}"
            if stage == "panel":
                prices = read_table(spark, prices_path, schema=schemas.INDEX_PRICES)
                flows = read_table(spark, flows_path, schema=schemas.FUND_FLOWS)
                write_parquet(weekly_panel(prices, flows), out)
                rows = spark.read.parquet(out).count()
            elif stage == "features":
                write_parquet(feature_table(spark.read.parquet(stage_output(spark, root, "panel"))), out)
                rows = spark.read.parquet(out).count()
            elif stage == "models":
                train_models(spark.read.parquet(stage_output(spark, root, "features")), out, max_rounds)
                rows = 2
            else:
                model = M.load_boosted(f"{stage_output(spark, root, 'models')}/{BOOSTED_TREES}")
                features = spark.read.parquet(stage_output(spark, root, "features"))
                write_parquet(backtest_features(features, model), out)
                rows = spark.read.parquet(out).count()
            _publish(spark, root, stage, rows, out)
        if stage == stop_after:
            break
    done = [(s, stage_manifest(spark, root, s)) for s in STAGES]
    return spark.createDataFrame([(s, m[0]) for s, m in done if m is not None], "stage string, rows_out bigint")


def dashboard_report(features: DataFrame, forecaster: M.LinearForecaster, portfolio: DataFrame,
                     model_name: str = ELASTIC_NET, preview_rows: int = 5, recent_rows: int = 10) -> DataFrame:
    """The report a user views, as one long table of sections.

    ``(section, series, date, name, value)``: the first feature rows
    (``preview``), the chosen model's coefficients (``model``), the last
    scored rows in series-then-date order (``recent``), the pooled
    prediction-target correlation (``correlation``) and the portfolio's
    high-watermark curve (``portfolio``).
    """
    spark = features.sparkSession
    preview = head_rows(features, ["series", "date"], preview_rows).select(
        F.lit("preview").alias("section"), "series", "date", F.lit("r_1w").alias("name"), F.col("r_1w").alias("value")
    )
    coefficients = spark.createDataFrame(
        [("model", None, None, f"{model_name}:{term}", weight) for term, weight in forecaster.as_rows()],
        "section string, series string, date date, name string, value double",
    )
    scored = M.score_linear(features, forecaster)
    recent = tail_rows(scored, ["series", "date"], recent_rows).select(
        F.lit("recent").alias("section"), "series", "date", F.lit("predicted_return").alias("name"),
        F.col("predicted_return").alias("value"),
    )
    corr = prediction_correlation(scored).select(
        F.lit("correlation").alias("section"), F.lit(None).cast("string").alias("series"),
        F.lit(None).cast("date").alias("date"), F.lit("correlation").alias("name"), F.col("correlation").alias("value"),
    )
    curve = portfolio.select(
        F.lit("portfolio").alias("section"), F.lit(None).cast("string").alias("series"), "date",
        F.lit("high_watermark").alias("name"), F.col("high_watermark").alias("value"),
    )
    return preview.unionByName(coefficients).unionByName(recent).unionByName(corr).unionByName(curve)

