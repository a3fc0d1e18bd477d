"""Jobs over a folder of landed tables, one per report or table the library produces.

Each job takes a ``SparkSession`` and the folder holding the landed Parquet
tables (``index_prices``, ``fund_flows``, ``quotes``, ``source_preferences``,
``forecasts``, ``ticks``, ``vendor_panel``) and returns a ``DataFrame``.
Jobs whose purpose is to maintain a table also write it, under the session's
workspace (see :mod:`panelkit.session`), and return what they stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import models as M
from panelkit.operators import reports as R
from panelkit.operators import signal as S
from panelkit.operators.asof import attach_flows_as_published, attach_flows_asof, attach_latest_bar, distinct_pairs
from panelkit.operators.predictive import predictive_power
from panelkit.operators.rank import head_rows, latest_per_key, tail_rows, top_k_per_group
from panelkit.operators.reshape import melt_wide, pivot_metrics
from panelkit.operators.resample import (
    bar_returns,
    realized_volatility_daily as realized_volatility_daily_op,
    resample_quotes_monthly,
    resample_quotes_weekly,
    resample_ticks_daily,
    resample_ticks_weekly,
    valid_prints,
)
from panelkit.operators.windows import forward_target as add_forward_target
from panelkit.operators.windows import rolling_mean, rolling_volatility, rolling_zscore
from panelkit.plans import panel as P
from panelkit.plans import stored_models as SM
from panelkit.plans import strategy as ST
from panelkit.plans import studies
from panelkit.plans import training as T
from panelkit.plans.point_in_time import point_in_time_features as point_in_time_features_op
from panelkit.plans.rotation import rotation_backtest as rotation_backtest_op
from panelkit.plans.tuning import tune_strategy as tune_strategy_op
from panelkit.plans.walk_forward import walk_forward_backtest as walk_forward_backtest_op
from panelkit.session import scratch_path
from panelkit.sources import schemas
from panelkit.sources.flows import clean_fund_flows as clean_flows_op
from panelkit.sources.flows import flow_revision_report as flow_revision_report_op
from panelkit.sources.flows import keyed_flows
from panelkit.sources.forecasts import kept_forecasts
from panelkit.sources.landed import coerce_prices as coerce_prices_op
from panelkit.sources.landed import split_bad_prices
from panelkit.sources.quotes import fetch_index_prices as fetch_index_prices_op
from panelkit.sources.quotes import latest_quote_revisions as latest_quote_revisions_op
from panelkit.sources.quotes import normalize_quotes as normalize_quotes_op
from panelkit.sources.quotes import pick_price_source as pick_price_source_op
from panelkit.sources.quotes import series_coverage as series_coverage_op
from panelkit.sources.splice import splice_price_history as splice_price_history_op
from panelkit.sources.store import Merge, TableStore, derived_tables
from panelkit.sources.tables import load, table_path
from panelkit.sources.ticks import BAR_INPUT_COLUMNS
from panelkit.sources.ticks import approx_active_symbols as approx_active_symbols_op
from panelkit.sources.ticks import dedupe_ticks as dedupe_ticks_op
from panelkit.sources.ticks import late_tick_counts as late_tick_counts_op

VOL_INDEX_SYMBOL = "VLX.IDX"


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load(spark, folder, name, schema=schemas.BY_NAME.get(name))


def _prices(spark, folder):
    return _read(spark, folder, "index_prices")


def _flows(spark, folder):
    return _read(spark, folder, "fund_flows")


def _store(folder: str, df: DataFrame, name: str) -> DataFrame:
    """Replace the table ``name`` derived from ``folder`` by ``df``, and return the stored table."""
    return derived_tables(df.sparkSession, folder).replace(name, df)


def _fingerprint(spark: SparkSession, folder: str, *names: str) -> str:
    """Names, sizes and times of the files of landed tables; only their metadata is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(folder, name) for name in names])
    row = F.xxhash64("path", "length", "modificationTime")
    return "-".join(map(str, files.agg(F.count("*"), F.bit_xor(row), F.sum("length")).first()))


# ---- landed tables ---------------------------------------------------------

def coerce_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Typed landed price file: ISO dates and plain decimals, anything else NULL."""
    return coerce_prices_op(_prices(spark, folder))


def quarantine_bad_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with an unreadable date or price, with the reason; written to their own table."""
    clean, quarantined = split_bad_prices(_prices(spark, folder))
    stored = _store(folder, quarantined, "quarantined_prices")
    _store(folder, clean, "clean_prices")
    return stored


def dedupe_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per print id."""
    return dedupe_ticks_op(_read(spark, folder, "ticks"))


def late_tick_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Prints, late prints (over 5 minutes) and worst delay per symbol and day."""
    return late_tick_counts_op(_read(spark, folder, "ticks"))


def approx_active_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct symbols printing per day."""
    return approx_active_symbols_op(_read(spark, folder, "ticks"))


def clean_fund_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Latest revision per normalized category and month."""
    return clean_flows_op(_flows(spark, folder))


def latest_quote_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Current version per symbol and day, merged into a current-quotes table.

    Merging is idempotent (re-applying the same quotes changes nothing); the
    stored table is returned.
    """
    quotes = _read(spark, folder, "quotes")
    tables = derived_tables(spark, folder)
    tables.merge(Merge("current_quotes", quotes, ["symbol", "bar_date"], latest_quote_revisions_op))
    return tables.read("current_quotes").select(
        "symbol", "bar_date", "open", "high", "low", "close", "adj_close", "volume", "as_of"
    )


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """History span, bars, versions, restatements and NULL closes per symbol."""
    return series_coverage_op(_read(spark, folder, "quotes"))


def normalize_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Every preferred symbol's current closes from 2018-01-01, labelled with its series."""
    return normalize_quotes_op(_read(spark, folder, "quotes"), _read(spark, folder, "source_preferences"))


def pick_price_source(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen quote symbol per series and its bar count."""
    return pick_price_source_op(_read(spark, folder, "quotes"), _read(spark, folder, "source_preferences"))


def fetch_index_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The long price table from the chosen sources; fails if no series has data."""
    quotes, prefs = _read(spark, folder, "quotes"), _read(spark, folder, "source_preferences")
    prices = fetch_index_prices_op(quotes, prefs)
    stored = _store(folder, prices, "index_prices_from_quotes")
    if stored.isEmpty():
        raise RuntimeError("no series has quote data since the start date")
    _store(folder, price_rows_per_series(stored), "index_prices_rows_per_series")
    return stored.orderBy("series", "date")


def splice_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Full price histories: gaps of the preferred symbol filled from its substitutes; fails if no series has data."""
    prices = _store(folder, splice_price_history_op(_read(spark, folder, "quotes"), _read(spark, folder, "source_preferences")), "spliced_prices")
    if prices.isEmpty():
        raise RuntimeError("no series has a price since the start date")
    return prices


def price_rows_per_series(prices: DataFrame) -> DataFrame:
    """Report rows per series of a long price table."""
    return prices.groupBy("series").agg(F.count(F.lit(1)).alias("rows"))


# ---- resampling -------------------------------------------------------------

def resample_ticks_weekly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly bars closing Friday 15:30 from de-duplicated prints."""
    return resample_ticks_weekly(dedupe_ticks_op(valid_prints(_read(spark, folder, "ticks")), BAR_INPUT_COLUMNS))


def resample_ticks_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday bars closing 15:30 from de-duplicated prints."""
    return resample_ticks_daily(dedupe_ticks_op(valid_prints(_read(spark, folder, "ticks")), BAR_INPUT_COLUMNS))


def realized_volatility_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Realized volatility of print-to-print returns per symbol and cut-off day."""
    return realized_volatility_daily_op(dedupe_ticks_op(valid_prints(_read(spark, folder, "ticks")), BAR_INPUT_COLUMNS))


def resample_quotes_weekly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Friday-ending weekly closes of current vendor bars."""
    return resample_quotes_weekly(latest_quote_revisions_op(_read(spark, folder, "quotes")))


def resample_quotes_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Month-end closes of current vendor bars."""
    return resample_quotes_monthly(latest_quote_revisions_op(_read(spark, folder, "quotes")))


def weekly_symbol_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Week-over-week returns of every vendor symbol's weekly closes."""
    weekly = resample_quotes_weekly_job(spark, folder).select("symbol", "week_date", "close")
    return bar_returns(weekly, "symbol", "week_date", "close")


# ---- as-of attachments --------------------------------------------------------

def _price_pairs(spark, folder) -> DataFrame:
    typed = coerce_prices_op(_prices(spark, folder))
    return distinct_pairs(typed, "series", "price_date")


def attach_flows_asof_job(spark: SparkSession, folder: str) -> DataFrame:
    """Latest cleaned flow at or before each price date."""
    return attach_flows_asof(_price_pairs(spark, folder), clean_flows_op(_flows(spark, folder)))


def attach_flows_as_published_job(spark: SparkSession, folder: str) -> DataFrame:
    """Latest flow published by the end of each price date."""
    return attach_flows_as_published(_price_pairs(spark, folder), keyed_flows(_flows(spark, folder)))


def attach_vol_index(spark: SparkSession, folder: str) -> DataFrame:
    """Latest weekly volatility-index level at or before each price date."""
    ticks = _read(spark, folder, "ticks").where(F.col("symbol") == F.lit(VOL_INDEX_SYMBOL))
    bars = resample_ticks_weekly(dedupe_ticks_op(valid_prints(ticks), BAR_INPUT_COLUMNS))
    return attach_latest_bar(_price_pairs(spark, folder), bars)


# ---- panel and features -------------------------------------------------------

def period_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per series and date and its one-period return."""
    return P.period_returns(_prices(spark, folder))


def rolling_return_means(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 4- and 12-period mean returns."""
    df = rolling_mean(P.period_returns(_prices(spark, folder)), "r_1w", 4, "r_4w")
    return rolling_mean(df, "r_1w", 12, "r_12w").select("date", "series", "r_1w", "r_4w", "r_12w")


def rolling_volatility_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 4-period sample volatility of returns."""
    return rolling_volatility(P.period_returns(_prices(spark, folder))).select("date", "series", "vol_4w")


def forward_target(spark: SparkSession, folder: str) -> DataFrame:
    """Next period's return, the future-row flag and the prediction date."""
    return add_forward_target(P.period_returns(_prices(spark, folder))).select(
        "date", "series", "target", "is_future_prediction", "prediction_date"
    )


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 5th/50th/95th return percentiles per series."""
    return R.approx_quantiles(P.period_returns(_prices(spark, folder)), "series", "r_1w")


def weekly_panel_table(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly panel ``(date, series, price, flow, r_1w)`` without writing it."""
    return P.weekly_panel(_prices(spark, folder), _flows(spark, folder))


def build_weekly_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly panel, written and read back."""
    return _store(folder, weekly_panel_table(spark, folder), "weekly_panel")


def flow_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Flow standardized against its trailing 12-period mean and volatility."""
    return rolling_zscore(weekly_panel_table(spark, folder)).select("date", "series", "flow", "flow_z")


def export_wide_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly panel in wide form, one column per metric and series."""
    return P.export_wide_panel(weekly_panel_table(spark, folder))


def export_wide_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly panel in wide blocks of 250 series each, with their index in its own table.

    For any number of series; ``named_block`` gives a block its series' names.
    """
    blocks, index = P.export_wide_blocks(weekly_panel_table(spark, folder))
    _store(folder, index, "wide_panel_index")
    return _store(folder, blocks, "wide_panel_blocks")


def feature_rows(spark: SparkSession, folder: str, fill_scope: str = "global") -> DataFrame:
    """The twelve-column feature table without writing it (``fill_scope``: global or series)."""
    return P.feature_table(weekly_panel_table(spark, folder), fill_scope)


def build_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table from the stored weekly panel, written and read back.

    Features and the values that fill their gaps both read the panel, so it is
    built once.  Also stores the row and future-row counts per series (the rows
    awaiting a target), computed from the stored table.
    """
    stored = _store(folder, P.feature_table(build_weekly_panel(spark, folder)), "features")
    _store(folder, R.panel_counts(stored), "feature_counts")
    return stored


def fill_features_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table with gaps filled only within each series."""
    return feature_rows(spark, folder, "series")


def melt_wide_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor wide panel as ``(date, series, metric, value)`` rows."""
    return melt_wide(_read(spark, folder, "vendor_panel"))


def pivot_panel_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor metric rows pivoted back to one averaged row per date and series."""
    return pivot_metrics(melt_wide(_read(spark, folder, "vendor_panel")))


def build_features_from_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table built from a vendor's wide panel, written and read back."""
    return _store(folder, P.feature_table(P.wide_to_panel(_read(spark, folder, "vendor_panel"))), "features_from_wide")


def panel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows and future rows per series plus a total row."""
    return R.panel_counts(feature_rows(spark, folder))


def feature_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First five feature rows in series-then-date order."""
    return head_rows(feature_rows(spark, folder), ["series", "date"], 5)


# ---- models ----------------------------------------------------------------------

def assemble_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled training matrix of five unscaled features and the target."""
    return M.assemble_training_set(feature_rows(spark, folder))


def validation_split(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible ~20% validation marks, independent of row order."""
    return M.validation_split(assemble_training_set(spark, folder)).select("series", "date", "is_validation")


def validation_split_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """The latest fifth of dates held out for validation."""
    return M.validation_split_by_time(assemble_training_set(spark, folder)).select("series", "date", "is_validation")


def fit_elastic_net(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic-net coefficients (alpha 0.1, l1 ratio 0.5) on all training rows."""
    _, forecaster = M.fit_elastic_net(assemble_training_set(spark, folder))
    return M.coefficient_table(spark, forecaster)


def _boosted(spark, folder) -> tuple[DataFrame, M.BoostedFit]:
    split = _store(folder, M.validation_split(assemble_training_set(spark, folder)), "training_set")
    return split, M.fit_boosted_trees(split)


def fit_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted-tree predictions for every training row, with the rounds kept.

    The model is stored and reloaded, and the reloaded model scores the rows.
    """
    split, fit = _boosted(spark, folder)
    path = scratch_path(spark, "boosted_trees")
    M.save_model(fit.model, path)
    reloaded = M.load_boosted(path)
    scored = M.score_model(split, reloaded)
    return scored.select(
        "series", "date", "is_validation", F.col("prediction").cast("double").alias("prediction"),
        F.lit(fit.rounds_used).cast("int").alias("rounds_used"),
    )


def early_stopping_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Validation RMSE after each boosting round that was evaluated, with the chosen round marked."""
    _, fit = _boosted(spark, folder)
    rows = [(i + 1, v, i + 1 == fit.rounds_used) for i, v in enumerate(fit.curve)]
    return spark.createDataFrame(rows, "round int, validation_rmse double, chosen boolean")


def train_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and store both forecasters; one summary row per model."""
    inputs = _fingerprint(spark, folder, "index_prices", "fund_flows")
    return T.model_summary(spark, SM.train_and_store(derived_tables(spark, folder), build_features(spark, folder), inputs))


def _features_and_models(spark: SparkSession, folder: str) -> tuple[DataFrame, TableStore]:
    """The feature table, and the store that holds forecasters trained on it."""
    features, store = build_features(spark, folder), derived_tables(spark, folder)
    SM.ensure_models(store, features, _fingerprint(spark, folder, "index_prices", "fund_flows"))
    return features, store


def score_stored_models(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows scored by both stored forecasters, which are trained only if these tables have none."""
    features, store = _features_and_models(spark, folder)
    return SM.score_stored_models(store, features)


def run_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Score the feature table with the stored boosted model and backtest it."""
    features, store = _features_and_models(spark, folder)
    detail = _store(folder, T.backtest_features(features, SM.find_model(store, T.BOOSTED_TREES).model), "model_backtest")
    _store(folder, R.equal_weight_portfolio(detail), "model_portfolio")
    return detail


def run_all_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Panel, features, models and backtest in order.

    A run that was stopped goes on at its first incomplete stage, unless the
    landed tables have changed since; a complete run is followed by a new one.
    """
    store, inputs = derived_tables(spark, folder), _fingerprint(spark, folder, "index_prices", "fund_flows")
    last = store.read("staged_run").first() if store.has("staged_run") else None
    if last is None or last.inputs != inputs or T.stage_manifest(spark, last.root, T.STAGES[-1]) is not None:
        root = f"{store.root}/staged_run-{uuid.uuid4().hex[:12]}"
        store.replace("staged_run", spark.createDataFrame([(inputs, root)], "inputs string, root string").coalesce(1))
    else:
        root = last.root
    return T.run_all_stages(spark, table_path(folder, "index_prices"), table_path(folder, "fund_flows"), root)


def score_linear_model(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows scored with the report's linear forecaster."""
    return M.score_linear(feature_rows(spark, folder)).select("date", "series", "target", "predicted_return")


def prediction_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled correlation of predicted and realized next-period return."""
    return R.prediction_correlation(score_linear_model(spark, folder))


def latest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Last ten scored rows in series-then-date order."""
    return tail_rows(score_linear_model(spark, folder), ["series", "date"], 10).select(
        "date", "series", "predicted_return"
    )


def latest_predictions_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' ten latest scored rows, rank 1 the latest."""
    ranked = latest_per_key(score_linear_model(spark, folder), "series", "date", 10)
    return ranked.select("series", F.col("rank").cast("int").alias("rank"), "date", "predicted_return")


def next_week_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts for the coming period from each series' future rows."""
    future = feature_rows(spark, folder).where(F.col("is_future_prediction"))
    return M.score_linear(future).select("series", "date", "prediction_date", "predicted_return")


def dashboard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Feature preview, model, recent predictions, correlation and portfolio curve."""
    features, store = _features_and_models(spark, folder)
    linear = SM.find_model(store, T.ELASTIC_NET)
    weights = dict(zip(linear.features, map(float, linear.model.coefficients.toArray())))
    detail = _store(folder, T.backtest_features(features, SM.find_model(store, T.BOOSTED_TREES).model), "model_backtest")
    portfolio = _store(folder, R.equal_weight_portfolio(detail), "model_portfolio")
    return T.dashboard_report(features, M.LinearForecaster(float(linear.model.intercept), weights), portfolio)


# ---- forecast backtests ----------------------------------------------------------

def _forecast_backtest(spark, folder, cost=S.DEFAULT_COST, band_frame="whole") -> DataFrame:
    return ST.backtest_forecasts(_prices(spark, folder), _read(spark, folder, "forecasts"), cost, band_frame)


def backtest_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest of the boosted model's stored forecasts; detail and portfolio written."""
    detail = _store(folder, S.detail_columns(_forecast_backtest(spark, folder)), "forecast_backtest")
    portfolio = _store(folder, R.equal_weight_portfolio(detail), "forecast_portfolio")
    _store(folder, R.final_equity(detail), "forecast_final_equity")
    _store(folder, R.final_portfolio_value(portfolio), "forecast_final_portfolio")
    return detail


def ema_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Span-8 exponential smoothing of the kept forecasts."""
    signals = ST.forecast_signals(_prices(spark, folder), _read(spark, folder, "forecasts"))
    return S.ema(signals).select("date", "series", "predicted_return", "signal_smooth")


def signal_band(spark: SparkSession, folder: str) -> DataFrame:
    """Per-series no-trade band from the whole smoothed signal."""
    detail = _forecast_backtest(spark, folder)
    return detail.groupBy("series").agg(F.first("sigma").alias("sigma"), F.first("upper").alias("upper"),
                                        F.first("lower").alias("lower"))


def hysteresis_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Hysteresis states and the positions held from the next period."""
    return _forecast_backtest(spark, folder).select("date", "series", "signal_smooth", "state", "position")


def turnover_and_net_return(spark: SparkSession, folder: str) -> DataFrame:
    """Turnover and cost-adjusted strategy return per period."""
    return _forecast_backtest(spark, folder).select("date", "series", "position", "r_1w", "turnover",
                                                    "strategy_return")


def compound_equity(spark: SparkSession, folder: str) -> DataFrame:
    """Strategy equity, buy-and-hold and high-watermark curves."""
    return _forecast_backtest(spark, folder).select("date", "series", "equity", "buy_hold", "high_watermark")


def equal_weight_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-weight portfolio curve of the forecast backtest, written and read back."""
    return _store(folder, R.equal_weight_portfolio(_forecast_backtest(spark, folder)), "forecast_portfolio")


def final_equity(spark: SparkSession, folder: str) -> DataFrame:
    """Ending equity and buy-and-hold per series."""
    return R.final_equity(_forecast_backtest(spark, folder))


def final_portfolio_value(spark: SparkSession, folder: str) -> DataFrame:
    """The portfolio's value on its last date."""
    return R.final_portfolio_value(R.equal_weight_portfolio(_forecast_backtest(spark, folder)))


def portfolio_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Worst fall of the equal-weight portfolio below its high, with peak and trough dates."""
    return R.portfolio_drawdown(R.equal_weight_portfolio(_forecast_backtest(spark, folder)))


def flow_revision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions and publication lag of fund flows per category."""
    return flow_revision_report_op(_flows(spark, folder))


def drawdown_report(spark: SparkSession, folder: str) -> DataFrame:
    """Worst drawdown of strategy equity per series and its date."""
    return R.drawdown_report(_forecast_backtest(spark, folder))


def performance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary line per series of the forecast backtest."""
    return R.performance_summary(_forecast_backtest(spark, folder))


def trade_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every position change with its cost."""
    return R.trade_list(_forecast_backtest(spark, folder))


def leak_free_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast backtest with an expanding (leak-free) band."""
    return S.detail_columns(_forecast_backtest(spark, folder, band_frame="expanding"))


def cost_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Final equity and turnover per series at 0, 10 and 20 basis points."""
    return ST.cost_sensitivity(_prices(spark, folder), _read(spark, folder, "forecasts"))


def momentum_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Model-free smoothed momentum backtest against buy-and-hold."""
    return ST.momentum_backtest(_prices(spark, folder))


def top_k_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """The three series with the highest kept boosted forecast per date."""
    kept = kept_forecasts(_read(spark, folder, "forecasts"), "boosted_trees").where(
        F.col("predicted_return").isNotNull()
    )
    top = top_k_per_group(kept, "date", "predicted_return", "series", k=3)
    return top.select(F.col("date").alias("forecast_date"), F.col("rank").cast("int").alias("rank"), "series",
                      "predicted_return")


def forecast_accuracy_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation, RMSE and hit rate of each model's kept forecasts against realized targets."""
    kept = kept_forecasts(_read(spark, folder, "forecasts"), model=None).where(F.col("predicted_return").isNotNull())
    targets = add_forward_target(P.period_returns(_prices(spark, folder))).where(F.col("target").isNotNull())
    pairs = kept.join(targets.select("series", "date", "target"), ["series", "date"])
    return R.forecast_accuracy(pairs)


# ---- research ----------------------------------------------------------------------

def feature_predictive_power(spark: SparkSession, folder: str) -> DataFrame:
    """How well each model feature ranks the series by their next return, date by date."""
    return predictive_power(P.published_features(_prices(spark, folder), _flows(spark, folder)))


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features as known at every Friday 15:30 decision, written and read back."""
    quotes, preferences = _read(spark, folder, "quotes"), _read(spark, folder, "source_preferences")
    return _store(folder, point_in_time_features_op(quotes, preferences, _flows(spark, folder)), "point_in_time_features")


def rotation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly rotation into the three highest forecasts at 20 basis points cost, written and read back."""
    return _store(folder, rotation_backtest_op(_read(spark, folder, "forecasts"), _prices(spark, folder)), "rotation_portfolio")


def tune_strategy(spark: SparkSession, folder: str) -> DataFrame:
    """Growth of nine settings of the trading rule on tuning and held-out dates, with the one chosen."""
    return tune_strategy_op(_prices(spark, folder), _read(spark, folder, "forecasts"))


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest of yearly retrained boosted trees on unseen years; models and detail are written."""
    detail = walk_forward_backtest_op(_prices(spark, folder), _flows(spark, folder), scratch_path(spark, "walk_forward"))
    return _store(folder, detail, "walk_forward_backtest")


# ---- studies -----------------------------------------------------------------------

def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature's distribution in a year departs from all earlier years."""
    return studies.feature_drift(P.published_features(_prices(spark, folder), _flows(spark, folder)))


def flow_event_study(spark: SparkSession, folder: str) -> DataFrame:
    """Returns over the market's before and after exceptional flows become public."""
    return studies.flow_event_study(_prices(spark, folder), _flows(spark, folder))


def timing_skill_test(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the strategy's timing beats the same positions held at every other time."""
    return studies.timing_skill_test(_forecast_backtest(spark, folder, band_frame="expanding"))


def execution_slippage(spark: SparkSession, folder: str) -> DataFrame:
    """Decision price of every trade against the prices printed in the next session."""
    detail = _store(folder, _forecast_backtest(spark, folder), "traded_backtest")
    return studies.execution_slippage(detail, R.trade_list(detail), pick_price_source(spark, folder), _read(spark, folder, "ticks"))
