"""Every deterministic job against its DuckDB reference query, row for row."""

import os

import pytest

from compare import differences, duckdb_connection
from panelkit.operators import reference_sql as OPS
from panelkit.plans import jobs as J
from panelkit.plans import reference_sql as PLANS
from panelkit.plans import studies_sql as STUDIES
from panelkit.sources import reference_sql as SRC
from panelkit.streaming import jobs as SJ

CASES = [
    ("coerce_prices", J.coerce_prices, SRC.COERCE_PRICES),
    ("quarantine_bad_prices", J.quarantine_bad_prices, SRC.QUARANTINE_BAD_PRICES),
    ("dedupe_ticks", J.dedupe_ticks, SRC.DEDUPE_TICKS),
    ("late_tick_counts", J.late_tick_counts, SRC.LATE_TICK_COUNTS),
    ("clean_fund_flows", J.clean_fund_flows, SRC.CLEAN_FUND_FLOWS),
    ("latest_quote_revisions", J.latest_quote_revisions, SRC.LATEST_QUOTE_REVISIONS),
    ("series_coverage", J.series_coverage, SRC.SERIES_COVERAGE),
    ("normalize_quotes", J.normalize_quotes, SRC.NORMALIZE_QUOTES),
    ("pick_price_source", J.pick_price_source, SRC.PICK_PRICE_SOURCE),
    ("fetch_index_prices", J.fetch_index_prices, SRC.FETCH_INDEX_PRICES),
    ("resample_ticks_weekly", J.resample_ticks_weekly_job, OPS.RESAMPLE_TICKS_WEEKLY),
    ("resample_ticks_daily", J.resample_ticks_daily_job, OPS.RESAMPLE_TICKS_DAILY),
    ("resample_quotes_weekly", J.resample_quotes_weekly_job, OPS.RESAMPLE_QUOTES_WEEKLY),
    ("resample_quotes_monthly", J.resample_quotes_monthly_job, OPS.RESAMPLE_QUOTES_MONTHLY),
    ("weekly_symbol_returns", J.weekly_symbol_returns, OPS.WEEKLY_SYMBOL_RETURNS),
    ("attach_flows_asof", J.attach_flows_asof_job, OPS.ATTACH_FLOWS_ASOF),
    ("attach_flows_as_published", J.attach_flows_as_published_job, OPS.ATTACH_FLOWS_AS_PUBLISHED),
    ("attach_vol_index", J.attach_vol_index, OPS.ATTACH_VOL_INDEX),
    ("top_k_per_date", J.top_k_per_date, OPS.TOP_K_PER_DATE),
    ("stream_weekly_tick_bars", SJ.stream_weekly_tick_bars, OPS.RESAMPLE_TICKS_WEEKLY),
    ("stream_flow_upserts", SJ.stream_flow_upserts, SRC.CLEAN_FUND_FLOWS),
    ("period_returns", J.period_returns, PLANS.PERIOD_RETURNS),
    ("rolling_return_means", J.rolling_return_means, PLANS.ROLLING_RETURN_MEANS),
    ("rolling_volatility", J.rolling_volatility_job, PLANS.ROLLING_VOLATILITY),
    ("forward_target", J.forward_target, PLANS.FORWARD_TARGET),
    ("build_weekly_panel", J.build_weekly_panel, PLANS.BUILD_WEEKLY_PANEL),
    ("flow_zscore", J.flow_zscore, PLANS.FLOW_ZSCORE),
    ("build_features", J.build_features, PLANS.BUILD_FEATURES),
    ("fill_features_by_series", J.fill_features_by_series, PLANS.FILL_FEATURES_BY_SERIES),
    ("melt_wide_panel", J.melt_wide_panel, PLANS.MELT_WIDE_PANEL),
    ("pivot_panel_metrics", J.pivot_panel_metrics, PLANS.PIVOT_PANEL_METRICS),
    ("build_features_from_wide", J.build_features_from_wide, PLANS.BUILD_FEATURES_FROM_WIDE),
    ("panel_counts", J.panel_counts, PLANS.PANEL_COUNTS),
    ("feature_preview", J.feature_preview, PLANS.FEATURE_PREVIEW),
    ("assemble_training_set", J.assemble_training_set, PLANS.ASSEMBLE_TRAINING_SET),
    ("validation_split_by_time", J.validation_split_by_time, PLANS.VALIDATION_SPLIT_BY_TIME),
    ("score_linear_model", J.score_linear_model, PLANS.SCORE_LINEAR_MODEL),
    ("prediction_correlation", J.prediction_correlation, PLANS.PREDICTION_CORRELATION),
    ("latest_predictions", J.latest_predictions, PLANS.LATEST_PREDICTIONS),
    ("latest_predictions_per_series", J.latest_predictions_per_series, PLANS.LATEST_PREDICTIONS_PER_SERIES),
    ("next_week_predictions", J.next_week_predictions, PLANS.NEXT_WEEK_PREDICTIONS),
    ("backtest_forecasts", J.backtest_forecasts, PLANS.BACKTEST_FORECASTS),
    ("ema_signal", J.ema_signal, PLANS.EMA_SIGNAL),
    ("signal_band", J.signal_band, PLANS.SIGNAL_BAND),
    ("hysteresis_positions", J.hysteresis_positions, PLANS.HYSTERESIS_POSITIONS),
    ("turnover_and_net_return", J.turnover_and_net_return, PLANS.TURNOVER_AND_NET_RETURN),
    ("compound_equity", J.compound_equity, PLANS.COMPOUND_EQUITY),
    ("equal_weight_portfolio", J.equal_weight_portfolio, PLANS.EQUAL_WEIGHT_PORTFOLIO),
    ("final_equity", J.final_equity, PLANS.FINAL_EQUITY),
    ("final_portfolio_value", J.final_portfolio_value, PLANS.FINAL_PORTFOLIO_VALUE),
    ("drawdown_report", J.drawdown_report, PLANS.DRAWDOWN_REPORT),
    ("performance_summary", J.performance_summary, PLANS.PERFORMANCE_SUMMARY),
    ("trade_list", J.trade_list, PLANS.TRADE_LIST),
    ("leak_free_backtest", J.leak_free_backtest, PLANS.LEAK_FREE_BACKTEST),
    ("cost_sensitivity", J.cost_sensitivity, PLANS.COST_SENSITIVITY),
    ("momentum_backtest", J.momentum_backtest, PLANS.MOMENTUM_BACKTEST),
    ("forecast_accuracy_by_model", J.forecast_accuracy_by_model, PLANS.FORECAST_ACCURACY_BY_MODEL),
    ("portfolio_drawdown", J.portfolio_drawdown, PLANS.PORTFOLIO_DRAWDOWN),
    ("flow_revision_report", J.flow_revision_report, SRC.FLOW_REVISION_REPORT),
    ("realized_volatility_daily", J.realized_volatility_daily, OPS.REALIZED_VOLATILITY_DAILY),
    ("feature_predictive_power", J.feature_predictive_power, PLANS.FEATURE_PREDICTIVE_POWER),
    ("rotation_backtest", J.rotation_backtest, PLANS.ROTATION_BACKTEST),
    ("tune_strategy", J.tune_strategy, PLANS.TUNE_STRATEGY),
    ("point_in_time_features", J.point_in_time_features, PLANS.POINT_IN_TIME_FEATURES),
    ("splice_price_history", J.splice_price_history, STUDIES.SPLICE_PRICE_HISTORY),
    ("feature_drift_report", J.feature_drift_report, STUDIES.FEATURE_DRIFT_REPORT),
    ("flow_event_study", J.flow_event_study, STUDIES.FLOW_EVENT_STUDY),
    ("timing_skill_test", J.timing_skill_test, STUDIES.TIMING_SKILL_TEST),
    ("execution_slippage", J.execution_slippage, STUDIES.EXECUTION_SLIPPAGE),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_connection(folder)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference(spark, folder, con, name, job, sql):
    spark_only, duck_only = differences(job(spark, folder), con, sql, digits=6)
    assert not spark_only and not duck_only, (list(spark_only)[:3], list(duck_only)[:3])
