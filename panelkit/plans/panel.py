"""Landed prices and flows to the weekly panel, and the panel to features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.asof import carry_latest_event, carry_published_flow, flow_events
from panelkit.operators.reshape import melt_wide, pivot_metrics, to_wide, wide_blocks
from panelkit.operators.windows import add_feature_columns, fill_across_series, fill_within_series, period_return
from panelkit.sources.flows import clean_fund_flows, keyed_flows
from panelkit.sources.landed import price_points

PANEL_COLUMNS = ["date", "series", "price", "flow", "r_1w"]
WIDE_METRICS = ["flow_pressure", "price", "return_1w"]
FEATURE_COLUMNS = ["date", "series", "flow", "price", "r_1w", "r_4w", "r_12w", "vol_4w", "flow_z", "target",
                   "is_future_prediction", "prediction_date"]
# Columns filled after the features are computed (all but the flag and the prediction date).
FILLED_COLUMNS = ["flow", "price", "r_1w", "r_4w", "r_12w", "vol_4w", "flow_z", "target"]


def period_returns(raw_prices: DataFrame) -> DataFrame:
    """``(date, series, price, r_1w)``: mean price per pair and its one-period return."""
    return period_return(price_points(raw_prices)).select("date", "series", "price", "r_1w")


def weekly_panel(raw_prices: DataFrame, raw_flows: DataFrame) -> DataFrame:
    """``(date, series, price, flow, r_1w)``, one row per readable ``(series, date)``.

    Prices are averaged per pair before returns; the flow is the latest
    cleaned flow of the matching category at or before the date.
    """
    returns = period_returns(raw_prices)
    events = flow_events(returns, clean_fund_flows(raw_flows))
    return carry_latest_event(returns, events, "date", ["flow"]).select(*PANEL_COLUMNS)


def published_features(raw_prices: DataFrame, raw_flows: DataFrame) -> DataFrame:
    """Unfilled features and true next return, with the flow that was published by the end of each date."""
    panel = carry_published_flow(period_returns(raw_prices), keyed_flows(raw_flows), ["flow"])
    return add_feature_columns(panel.select(*PANEL_COLUMNS)).select(*FEATURE_COLUMNS)


def feature_table(panel: DataFrame, fill_scope: str = "global") -> DataFrame:
    """The twelve-column feature table from ``(date, series, price, flow, r_1w)``.

    ``fill_scope="global"`` fills gaps over the whole table in ``(series,
    date)`` order, so a series' leading gaps take the previous series' last
    values and each final target its own return (in-sample behaviour);
    ``"series"`` fills only within each series, so no value crosses series.
    """
    raw = add_feature_columns(panel.select(*PANEL_COLUMNS))
    if fill_scope == "global":
        filled = fill_across_series(raw, FILLED_COLUMNS)
    elif fill_scope == "series":
        filled = fill_within_series(raw, FILLED_COLUMNS)
    else:
        raise ValueError(f"unknown fill scope: {fill_scope}")
    return filled.select(*FEATURE_COLUMNS)


def wide_to_panel(vendor_wide: DataFrame, date_col: str = "obs_date") -> DataFrame:
    """Vendor wide panel to ``(date, series, price, flow, r_1w)``; returns taken as given."""
    return pivot_metrics(melt_wide(vendor_wide, date_col)).select(*PANEL_COLUMNS)


def export_wide_panel(panel: DataFrame, series_values: list[str] | None = None) -> DataFrame:
    """The panel as one row per date with ``price_S``, ``flow_pressure_S``, ``return_1w_S`` columns."""
    return to_wide(_vendor_names(panel), WIDE_METRICS, series_values)


def export_wide_blocks(panel: DataFrame, width: int = 250) -> tuple[DataFrame, DataFrame]:
    """The panel in blocks of ``width`` series, and the index that names the series of each."""
    return wide_blocks(_vendor_names(panel), WIDE_METRICS, width)


def _vendor_names(panel: DataFrame) -> DataFrame:
    return panel.select("date", "series", "price", F.col("flow").alias("flow_pressure"), F.col("r_1w").alias("return_1w"))
