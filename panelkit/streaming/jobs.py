"""Streaming jobs over a folder of landed tables, run until caught up.

Each job streams one landed table in file order and keeps its checkpoint and
tables in a store of its own, so calling it again goes on where it stopped, with
whatever arrived since.  It returns the maintained table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans.panel import period_returns
from panelkit.sources import schemas
from panelkit.sources.store import TableStore, derived_tables
from panelkit.sources.tables import load, table_path
from panelkit.streaming import tables as ST


# Every batch costs some jobs and rewrites what it touches, so a backlog of many small files is taken in few batches.
BYTES_PER_BATCH = 2**30


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    # Written as a pattern, the path can be one file as well as a folder of parts.
    path = table_path(folder, name)
    return ST.file_stream(spark, f"{path[:-1]}[{path[-1]}]", schemas.BY_NAME[name], bytes_per_batch=BYTES_PER_BATCH)


def _kept(spark: SparkSession, folder: str, name: str) -> tuple[TableStore, str]:
    """The store and the checkpoint of the job ``name``."""
    store = TableStore(spark, f"{derived_tables(spark, folder).root}/{name}")
    return store, f"{store.root}/checkpoint"


def stream_flow_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """The current fund-flow table kept up to date from the streamed flow records."""
    store, checkpoint = _kept(spark, folder, "flow_upserts")
    ST.flow_upserts(_stream(spark, folder, "fund_flows"), store, checkpoint)
    return store.read("flows").select(*ST.FLOW_COLUMNS)


def stream_weekly_tick_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly cut-off bars kept current from the streamed print feed."""
    store, checkpoint = _kept(spark, folder, "weekly_tick_bars_by_day")
    ST.weekly_tick_bars(_stream(spark, folder, "ticks"), store, checkpoint)
    return store.read("bars").select(*ST.BAR_COLUMNS)


def stream_forecast_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Leak-free positions and equity kept current from the streamed forecasts."""
    store, checkpoint = _kept(spark, folder, "forecast_positions")
    returns = period_returns(load(spark, folder, "index_prices", schemas.INDEX_PRICES)).select("series", "date", "r_1w")
    ST.forecast_positions(_stream(spark, folder, "forecasts"), returns, store, checkpoint)
    return store.read("positions").select(*ST.POSITION_COLUMNS)
