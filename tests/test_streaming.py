"""Streaming jobs: split feeds, stop and restart, then compare with the batch result."""

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import normalize, spark_rows
from panelkit.plans import jobs as J
from panelkit.plans.panel import period_returns
from panelkit.sources import schemas
from panelkit.sources.store import TableStore, derived_tables
from panelkit.sources.tables import load
from panelkit.streaming import tables as ST
from panelkit.streaming.jobs import stream_flow_upserts, stream_forecast_positions, stream_weekly_tick_bars


def _split(source: str, folder: str, prefix: str, parts: int, reverse: bool = False) -> list[str]:
    """Write the table as ``parts`` consecutive files (in file order, or reversed)."""
    table = pq.read_table(source)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    os.makedirs(folder, exist_ok=True)
    names = []
    for i, chunk in enumerate(chunks):
        name = os.path.join(folder, f"{prefix}-{i:05d}.parquet")
        pq.write_table(chunk, name)
        names.append(name)
    return names


def _stage(files, folder, upto):
    """Expose the first ``upto`` parts to the stream by linking them into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for f in files[:upto]:
        target = os.path.join(folder, os.path.basename(f))
        if not os.path.exists(target):
            os.link(f, target)


def _same(a, b):
    return normalize(spark_rows(a), 9) == normalize(spark_rows(b), 9)


@pytest.mark.parametrize("reverse", [False, True])
def test_tick_bars_survive_restart(spark, sf001, scratch, reverse):
    parts = _split(f"{sf001}/ticks.parquet", f"{scratch}/parts", "ticks", 5, reverse)
    store = TableStore(spark, f"{scratch}/tables")
    for upto in (2, 5):
        _stage(parts, f"{scratch}/feed", upto)
        ST.weekly_tick_bars(ST.file_stream(spark, f"{scratch}/feed", schemas.TICKS), store, f"{scratch}/checkpoint")
    assert _same(store.read("bars").select(*ST.BAR_COLUMNS), J.resample_ticks_weekly_job(spark, sf001).select(*ST.BAR_COLUMNS))


def test_flow_upserts_in_any_arrival_order(spark, sf001, scratch):
    parts = _split(f"{sf001}/fund_flows.parquet", f"{scratch}/parts", "flows", 4, reverse=True)
    store = TableStore(spark, f"{scratch}/tables")
    for upto in (1, 3, 4):
        _stage(parts, f"{scratch}/feed", upto)
        ST.flow_upserts(ST.file_stream(spark, f"{scratch}/feed", schemas.FUND_FLOWS), store, f"{scratch}/checkpoint")
    assert _same(store.read("flows").select(*ST.FLOW_COLUMNS), J.clean_fund_flows(spark, sf001))


def test_a_replayed_batch_changes_nothing(spark, sf001, scratch):
    """The checkpoint is lost after the tables were written, so every batch comes again."""
    parts = _split(f"{sf001}/ticks.parquet", f"{scratch}/parts", "ticks", 3)
    _stage(parts, f"{scratch}/feed", 3)
    store = TableStore(spark, f"{scratch}/tables")
    for attempt in (1, 2):
        ST.weekly_tick_bars(ST.file_stream(spark, f"{scratch}/feed", schemas.TICKS), store, f"{scratch}/checkpoint-{attempt}")
    assert _same(store.read("bars").select(*ST.BAR_COLUMNS), J.resample_ticks_weekly_job(spark, sf001).select(*ST.BAR_COLUMNS))


def test_forecast_positions_follow_reissues(spark, sf001, scratch):
    parts = _split(f"{sf001}/forecasts.parquet", f"{scratch}/parts", "forecasts", 4)
    store = TableStore(spark, f"{scratch}/tables")
    returns = period_returns(load(spark, sf001, "index_prices", schemas.INDEX_PRICES)).select("series", "date", "r_1w")
    for upto in (2, 4):
        _stage(parts, f"{scratch}/feed", upto)
        ST.forecast_positions(ST.file_stream(spark, f"{scratch}/feed", schemas.FORECASTS), returns, store, f"{scratch}/checkpoint")
    assert _same(store.read("positions").select(*ST.POSITION_COLUMNS), J.leak_free_backtest(spark, sf001).select(*ST.POSITION_COLUMNS))


def test_jobs_stream_tables_of_several_parts_and_go_on_later(spark, sf001, scratch):
    """The landed table is a folder of parts, and more of them arrive between two calls."""
    parts = _split(f"{sf001}/fund_flows.parquet", f"{scratch}/parts", "part", 3)
    for upto in (2, 3):
        _stage(parts, f"{scratch}/landed/fund_flows.parquet", upto)
        assert _same(stream_flow_upserts(spark, f"{scratch}/landed"), J.clean_fund_flows(spark, f"{scratch}/landed"))


@pytest.mark.parametrize(("job", "table", "store", "batch_job"), [
    (stream_flow_upserts, "fund_flows", "flow_upserts", J.clean_fund_flows),
    (stream_weekly_tick_bars, "ticks", "weekly_tick_bars_by_day", J.resample_ticks_weekly_job),
    (stream_forecast_positions, "forecasts", "forecast_positions", J.leak_free_backtest),
], ids=["flows", "ticks", "forecasts"])
def test_a_backlog_of_small_parts_is_one_batch(spark, sf001, scratch, job, table, store, batch_job):
    """Each batch rewrites what it touches, so a batch per part would cost the square of a backlog."""
    _stage(_split(f"{sf001}/{table}.parquet", f"{scratch}/parts", "part", 4), f"{scratch}/landed/{table}.parquet", 4)
    if table == "forecasts":
        shutil.copy(f"{sf001}/index_prices.parquet", f"{scratch}/landed")
    kept = job(spark, f"{scratch}/landed")
    assert _same(kept, batch_job(spark, sf001).select(*kept.columns))
    assert TableStore(spark, f"{derived_tables(spark, f'{scratch}/landed').root}/{store}").last_batch() == 0


def test_only_the_days_of_a_batch_are_looked_up(spark, scratch, monkeypatch):
    """Made-up prints of 40 days, whose ids come in no order: a batch of one day rewrites that day's ids, not all."""
    monkeypatch.setattr("panelkit.sources.store.BUCKET_ROWS", 20)
    first = dt.datetime(2024, 1, 1, 10)
    rows = [((i * 37) % 400, "S", first + dt.timedelta(days=i // 10), 1.0, 1, first) for i in range(400)]
    names = ["tick_id", "symbol", "ts", "price", "size", "received_at"]
    store, files = TableStore(spark, f"{scratch}/tables"), []
    for k, part in enumerate((rows, [*rows[:10], (400, "S", first, 2.0, 1, first)])):
        spark.createDataFrame(part, schemas.TICKS).select(*names).coalesce(1).write.parquet(f"{scratch}/feed/part-{k}")
        ST.weekly_tick_bars(ST.file_stream(spark, f"{scratch}/feed/*", schemas.TICKS), store, f"{scratch}/checkpoint")
        files.append(set(store.read("seen").inputFiles()))
    assert store.read("bars").agg(F.sum("prints")).first()[0] == 401
    assert 0 < spark.read.parquet(*(files[1] - files[0])).count() < 100
