"""Backtest properties: independence from partitioning and the leak-free guarantee."""

from pyspark.sql import functions as F

from compare import normalize, spark_rows
from panelkit.operators.signal import DETAIL_COLUMNS, backtest
from panelkit.plans.strategy import forecast_signals
from panelkit.sources import schemas
from panelkit.sources.tables import load


def _signals(spark, folder):
    return forecast_signals(load(spark, folder, "index_prices", schemas.INDEX_PRICES),
                            load(spark, folder, "forecasts", schemas.FORECASTS))


def test_row_order_and_partitions_do_not_matter(spark, sf001):
    signals = _signals(spark, sf001).persist()
    base = backtest(signals).select(*DETAIL_COLUMNS)
    shuffled = backtest(signals.repartition(13).orderBy(F.rand(11))).select(*DETAIL_COLUMNS)
    assert normalize(spark_rows(base), 12) == normalize(spark_rows(shuffled), 12)


def test_appending_later_rows_leaves_earlier_rows_unchanged(spark, sf001):
    signals = _signals(spark, sf001).persist()
    cut = signals.agg(F.percentile_approx("date", 0.6)).first()[0]
    early = backtest(signals.where(F.col("date") <= cut), band_frame="expanding").select(*DETAIL_COLUMNS)
    full = backtest(signals, band_frame="expanding").select(*DETAIL_COLUMNS).where(F.col("date") <= cut)
    assert early.count() > 0
    assert normalize(spark_rows(early), 12) == normalize(spark_rows(full), 12)


def test_strategy_invariants(spark, sf001):
    from panelkit.operators.reports import equal_weight_portfolio

    detail = backtest(_signals(spark, sf001))
    assert {r.turnover for r in detail.select("turnover").distinct().collect()} <= {0.0, 1.0}
    rows = detail.select("series", "date", "high_watermark").orderBy("series", "date").collect()
    for prev, cur in zip(rows, rows[1:]):
        if prev.series == cur.series:
            assert cur.high_watermark >= prev.high_watermark
    curve = equal_weight_portfolio(detail).orderBy("date").collect()
    assert all(b.high_watermark >= a.high_watermark for a, b in zip(curve, curve[1:]))
    assert all(r.high_watermark >= r.equity_avg for r in curve)
