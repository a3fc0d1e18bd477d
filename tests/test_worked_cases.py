"""Hand-worked cases for the panel, feature, strategy and portfolio operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelkit.functions.calendar import daily_bar_date, weekly_bar_date
from panelkit.operators import reports as R
from panelkit.operators import signal as S
from panelkit.operators.windows import add_feature_columns, fill_across_series, fill_within_series, period_return
from panelkit.plans.panel import FILLED_COLUMNS
from panelkit.sources.landed import coerce_prices, split_bad_prices
from panelkit.sources.quotes import pick_price_source

D0 = dt.date(2024, 1, 5)


def day(t):
    return D0 + dt.timedelta(days=7 * t)


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


def test_dirty_prices_and_returns(spark):
    raw = [("A", t, p) for t, p in enumerate(["100", "110", "junk", "99", "0", "0", "50"])]
    df = spark.createDataFrame([(s, day(t).isoformat(), p) for s, t, p in raw], "series string, price_date string, price string")
    typed = coerce_prices(df).select("series", F.col("price_date").alias("date"), "price")
    out = period_return(typed).orderBy("date").collect()
    assert [r.price for r in out] == [100, 110, None, 99, 0, 0, 50]
    expected = [0, 0.1, 0, -0.1, -1, 0, None]
    assert all(close(r.r_1w, e) for r, e in zip(out, expected))


def test_coerce_rejects_words_separators_and_non_finite(spark):
    # Made-up landed cells covering each kind of unreadable text.
    cells = [" 12.5 ", "1,204.50", "NaN", "inf", "n/a", "", None, "#VALUE!", "—", "0", "-3e2", "1e999", "7."]
    df = spark.createDataFrame([("S", "2024-01-05", c) for c in cells], "series string, price_date string, price string")
    got = [r.price for r in coerce_prices(df).collect()]
    assert got == [12.5, None, None, None, None, None, None, None, None, 0.0, -300.0, None, None]
    dates = ["2024-02-30", " 2024-02-29 ", "not-a-date", "", None, "2024-1-5", "2024-01-05T00:00"]
    df = spark.createDataFrame([("S", d, "1") for d in dates], "series string, price_date string, price string")
    got = [r.price_date for r in coerce_prices(df).collect()]
    assert got == [None, dt.date(2024, 2, 29), None, None, None, None, None]


def test_quarantine_partitions_the_input(spark):
    rows = [("A", "2024-01-05", "1"), ("A", "bad", "1"), ("A", "2024-01-12", "x"), ("A", "bad", "x")]
    df = spark.createDataFrame(rows, "series string, price_date string, price string")
    clean, bad = split_bad_prices(df)
    assert clean.count() == 1
    assert sorted((r.price_date, r.reason) for r in bad.collect()) == [
        ("2024-01-12", "bad_price"), ("bad", "bad_date"), ("bad", "bad_date")]


FEATURE_INPUT = [
    ("A", 0, 100.0, 1.0), ("A", 1, 110.0, 3.0), ("A", 2, 99.0, 2.0), ("A", 3, 99.0, 6.0), ("A", 4, 118.8, 8.0),
    ("B", 0, 50.0, 2.0), ("B", 1, 40.0, 2.0), ("B", 2, 50.0, 2.0),
]


@pytest.fixture()
def raw_features(spark):
    df = spark.createDataFrame([(s, day(t), p, f) for s, t, p, f in FEATURE_INPUT],
                               "series string, date date, price double, flow double")
    return add_feature_columns(period_return(df))


def test_features_before_filling(raw_features):
    rows = {(r.series, r.date): r for r in raw_features.collect()}
    a1, a4, b2 = rows[("A", day(1))], rows[("A", day(4))], rows[("B", day(2))]
    assert close(a1.vol_4w, 0.070711) and close(a1.flow_z, 0.707106) and close(a1.target, -0.1)
    assert close(a4.r_12w, 0.04) and close(a4.flow_z, 1.371988) and a4.target is None
    assert close(b2.r_4w, 0.016667) and close(b2.vol_4w, 0.225462) and b2.flow_z == 0
    assert rows[("A", day(0))].vol_4w is None and rows[("A", day(0))].flow_z is None
    assert {k for k, r in rows.items() if r.is_future_prediction} == {("A", day(4)), ("B", day(2))}
    assert rows[("A", day(0))].prediction_date == day(1)


def test_fill_scopes(raw_features):
    glob = {(r.series, r.date): r for r in fill_across_series(raw_features, FILLED_COLUMNS).collect()}
    local = {(r.series, r.date): r for r in fill_within_series(raw_features, FILLED_COLUMNS).collect()}
    assert close(glob[("A", day(0))].vol_4w, 0.070711) and close(local[("A", day(0))].vol_4w, 0.070711)
    assert close(glob[("B", day(0))].vol_4w, 0.129099) and close(local[("B", day(0))].vol_4w, 0.141421)
    assert close(glob[("B", day(0))].flow_z, 1.371988) and close(local[("B", day(0))].flow_z, 0.0)
    assert close(glob[("A", day(4))].target, 0.2) and close(glob[("B", day(2))].target, 0.25)
    assert glob[("B", day(2))].is_future_prediction


STRATEGY_INPUT = [
    ("A", 0, 0.09, 0.0), ("A", 1, 0.09, 0.1), ("A", 2, -0.72, -0.1), ("A", 3, -0.09, 0.05),
    ("A", 4, -0.09, -0.2), ("A", 5, 0.72, 0.1), ("B", 0, 0.0, 0.0), ("B", 1, 0.0, -0.2), ("B", 2, 0.0, 0.25),
]
STRATEGY_EXPECTED = {
    ("A", 0): (0.09, 1, 0, 0, 0, 1, 1, 1), ("A", 1): (0.09, 1, 1, 1, 0.099, 1.099, 1.099, 1.1),
    ("A", 2): (-0.09, 0, 1, 0, -0.1, 0.9891, 1.099, 0.99), ("A", 3): (-0.09, -1, 0, 1, -0.001, 0.988111, 1.099, 1.0395),
    ("A", 4): (-0.09, -1, -1, 1, 0.199, 1.184745, 1.184745, 0.8316),
    ("A", 5): (0.09, 0, -1, 0, -0.1, 1.066270, 1.184745, 0.91476),
    ("B", 0): (0, 0, 0, 0, 0, 1, 1, 1), ("B", 1): (0, 0, 0, 0, 0, 1, 1, 0.8), ("B", 2): (0, 0, 0, 0, 0, 1, 1, 1),
}


@pytest.fixture()
def strategy(spark):
    df = spark.createDataFrame([(s, day(t), p, r) for s, t, p, r in STRATEGY_INPUT],
                               "series string, date date, predicted_return double, r_1w double")
    return S.backtest(df)


def test_signal_to_equity(strategy):
    for r in strategy.collect():
        t = (r.date - D0).days // 7
        exp = STRATEGY_EXPECTED[(r.series, t)]
        got = (r.signal_smooth, r.state, r.position, r.turnover, r.strategy_return, r.equity, r.high_watermark, r.buy_hold)
        assert all(close(g, e) for g, e in zip(got, exp)), (r.series, t, got, exp)
    bands = {r.series: r.upper for r in strategy.select("series", "upper").distinct().collect()}
    assert close(bands["A"], 0.045) and close(bands["B"], 5e-7, 1e-12)


def test_portfolio_with_uneven_calendars(strategy):
    curve = {r.date: r for r in R.equal_weight_portfolio(strategy).collect()}
    expected = [(1, 1), (1.0495, 1.0495), (0.99455, 1.0495), (0.988111, 1.0495), (1.184745, 1.184745),
                (1.066270, 1.184745)]
    for t, (avg, hw) in enumerate(expected):
        assert close(curve[day(t)].equity_avg, avg) and close(curve[day(t)].high_watermark, hw)
    final = R.final_portfolio_value(R.equal_weight_portfolio(strategy)).collect()
    assert len(final) == 1 and final[0].last_date == day(5)


def test_hysteresis_edge_case(spark):
    signals = [1, 2, 0, None, -1, -2, -2, 2]
    df = spark.createDataFrame([("Z", day(i), None if x is None else float(x), 1.0, -1.0) for i, x in enumerate(signals)],
                               "series string, date date, signal_smooth double, upper double, lower double")
    assert [r.state for r in S.hysteresis_state(df).orderBy("date").collect()] == [0, 1, 1, 1, 1, 0, -1, 0]


def test_compound_skips_missing_returns(spark):
    df = spark.createDataFrame([("Z", day(i), r) for i, r in enumerate([0.1, None, -1.5])],
                               "series string, date date, strategy_return double")
    got = [r.equity for r in S.compound(df, "strategy_return", "equity").orderBy("date").collect()]
    assert all(close(g, e) for g, e in zip(got, [1.1, 1.0, -0.55]))


def test_source_choice_takes_whole_history(spark):
    # Made-up symbols and bars for the test.
    quotes = [("S1", day(0), 1.0, dt.datetime(2024, 1, 6))] + [
        ("S2", day(i), float(i), dt.datetime(2024, 1, 6)) for i in range(100)]
    q = spark.createDataFrame(quotes, "symbol string, bar_date date, close double, as_of timestamp_ntz")
    prefs = spark.createDataFrame([("X", "S1", 1), ("X", "S2", 2), ("Y", "S3", 1), ("Y", "S2", 2), ("Z", "S4", 1)],
                                  "series string, symbol string, priority int")
    chosen = {r.series: (r.symbol, r.bars) for r in pick_price_source(q, prefs, start="2018-01-01").collect()}
    assert chosen == {"X": ("S1", 1), "Y": ("S2", 100)}


def test_cutoff_bars(spark):
    ts = [dt.datetime(2024, 1, 5, 15, 30, 0), dt.datetime(2024, 1, 5, 15, 30, 0, 1), dt.datetime(2024, 1, 6, 10, 0),
          dt.datetime(2024, 1, 8, 9, 15)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp_ntz")
    out = df.select(weekly_bar_date(F.col("ts")).alias("w"), daily_bar_date(F.col("ts")).alias("d")).collect()
    assert [r.w for r in out] == [dt.date(2024, 1, 5), dt.date(2024, 1, 12), dt.date(2024, 1, 12), dt.date(2024, 1, 12)]
    assert [r.d for r in out] == [dt.date(2024, 1, 5), dt.date(2024, 1, 8), dt.date(2024, 1, 8), dt.date(2024, 1, 8)]


def test_correlation_of_constant_prediction_is_null(spark):
    df = spark.createDataFrame([(0.1 * i, 0.5) for i in range(10)], "target double, predicted_return double")
    row = R.prediction_correlation(df).collect()[0]
    assert row.rows == 10 and row.correlation is None
