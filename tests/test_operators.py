"""Operators checked against brute-force versions on small built inputs, including odd rows."""

import datetime as dt
import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelkit.operators import signal as S
from panelkit.operators.rank import top_k_per_group
from panelkit.operators.reports import approx_quantiles
from panelkit.operators.scan import ordered_scan
from panelkit.plans import jobs as J
from panelkit.sources.tables import read_table, write_table

D0 = dt.date(2024, 1, 5)


def brute_hysteresis(signals, upper, lower):
    state, out = 0, []
    for s in signals:
        if s is not None:
            if state == 0 and s > upper:
                state = 1
            elif state == 0 and s < lower:
                state = -1
            elif state == 1 and s < lower:
                state = 0
            elif state == -1 and s > upper:
                state = 0
        out.append(state)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from([-2.0, -1.0, 0.0, 1.0, 2.0, None]), min_size=1, max_size=12),
                min_size=1, max_size=4))
def test_hysteresis_matches_the_state_machine(spark, groups):
    rows = [(f"S{g}", D0 + dt.timedelta(days=i), s, 1.0, -1.0) for g, sig in enumerate(groups) for i, s in enumerate(sig)]
    df = spark.createDataFrame(rows, "series string, date date, signal_smooth double, upper double, lower double")
    got = {}
    for r in S.hysteresis_state(df).collect():
        got[(r.series, r.date)] = r.state
    for g, sig in enumerate(groups):
        expected = brute_hysteresis(sig, 1.0, -1.0)
        assert [got[(f"S{g}", D0 + dt.timedelta(days=i))] for i in range(len(sig))] == expected


@pytest.mark.parametrize("span", [1, 2, 8, 30])
def test_ema_matches_the_recursion_on_long_series(spark, span):
    rng = random.Random(span)
    xs = [rng.gauss(0, 0.02) for _ in range(700)]
    df = spark.createDataFrame([("Z", D0 + dt.timedelta(days=i), x) for i, x in enumerate(xs)],
                               "series string, date date, predicted_return double")
    got = [r.signal_smooth for r in S.ema(df, span=span).orderBy("date").collect()]
    a, y = 2.0 / (span + 1), xs[0]
    for i, x in enumerate(xs):
        if i:
            y = (1 - a) * y + a * x
        assert abs(y - got[i]) < 1e-12


@pytest.mark.parametrize("partitions,stable", [(1, False), (3, False), (8, False), (8, True)])
def test_ordered_scan_matches_a_sequential_pass(spark, partitions, stable):
    rng = random.Random(partitions)
    vals = [None if rng.random() < 0.3 else rng.uniform(-5, 5) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "k long, v double").repartition(5)
    if stable:
        df = df.checkpoint(eager=True)
    out = ordered_scan(df, ["k"], {"last": ("last", "v"), "mx": ("max", "v"), "n": ("count", "v")},
                       partitions=partitions, input_is_stable=stable).orderBy("k").collect()
    excl = ordered_scan(df, ["k"], {"prev": ("last", "v")}, partitions=partitions, inclusive=False,
                        input_is_stable=stable).orderBy("k").collect()
    last, mx, n, prev = None, None, 0, None
    for i, v in enumerate(vals):
        prev = last
        if v is not None:
            last, n = v, n + 1
            mx = v if mx is None else max(mx, v)
        assert (out[i]["last"], out[i]["mx"], out[i]["n"], excl[i]["prev"]) == (last, mx, n, prev)


def test_salted_top_k_matches_a_full_sort(spark):
    rng = random.Random(5)
    # Made-up scores with one hot date holding most rows, ties and NULL-free values.
    rows = [(D0 if rng.random() < 0.7 else D0 + dt.timedelta(days=rng.randint(1, 5)), f"S{i:04d}",
             round(rng.uniform(-1, 1), 2)) for i in range(3000)]
    df = spark.createDataFrame(rows, "date date, series string, score double")
    got = {(r.date, r.rank): (r.series, r.score) for r in top_k_per_group(df, "date", "score", "series", k=3).collect()}
    by_date = {}
    for d, s, v in rows:
        by_date.setdefault(d, []).append((-v, s))
    for d, items in by_date.items():
        for rank, (neg, s) in enumerate(sorted(items)[:3], start=1):
            assert got[(d, rank)] == (s, -neg)


def test_approx_quantiles_bracket_the_ranks(spark, sf001):
    returns = J.period_returns(spark, sf001).where(F.col("r_1w").isNotNull())
    quantiles = {r.series: r for r in approx_quantiles(returns, "series", "r_1w").collect()}
    values = {}
    for r in returns.collect():
        values.setdefault(r.series, []).append(r.r_1w)
    for series, xs in values.items():
        q = quantiles[series]
        assert q.n == len(xs)
        for p, v in ((0.05, q.p05), (0.5, q.p50), (0.95, q.p95)):
            below = sum(x < v for x in xs)
            at_or_below = sum(x <= v for x in xs)
            slack = 0.01 * len(xs) + 1
            assert min(xs) <= v <= max(xs)
            assert below - slack <= p * len(xs) <= at_or_below + slack


def test_approx_active_symbols_within_tolerance(spark, sf001):
    ticks = spark.read.parquet(f"{sf001}/ticks.parquet")
    exact = {r.d: r.n for r in ticks.groupBy(F.to_date("ts").alias("d")).agg(F.count_distinct("symbol").alias("n")).collect()}
    for r in J.approx_active_symbols(spark, sf001).collect():
        e = exact[r.trade_date]
        assert abs(r.active_symbols - e) <= math.ceil(0.05 * e)


def test_tables_by_suffix(spark, scratch):
    assert read_table(spark, f"{scratch}/missing.parquet", required=False) is None
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{scratch}/missing.csv")
    with pytest.raises(ValueError):
        read_table(spark, f"{scratch}/table.xlsx")
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    used = write_table(df, f"{scratch}/out")
    assert used.endswith("out.csv")
    back = read_table(spark, used, schema=df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    write_table(df, f"{scratch}/out.parquet")
    assert sorted(read_table(spark, f"{scratch}/out.parquet").collect()) == sorted(df.collect())
