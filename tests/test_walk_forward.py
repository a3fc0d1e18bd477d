"""Walk-forward backtest: later dates change nothing, and forecasts stay close to the best constant one."""

import math
import os

import pytest
from pyspark.sql import functions as F

from panelkit.operators import models as M
from panelkit.plans.panel import published_features
from panelkit.plans.walk_forward import walk_forward_backtest
from panelkit.sources import schemas
from panelkit.sources.tables import load


def test_forecasts_do_not_depend_on_later_dates(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    prices = load(spark, folder, "index_prices", schemas.INDEX_PRICES)
    flows = load(spark, folder, "fund_flows", schemas.FUND_FLOWS)

    def until(day: str) -> dict:
        rows = walk_forward_backtest(prices.where(F.col("price_date") < day), flows, f"{scratch}/{day}").collect()
        return {(r.series, r.date): r for r in rows}

    short, long = until("2017-07-01"), until("2018-01-01")
    assert short and set(short) < set(long)
    for key, row in short.items():
        other = long[key]
        assert row.train_rows == other.train_rows and row.position == other.position
        assert math.isclose(row.predicted_return, other.predicted_return, abs_tol=1e-12)
        assert math.isclose(row.equity, other.equity, abs_tol=1e-12)

    model = M.load_boosted(f"{scratch}/2018-01-01/models/2017")
    features = published_features(prices.where(F.col("price_date") < "2018-01-01"), flows)
    scored = M.score_features_with(features.where(F.year("date") == 2017), model).collect()
    assert {(r.series, r.date): r.predicted_return for r in scored} == {k: r.predicted_return for k, r in long.items()}

    mean = features.where(F.col("date") < "2017-01-01").dropna(subset=[*M.FEATURES, "target"]).agg(F.avg("target")).first()[0]
    errors = [(r.predicted_return - r.target, mean - r.target) for r in scored if r.target is not None]
    ours, constant = (math.sqrt(sum(e[i] ** 2 for e in errors) / len(errors)) for i in (0, 1))
    assert ours <= 1.1 * constant


def test_no_forecasts_without_enough_history(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    prices = load(spark, folder, "index_prices", schemas.INDEX_PRICES).where(F.col("price_date") < "2015-06-01")
    assert walk_forward_backtest(prices, load(spark, folder, "fund_flows", schemas.FUND_FLOWS), f"{scratch}/none").count() == 0


def test_each_fit_reads_the_stored_features_once(spark, sf001, scratch, monkeypatch):
    """Every year trains on most of the table, so a join of the table with itself would be paid once a year."""
    splits = []

    def stop(split, **_):
        splits.append(split)
        raise InterruptedError

    monkeypatch.setattr(M, "fit_boosted_trees", stop)
    prices = load(spark, sf001, "index_prices", schemas.INDEX_PRICES).where(F.col("price_date") < "2018-01-01")
    with pytest.raises(InterruptedError):
        walk_forward_backtest(prices, load(spark, sf001, "fund_flows", schemas.FUND_FLOWS), scratch, parallelism=1)
    assert splits
    for split in splits:
        assert split._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
