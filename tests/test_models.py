"""Forecasters: optimality of the elastic net, boosting against the mean, splits, persistence."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.operators import models as M
from panelkit.plans import jobs as J


def _planted(spark, n=600, seed=7, nonlinear=False):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        x = [rng.gauss(0, 1) for _ in range(5)]
        if nonlinear:
            y = math.sin(2.0 * x[0]) + (0.5 if x[1] > 0 else -0.5) + rng.gauss(0, 0.3)
        else:
            y = 0.02 + 0.5 * x[0] - 0.3 * x[3] + rng.gauss(0, 0.1)
        rows.append((dt.date(2020, 1, 3) + dt.timedelta(days=7 * (i // 6)), f"S{i % 6}", x, y))
    return spark.createDataFrame(rows, "date date, series string, features array<double>, label double")


def _kkt_residual(x, y, b, w, alpha, l1_ratio):
    n = len(y)
    resid = y - b - x @ w
    grad = -(x.T @ resid) / n + alpha * (1 - l1_ratio) * w
    lam = alpha * l1_ratio
    worst = abs(resid.mean())
    for j in range(len(w)):
        if abs(w[j]) > 1e-10:
            worst = max(worst, abs(grad[j] + lam * np.sign(w[j])))
        else:
            worst = max(worst, max(0.0, abs(grad[j]) - lam))
    return worst


@pytest.mark.parametrize("alpha", [0.1, 0.01])
def test_elastic_net_meets_optimality_conditions(spark, alpha):
    train = _planted(spark)
    _, model = M.fit_elastic_net(train, alpha=alpha, l1_ratio=0.5)
    rows = train.collect()
    x = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows])
    w = np.array([model.weights[c] for c in M.FEATURES])
    assert _kkt_residual(x, y, model.intercept, w, alpha, 0.5) < 1e-6
    assert abs(model.weights["r_1w"]) > 0.1


def test_elastic_net_on_features_zeroes_small_weights(spark, sf001):
    train = J.assemble_training_set(spark, sf001)
    _, model = M.fit_elastic_net(train)
    rows = train.collect()
    x = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows])
    w = np.array([model.weights[c] for c in M.FEATURES])
    assert _kkt_residual(x, y, model.intercept, w, 0.1, 0.5) < 1e-6


def test_stopping_rule():
    curve = [5, 4, 3, 3.5] + [3.2] * 25
    assert M.stopping_round(curve, 20) == (3, True)
    assert M.stopping_round([3, 2, 1], 20) == (3, False)


def test_boosting_beats_the_mean_and_reloads(spark, scratch):
    split = M.validation_split(_planted(spark, n=900, nonlinear=True)).persist()
    fit = M.fit_boosted_trees(split)
    assert 1 <= fit.rounds_used <= 200
    scored = M.score_model(split, fit.model)
    valid = scored.where(F.col("is_validation"))
    rmse = valid.agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))).first()[0]
    mean_label = split.where(~F.col("is_validation")).agg(F.avg("label")).first()[0]
    base = valid.agg(F.sqrt(F.avg((F.lit(mean_label) - F.col("label")) ** 2))).first()[0]
    assert rmse <= 0.8 * base
    M.save_model(fit.model, f"{scratch}/gbt")
    again = M.score_model(split, M.load_boosted(f"{scratch}/gbt"))
    a = {(r.series, r.date): r.prediction for r in scored.collect()}
    b = {(r.series, r.date): r.prediction for r in again.collect()}
    assert a == b


def test_validation_split_is_a_function_of_the_key(spark):
    df = _planted(spark, n=2000)
    one = {(r.series, r.date): r.is_validation for r in M.validation_split(df).collect()}
    two = {(r.series, r.date): r.is_validation for r in M.validation_split(df.repartition(7).orderBy(F.rand(3))).collect()}
    assert one == two
    share = sum(one.values()) / len(one)
    assert abs(share - 0.2) <= max(0.02, 3 / math.sqrt(len(one)))


def test_split_by_time_holds_out_latest_dates(spark):
    df = _planted(spark, n=600)
    marks = M.validation_split_by_time(df).collect()
    dates = sorted({r.date for r in marks})
    held = {r.date for r in marks if r.is_validation}
    assert held == set(dates[len(dates) - math.ceil(0.2 * len(dates)):])
