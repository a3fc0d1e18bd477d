"""Forecasters that are stored once, found by name and cut at a round."""

import pytest
from pyspark.sql import functions as F

from panelkit.operators import models as M
from panelkit.plans import jobs as J
from panelkit.plans import stored_models as SM
from panelkit.sources.store import TableStore


@pytest.fixture(scope="module")
def features(spark, sf001):
    return J.feature_rows(spark, sf001).persist()


def _predictions(scored, name):
    return {(r.series, r.date): r[name] for r in scored.collect()}


def test_a_cut_model_equals_one_fitted_for_fewer_rounds(features):
    rows = M.with_vector(M.assemble_training_set(features)).persist()
    long, short = (M._gbt(rounds, 0.05, 3, 20, 42).fit(rows) for rounds in (9, 4))
    cut = M.first_rounds(long, 4)
    assert cut.getNumTrees == 4
    assert _predictions(M.score_model(rows.drop("features_vec"), cut), "prediction") == _predictions(
        M.score_model(rows.drop("features_vec"), short), "prediction")


def test_models_are_trained_once_and_found_by_name(spark, scratch, features):
    store = TableStore(spark, scratch)
    with pytest.raises(ValueError, match="unknown model"):
        SM.find_model(store, "elastic_net")
    SM.ensure_models(store, features, "first", max_rounds=4)
    path = store.read("models").first().path
    SM.ensure_models(store, features, "first", max_rounds=4)
    assert store.read("models").first().path == path
    scored = SM.score_stored_models(store, features)
    assert scored.columns == ["series", "date", "target", "elastic_net", "boosted_trees"]
    complete = features.dropna(subset=M.FEATURES)
    assert scored.count() == complete.count()
    _, linear = M.fit_elastic_net(M.assemble_training_set(features))
    expected = _predictions(M.score_linear(complete, linear, "x"), "x")
    assert _predictions(scored, "elastic_net") == pytest.approx(expected, abs=1e-9)
    SM.ensure_models(store, features, "changed tables", max_rounds=4)
    assert store.read("models").first().path != path
    with pytest.raises(ValueError, match="unknown model"):
        SM.find_model(store, "other")


def test_models_use_the_features_that_exist(spark, scratch, features):
    store = TableStore(spark, scratch)
    SM.train_and_store(store, features.drop("flow_z", "r_12w"), "x", max_rounds=3)
    model = SM.find_model(store, "boosted_trees")
    assert model.features == ["r_1w", "r_4w", "vol_4w"]
    assert model.score(features.withColumn("flow_z", F.lit(None).cast("double"))).count() > 0
    with pytest.raises(ValueError, match="needs the features"):
        model.score(features.drop("vol_4w"))
    with pytest.raises(ValueError, match="none of the features"):
        SM.train_and_store(store, features.drop(*M.FEATURES), "x")
