"""The staged run: order, stop, resume and repeatable outputs."""

from compare import normalize, spark_rows
from panelkit.plans import jobs as J
from panelkit.plans.training import run_all_stages, stage_output


def test_stop_and_resume_give_the_uninterrupted_outputs(spark, sf001, scratch):
    prices, flows = f"{sf001}/index_prices.parquet", f"{sf001}/fund_flows.parquet"
    partial = run_all_stages(spark, prices, flows, f"{scratch}/run", stop_after="features")
    assert [r.stage for r in partial.orderBy("stage").collect()] == ["features", "panel"]
    done = {r.stage: r.rows_out for r in run_all_stages(spark, prices, flows, f"{scratch}/run").collect()}
    assert set(done) == {"panel", "features", "models", "backtest"} and done["models"] == 2
    panel = spark.read.parquet(stage_output(spark, f"{scratch}/run", "panel"))
    assert done["panel"] == panel.count() == J.build_weekly_panel(spark, sf001).count()
    features = spark.read.parquet(stage_output(spark, f"{scratch}/run", "features"))
    assert normalize(spark_rows(features), 9) == normalize(spark_rows(J.feature_rows(spark, sf001)), 9)
    assert done["backtest"] == spark.read.parquet(stage_output(spark, f"{scratch}/run", "backtest")).count()
    # A rerun finds every stage complete and changes nothing.
    again = {r.stage: r.rows_out for r in run_all_stages(spark, prices, flows, f"{scratch}/run").collect()}
    assert again == done


def test_missing_input_fails_the_first_stage(spark, scratch):
    import pytest

    with pytest.raises(FileNotFoundError):
        run_all_stages(spark, f"{scratch}/none.parquet", f"{scratch}/none2.parquet", f"{scratch}/run")
