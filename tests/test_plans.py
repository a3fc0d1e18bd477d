"""Plan checks: no Python evaluation, and no unpartitioned window over table data."""

import re

import pytest

from panelkit.plans import jobs as J
from panelkit.streaming import jobs as SJ

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

# Jobs whose result is computed in the returned plan (not read back from a stored table).
JOBS = [
    J.feature_rows, J.fill_features_by_series, J.compound_equity, J.leak_free_backtest, J.final_portfolio_value,
    J.attach_flows_asof_job, J.attach_flows_as_published_job, J.attach_vol_index, J.resample_ticks_weekly_job,
    J.realized_volatility_daily, J.top_k_per_date, J.resample_quotes_weekly_job, J.portfolio_drawdown,
    J.validation_split_by_time, J.cost_sensitivity, J.momentum_backtest, J.weekly_symbol_returns,
]


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window specs without a partition key: their first element is an ordering or the frame."""
    found = []
    for spec in re.findall(r"windowspecdefinition\(([^,]*)", plan):
        head = spec.strip()
        if head.startswith("specifiedwindowframe") or " ASC" in head or " DESC" in head:
            found.append(head)
    return found


def _executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_in_the_jvm_and_partitioned(spark, sf001, job):
    plan = _executed_plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "windowspecdefinition" in plan or "HashAggregate" in plan or "SortAggregate" in plan
    # Only the ordered scan's carry over its per-range totals is unpartitioned.
    for head in _unpartitioned_windows(plan):
        assert head.startswith("_scan_block"), head


def test_the_check_sees_unpartitioned_windows():
    plan = ("Window [max(x#1) windowspecdefinition(d#2 ASC NULLS FIRST, specifiedwindowframe(RowFrame, "
            "unboundedpreceding$(), currentrow$())) AS m#3], [d#2 ASC NULLS FIRST]")
    assert _unpartitioned_windows(plan) == ["d#2 ASC NULLS FIRST"]


def test_streaming_output_plans_are_plain_scans(spark, sf001):
    plan = _executed_plan(SJ.stream_flow_upserts(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
