"""Rank correlation of features with the next return, on small built tables."""

import datetime as dt
import math
import statistics

from panelkit.operators.predictive import predictive_power
from test_plans import _executed_plan

D0, D1, D2 = dt.date(2024, 1, 5), dt.date(2024, 1, 12), dt.date(2024, 1, 19)
SCHEMA = "series string, date date, a double, b double, target double"
ROWS = [
    ("s", D0, 0.1, None, 0.3), ("t", D0, 0.1, 2.0, 0.1), ("u", D0, 0.100001, 1.0, 0.2), ("v", D0, -0.0, 1.0, 0.2),
    ("w", D0, 0.0, math.nan, 0.4), ("w", D0, 0.0, math.nan, 0.4), ("x", D0, 5.0, 5.0, None),
    ("s", D1, 1.0, 1.0, 3.0), ("t", D1, 2.0, 1.0, math.nan), (None, D1, 3.0, 1.0, 1.0), ("v", D1, None, None, 9.0),
    ("s", D2, 1.0, 1.0, 1.0), ("t", D2, 2.0, None, 2.0),
    ("s", None, 1.0, 3.0, 1.0), ("t", None, 2.0, 2.0, 2.0), ("u", None, 3.0, 1.0, 3.0),
]


def brute_ic(pairs):
    """Correlation of average ranks, NaN as the largest value."""
    ranks = []
    for values in zip(*[[math.inf if math.isnan(v) else round(v, 5) for v in pair] for pair in pairs]):
        ranks.append([sum(o < v for o in values) + (sum(o == v for o in values) + 1) / 2 for v in values])
    return statistics.correlation(*ranks)


def test_ties_repeats_and_missing_values(spark):
    got = {r.feature: r for r in predictive_power(spark.createDataFrame(ROWS, SCHEMA), ["a", "b"]).collect()}
    pairs = {(c, d): [(r[i], r[4]) for r in ROWS if r[1] == d and r[i] is not None and r[4] is not None]
             for i, c in ((2, "a"), (3, "b")) for d in (D0, D1, D2)}
    # The last date has too few series, and b is the same for all on the second.
    ics = [brute_ic(pairs["a", D0]), brute_ic(pairs["a", D1])]
    assert (got["a"].dates, got["b"].dates) == (2, 1)
    assert math.isclose(got["a"].mean_ic, statistics.mean(ics)) and math.isclose(got["a"].std_ic, statistics.stdev(ics))
    assert math.isclose(got["b"].mean_ic, brute_ic(pairs["b", D0])) and got["b"].std_ic is None and got["b"].t_stat is None


def test_every_feature_has_a_row_without_rows(spark):
    got = predictive_power(spark.createDataFrame([], SCHEMA), ["a", "b"]).collect()
    assert sorted(map(tuple, got)) == [("a", 0, None, None, None), ("b", 0, None, None, None)]


def test_ranking_moves_rows_once(spark):
    plan = _executed_plan(predictive_power(spark.createDataFrame(ROWS, SCHEMA), ["a", "b"])).split("Initial Plan")[-1]
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert sum("date#" in line for line in dealt) == 1
