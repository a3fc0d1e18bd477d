"""The timing test on a series of many rows."""

import datetime as dt
import math
import time

from panelkit.plans.studies import timing_skill_test


def test_a_long_daily_series_is_compared_with_all_its_shifts(spark):
    # Made-up positions and returns of some four years of days.
    n = 1500
    held = [(i // 7) % 3 - 1 for i in range(n)]
    returns = [None if i % 50 == 0 else ((i * 7919) % 101 - 50) / 1000 for i in range(n)]
    rows = [("A", dt.date(2020, 1, 1) + dt.timedelta(days=i), held[i], returns[i]) for i in range(n)]
    rows += [("B", dt.date(2020, 1, 1), 0, 0.1), ("B", dt.date(2020, 1, 2), 0, None)]
    detail = spark.createDataFrame(rows[::-1], "series string, date date, position int, r_1w double")
    start = time.monotonic()
    out = {r.series: r for r in timing_skill_test(detail).collect()}
    assert time.monotonic() - start < 60

    totals = [sum(held[i] * (returns[(i + k) % n] or 0.0) for i in range(n)) for k in range(n)]
    share = sum(t >= totals[0] - 1e-9 for t in totals) / n
    assert out["A"].rows == n and math.isclose(out["A"].timing_return, totals[0], abs_tol=1e-9)
    assert out["A"].p_value == share and out["A"].adjusted_p == min(2 * share, 1.0)
    assert (out["B"].rows, out["B"].timing_return, out["B"].p_value, out["B"].adjusted_p) == (2, 0.0, 1.0, 1.0)
