"""Features as known at a decision, when a bar is first delivered after its own week."""

import datetime as dt

from panelkit.plans.point_in_time import point_in_time_features


def test_a_bar_first_delivered_weeks_later_is_unknown_until_then(spark):
    # Made-up bars for the test: the second week's only bar arrives after the third decision.
    fridays = [dt.date(2024, 1, 5) + dt.timedelta(days=7 * i) for i in range(4)]
    arrivals = [dt.datetime(2024, 1, 5, 12), dt.datetime(2024, 1, 22, 12), dt.datetime(2024, 1, 19, 12), dt.datetime(2024, 1, 26, 12)]
    quotes = spark.createDataFrame([("S1", day, close, at) for day, close, at in zip(fridays, (100.0, 200.0, 110.0, 121.0), arrivals)],
                                   "symbol string, bar_date date, close double, as_of timestamp_ntz")
    preferences = spark.createDataFrame([("A", "S1", 1)], "series string, symbol string, priority int")
    flows = spark.createDataFrame([], "flow_id long, flow_date date, category string, flow double, published_at timestamp_ntz")
    rows = point_in_time_features(quotes, preferences, flows).orderBy("decision_date").collect()
    assert [(r.decision_date, r.close, round(r.r_1w, 6), round(r.r_4w, 6)) for r in rows] == [
        (fridays[0], 100.0, 0.0, 0.0),
        (fridays[2], 110.0, 0.1, 0.05),
        (fridays[3], 121.0, 0.1, round((0 + 1 - 0.45 + 0.1) / 4, 6)),
    ]
