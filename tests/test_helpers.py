"""Small helpers: date parsing modes, numeric coercion, renames, projections."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelkit.functions.parse import parse_dates
from panelkit.operators.reshape import rename_metrics
from panelkit.operators.select import drop_incomplete, result_columns, select_features, sort_panel
from panelkit.sources.landed import coerce_numeric


def test_parse_dates_modes(spark):
    df = spark.createDataFrame([("2024-01-05",), ("not-a-date",)], "d string")
    lenient = [r.x for r in df.select(parse_dates(F.col("d"), strict=False).alias("x")).collect()]
    assert lenient == [dt.date(2024, 1, 5), None]
    with pytest.raises(Exception):
        df.select(parse_dates(F.col("d"), strict=True).alias("x")).collect()


def test_coerce_numeric_and_renames(spark):
    df = spark.createDataFrame([("1.5", 1.0, 2.0, 3.0), ("junk", None, None, None)],
                               "price string, return_1w_Value double, flow_pressure_Value double, volume_Value double")
    out = rename_metrics(coerce_numeric(df, "price"))
    assert out.columns == ["price", "r_1w_Value", "flow_Value", "volume_Value"]
    assert [r.price for r in out.collect()] == [1.5, None]
    assert drop_incomplete(out, ["r_1w_Value"]).count() == 1


def test_feature_selection_and_projection(spark):
    df = spark.createDataFrame([("B", dt.date(2024, 1, 5), 0.1), ("A", dt.date(2024, 1, 12), 0.2)],
                               "series string, date date, r_4w double")
    assert select_features(df) == ["r_4w"]
    with pytest.raises(ValueError):
        select_features(df.drop("r_4w"))
    assert [r.series for r in sort_panel(df).collect()] == ["A", "B"]
    with pytest.raises(ValueError):
        result_columns(df, ["predicted_return"])
