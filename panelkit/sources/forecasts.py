"""Stored model forecasts: the kept version of each forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.parse import nan_to_null


def kept_forecasts(forecasts: DataFrame, model: str | None = "boosted_trees") -> DataFrame:
    """Per ``(series, forecast_date, model)`` the latest issue.

    Latest ``made_at`` wins, equal times keep the larger ``forecast_id``;
    NaN predictions become NULL.  The winner is chosen before NULLs are
    dropped, so a reissue that withdrew a value hides the older one.
    Returns ``(series, date, model, predicted_return)``.
    """
    if model is not None:
        forecasts = forecasts.where(F.col("model") == F.lit(model))
    best = F.max(F.struct("made_at", "forecast_id", nan_to_null(F.col("predicted_return")).alias("p"))).alias("w")
    return forecasts.groupBy("series", "forecast_date", "model").agg(best).select(
        "series",
        F.col("forecast_date").alias("date"),
        "model",
        F.col("w.p").alias("predicted_return"),
    )
