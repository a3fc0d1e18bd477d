"""Out-of-sample forecasts: every year is forecast by a model that saw earlier dates only."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators import models as M
from panelkit.operators.signal import backtest
from panelkit.operators.windows import series_window
from panelkit.plans.panel import published_features
from panelkit.sources.tables import write_parquet

# Training rows of one partition; boosting runs many short jobs, which small partitions would slow down.
ROWS_PER_PARTITION = 250_000

FORECAST_COLUMNS = "series string, date date, r_1w double, train_rows bigint, predicted_return double"


def walk_forward_backtest(raw_prices: DataFrame, raw_flows: DataFrame, root: str, least_dates: int = 52,
                          parallelism: int = 8) -> DataFrame:
    """Backtest yearly retrained boosted trees on the years they did not see.

    A row trains the model of year Y if it and its series' next row (which
    gives its target) lie before Y; years with fewer than ``least_dates``
    training dates are skipped.  Features and each year's model are stored
    under ``root``, and the stored models make the forecasts.  Returns
    ``(date, series, train_rows, predicted_return, signal_smooth, position,
    strategy_return, equity)`` with the leak-free expanding band.
    """
    spark = raw_prices.sparkSession
    features = published_features(raw_prices, raw_flows).withColumn("next_date", F.lead("date").over(series_window()))
    write_parquet(features.dropna(subset=M.FEATURES), f"{root}/features")
    rows = spark.read.parquet(f"{root}/features")
    training = M.assemble_training_set(rows.where(F.col("next_date").isNotNull()), keep=("next_date",))
    # The first year that each date trains, one row per date: every year's dates are read from here.
    write_parquet(training.groupBy("date").agg(F.min(F.year("next_date") + 1).alias("year")), f"{root}/training_dates")
    first_use = spark.read.parquet(f"{root}/training_dates")

    def forecast(year: int, train_rows: int) -> DataFrame:
        path = f"{root}/models/{year}"
        # A fixed layout and order of rows keeps the fit independent of later data.
        known = training.where(F.col("next_date") < F.lit(dt.date(year, 1, 1)))
        split = M.validation_split_by_time(known, dates=first_use.where(F.col("year") <= year).select("date"))
        split = split.repartition(1 + train_rows // ROWS_PER_PARTITION, "series").sortWithinPartitions("series", "date")
        M.save_model(M.fit_boosted_trees(split, first_chunk=25).model, path)
        scored = M.score_features_with(rows.where(F.year("date") == year), M.load_boosted(path))
        return scored.select("series", "date", "r_1w", F.lit(train_rows).cast("bigint").alias("train_rows"), "predicted_return")

    # The latest years have the most rows and take longest, so they start first.
    years = _trained_years(rows, training, first_use, least_dates)[::-1]
    with ThreadPool(parallelism) as pool:
        parts = pool.starmap(inheritable_thread_target(spark)(forecast), years, chunksize=1)
    forecasts = reduce(DataFrame.unionAll, parts, spark.createDataFrame([], FORECAST_COLUMNS))
    return backtest(forecasts, band_frame="expanding").select(
        "date", "series", "train_rows", "predicted_return", "signal_smooth", "position", "strategy_return", "equity")


def _trained_years(rows: DataFrame, training: DataFrame, first_use: DataFrame, least_dates: int) -> list[tuple[int, int]]:
    """``(year, training rows)`` of the years with rows to forecast and enough earlier dates; one row a year is collected."""
    usable = (F.year("next_date") + 1).alias("year")
    new_rows = {r.year: r.n for r in training.groupBy(usable).agg(F.count(F.lit(1)).alias("n")).collect()}
    new_dates = {r.year: r.n for r in first_use.groupBy("year").agg(F.count(F.lit(1)).alias("n")).collect()}
    wanted = sorted(r.year for r in rows.select(F.year("date").alias("year")).distinct().collect())

    def upto(counts: dict[int, int], year: int) -> int:
        return sum(n for y, n in counts.items() if y <= year)

    return [(year, upto(new_rows, year)) for year in wanted if upto(new_dates, year) >= least_dates]
