"""Full price histories from several symbols of a series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.sources.quotes import DEFAULT_START, normalize_quotes


def splice_price_history(quotes: DataFrame, preferences: DataFrame, start: str = DEFAULT_START) -> DataFrame:
    """Prices of each series' main symbol, and those of substitutes on the days it lacks.

    The main symbol is the one with the lowest priority number that has any
    price above 0.  A substitute shares at least one such day with it.  Its
    price is multiplied by ``factor``, main's price over its own on the latest
    earlier shared day or, without one, the earliest later day.  Returns
    ``(series, date, symbol, factor, price)``; series without a price are absent.

    Everything happens within a series, so its few symbols' calendars are
    shuffled once.
    """
    prices = normalize_quotes(quotes, preferences, start).where((F.col("price") > 0) & ~F.isnan("price")).repartition("series")
    rank = F.struct("priority", "symbol")
    series, day = Window.partitionBy("series"), Window.partitionBy("series", "date")
    symbol = Window.partitionBy("series", "symbol").orderBy("date")
    earlier = symbol.rowsBetween(Window.unboundedPreceding, 0)
    later = symbol.rowsBetween(0, Window.unboundedFollowing)
    ranked = prices.withColumn("is_main", rank == F.min(rank).over(series))
    ranked = ranked.withColumn("main_price", F.max(F.when(F.col("is_main"), F.col("price"))).over(day))
    shared = ranked.withColumn("shared", F.col("main_price") / F.col("price"))
    factor = F.coalesce(F.last("shared", ignorenulls=True).over(earlier), F.first("shared", ignorenulls=True).over(later))
    usable = shared.withColumn("factor", F.when(F.col("is_main"), F.lit(1.0)).otherwise(factor)).where(
        F.col("factor").isNotNull() & (F.col("is_main") | F.col("main_price").isNull()))
    best = F.min(F.struct("priority", "symbol", "factor", "price")).alias("p")
    return usable.groupBy("series", "date").agg(best).select(
        "series", "date", "p.symbol", "p.factor", (F.col("p.price") * F.col("p.factor")).alias("price"))
