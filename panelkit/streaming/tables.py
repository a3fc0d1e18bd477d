"""Structured Streaming jobs that keep tables current as records arrive.

Every job reads its source with ``readStream``, keeps its progress in a
checkpoint, and applies each micro-batch with ``foreachBatch`` as one numbered
change of a table store (see :mod:`panelkit.sources.store`).  A batch that was
written but not committed to the checkpoint is replayed on restart, and the
store leaves out a batch it already holds, so nothing is lost or counted twice.
No state grows inside Spark's state store: the tables themselves are the state,
and a batch reads and writes only the buckets of its own keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelkit.functions.calendar import weekly_bar_date
from panelkit.functions.parse import nan_to_null
from panelkit.operators.resample import valid_prints
from panelkit.operators.signal import backtest
from panelkit.sources.flows import keyed_flows, latest_flow_revisions
from panelkit.sources.store import Merge, TableStore
from panelkit.sources.ticks import BAR_INPUT_COLUMNS, dedupe_ticks

# The ids of one day's prints are looked up together, or in blocks if a day may hold more than so many.
IDS_PER_BLOCK = 2**26


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1,
                bytes_per_batch: int | None = None) -> DataFrame:
    """Stream Parquet files in file order, from a folder or the files and folders that match a pattern.

    A batch takes ``files_per_batch`` files or, if given, as many as fit ``bytes_per_batch``.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None else ("maxBytesPerTrigger", bytes_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(path)


def run_until_caught_up(stream: DataFrame, apply_batch, checkpoint: str, name: str) -> None:
    """Process everything available now (restartable), then stop."""
    query = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(apply_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---- fund flows ------------------------------------------------------------------

FLOW_COLUMNS = ["category_key", "flow_date", "flow", "published_at", "flow_id"]


def flow_upserts(flows: DataFrame, store: TableStore, checkpoint: str) -> None:
    """Upsert streamed flow records into the table ``flows``.

    A record replaces the stored row of its ``(category_key, flow_date)``
    only if it wins (latest ``published_at``, then larger ``flow_id``), in
    whatever order records arrive.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.merge(Merge("flows", keyed_flows(batch), ["category_key", "flow_date"], latest_flow_revisions), batch=batch_id)

    run_until_caught_up(flows, apply, checkpoint, "flow_upserts")


# ---- weekly tick bars ----------------------------------------------------------------

BAR_COLUMNS = ["symbol", "bar_date", "value", "last_ts", "prints"]


def _joined_bars(parts: DataFrame) -> DataFrame:
    """One bar per symbol and date from parts that hold different prints."""
    last = F.max(F.struct("last_ts", "last_id", "value")).alias("_last")
    return parts.groupBy("symbol", "bar_date").agg(last, F.sum("prints").alias("prints")).select(
        "symbol", "bar_date", F.col("_last.value").alias("value"), F.col("_last.last_ts").alias("last_ts"), "prints",
        F.col("_last.last_id").alias("last_id"))


def weekly_tick_bars(ticks: DataFrame, store: TableStore, checkpoint: str) -> None:
    """Maintain weekly cut-off bars in the table ``bars`` from streamed prints.

    The table ``seen`` holds the ids of all prints so far by the day they were
    made, which a redelivered copy shares.  A batch looks up its own days there,
    makes bars of the prints that are new and adds them to the stored ones.  Ids
    may come in any order, but most prints of a batch are of few days, so its
    cost follows its own size.  A redelivery days later still counts once, and a
    late print adds to its older bar.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_batch():
            return
        place = [F.to_date("ts").alias("day"), F.floor(F.col("tick_id") / IDS_PER_BLOCK).alias("block")]
        seen = store.touched("seen", valid_prints(batch).select(*place))
        prints = dedupe_ticks(valid_prints(batch), BAR_INPUT_COLUMNS).select("*", *place)
        if seen is not None:
            prints = prints.join(seen, ["day", "block", "tick_id"], "left_anti")
        parts = prints.select("symbol", weekly_bar_date(F.col("ts")).alias("bar_date"), F.col("price").alias("value"),
                              F.col("ts").alias("last_ts"), F.lit(1).cast("long").alias("prints"), F.col("tick_id").alias("last_id"))
        store.merge(Merge("bars", parts, ["symbol", "bar_date"], _joined_bars),
                    Merge("seen", prints.select("day", "block", "tick_id"), ["day", "block"], DataFrame.distinct), batch=batch_id)

    run_until_caught_up(ticks, apply, checkpoint, "weekly_tick_bars")


# ---- forecast positions ----------------------------------------------------------------

POSITION_COLUMNS = ["date", "series", "signal_smooth", "position", "equity"]


def _kept_winners(rows: DataFrame) -> DataFrame:
    best = F.max(F.struct("made_at", "forecast_id", "predicted_return")).alias("w")
    return rows.groupBy("series", "date").agg(best).select("series", "date", "w.*")


def forecast_positions(forecasts: DataFrame, returns: DataFrame, store: TableStore, checkpoint: str,
                       model: str = "boosted_trees", cost: float = 0.001) -> None:
    """Keep leak-free positions and equity in the table ``positions`` as forecasts arrive.

    ``returns`` is the static ``(series, date, r_1w)`` table.  Each batch is
    merged into the table ``kept`` (latest issue wins, NaN counts as NULL);
    every series the batch touches is then recomputed from its kept forecasts
    with the expanding (leak-free) band, and its rows replace the stored ones.
    A reissue for a past date therefore updates that date and every later row
    of the series.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        issued = batch.where(F.col("model") == F.lit(model)).select(
            "series", F.col("forecast_date").alias("date"), "made_at", "forecast_id",
            nan_to_null(F.col("predicted_return")).alias("predicted_return"),
        )
        touched = issued.select("series").distinct()
        stored = store.touched("kept", touched)
        known = issued if stored is None else stored.join(touched, "series", "left_semi").select(*issued.columns).unionByName(issued)
        signals = _kept_winners(known).where(F.col("predicted_return").isNotNull()).select("series", "date", "predicted_return").join(
            returns.join(touched, "series", "left_semi"), ["series", "date"]
        )
        rows = backtest(signals, cost=cost, band_frame="expanding").select(*POSITION_COLUMNS)
        store.merge(Merge("kept", issued, ["series"], _kept_winners), Merge("positions", rows, ["series"]), batch=batch_id)

    run_until_caught_up(forecasts, apply, checkpoint, "forecast_positions")
