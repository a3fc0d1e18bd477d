"""Wide/long reshaping of the panel.

The panel lives in long form ``(date, series, metric columns)``.  Vendors
deliver wide tables with one ``<metric>_<series>`` column per pair; these
operators decode such names (schema-level work on the driver) and let Spark
unpivot or pivot the rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from panelkit.operators.scan import ordered_scan

# Wide-column prefixes of a vendor panel and the panel metric each becomes.
VENDOR_METRICS = {"price": "price", "flow_pressure": "flow", "return_1w": "r_1w"}
PANEL_METRICS = ["price", "flow", "r_1w"]
# Wide rows held in memory at once.
ROWS_PLACED_AT_ONCE = 256


def decode_wide_columns(columns: list[str], metrics: dict[str, str] = VENDOR_METRICS) -> list[tuple[str, str, str]]:
    """``(column, metric, series)`` for every column named ``<prefix>_<series>``.

    The exact prefix counts (``price_GrowthX`` is series ``GrowthX``); other
    columns are not decodable and are left out.
    """
    decoded = []
    for name in columns:
        for prefix, metric in metrics.items():
            match = re.fullmatch(re.escape(prefix) + r"_(.+)", name, flags=re.DOTALL)
            if match:
                decoded.append((name, metric, match.group(1)))
                break
    return decoded


def melt_wide(wide: DataFrame, date_col: str = "obs_date", metrics: dict[str, str] = VENDOR_METRICS) -> DataFrame:
    """Unpivot to ``(date, series, metric, value)``, NULL values kept, repeats kept."""
    decoded = decode_wide_columns([c for c in wide.columns if c != date_col], metrics)
    if not decoded:
        raise ValueError("no decodable metric columns")
    entries = [
        F.struct(F.lit(series).alias("series"), F.lit(metric).alias("metric"), F.col(f"`{name}`").cast("double").alias("value"))
        for name, metric, series in decoded
    ]
    return wide.select(F.col(date_col).alias("date"), F.explode(F.array(*entries)).alias("_e")).select(
        "date", "_e.series", "_e.metric", "_e.value"
    )


def pivot_metrics(long: DataFrame, metrics: list[str] = PANEL_METRICS) -> DataFrame:
    """One row per ``(date, series)`` with the mean of each metric's non-NULL values.

    Pairs whose values are all NULL are dropped.  Written as conditional
    averages, so the metric list is fixed and no distinct-value pass is needed.
    """
    aggs = [F.avg(F.when(F.col("metric") == F.lit(m), F.col("value"))).alias(m) for m in metrics]
    wide = long.groupBy("date", "series").agg(*aggs)
    return wide.dropna(how="all", subset=metrics).select("date", "series", *metrics)


def to_wide(panel: DataFrame, metrics: list[str], series_values: list[str] | None = None,
            date: str = "date", series: str = "series") -> DataFrame:
    """Long panel to one row per date and one ``<metric>_<series>`` column per pair.

    Repeated ``(date, series)`` rows are averaged.  ``series_values`` fixes
    the columns; without it the distinct series are listed first (one small
    job).  Each cell is averaged once and then put in its column, so the work
    follows the cells that exist.  The table is as wide as there are series;
    see :func:`wide_blocks` for a fixed width.
    """
    if series_values is None:
        series_values = sorted(r[0] for r in panel.select(series).distinct().collect() if r[0] is not None)
    means = panel.groupBy(date, F.col(series).alias("series")).agg(*[F.avg(m).alias(m) for m in metrics])
    rows = means.groupBy(date).agg(F.collect_list(F.struct("series", *metrics)).alias("cells")).orderBy(date)
    columns = [StructField(f"{m}_{s}", DoubleType()) for m in metrics for s in series_values]
    return rows.mapInArrow(_placed_cells(series_values, len(columns)), StructType([rows.schema[date], *columns]))


def _placed_cells(series_values: list[str], width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns rows of a date and its cells into rows of ``width`` columns, metric by metric."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(series_values, pa.string())
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PLACED_AT_ONCE):
                dates, cells = batch.slice(start, ROWS_PLACED_AT_ONCE).columns
                row = pc.list_parent_indices(cells).to_numpy()
                of_series, *values = cells.flatten().flatten()
                slot = pc.index_in(of_series, names)
                columns = [dates]
                for value in values:
                    held = pc.and_(slot.is_valid(), value.is_valid()).to_numpy(zero_copy_only=False)
                    at = slot.filter(held).to_numpy(), row[held]
                    grid, empty = np.zeros((len(names), len(dates))), np.ones((len(names), len(dates)), bool)
                    grid[at], empty[at] = value.filter(held).to_numpy(), False
                    columns += [pa.array(numbers, mask=gaps) for numbers, gaps in zip(grid, empty)]
                yield pa.RecordBatch.from_arrays(columns, [str(i) for i in range(width + 1)])

    return place


def wide_blocks(panel: DataFrame, metrics: list[str], width: int = 250, date: str = "date",
                series: str = "series") -> tuple[DataFrame, DataFrame]:
    """Long panel to wide tables of at most ``width`` series each, for any number of series.

    Returns the blocks and their index.  Blocks have one row per ``block`` and
    date and fixed columns, ``<metric>_0`` to ``<metric>_<width - 1>``; the index
    says which ``series`` stands in which ``block`` and ``slot``.  Series are
    numbered in ascending order; repeated ``(date, series)`` rows are averaged.
    Rows without a series are left out.
    """
    names = panel.where(F.col(series).isNotNull()).select(F.col(series).alias("series")).distinct()
    place = F.col("_n") - 1
    index = ordered_scan(names, ["series"], {"_n": ("count", "series")}).select(
        "series", F.floor(place / width).alias("block"), F.pmod(place, F.lit(width)).cast("int").alias("slot")).checkpoint()
    cells = panel.groupBy(F.col(series).alias("series"), date).agg(*[F.avg(m).alias(m) for m in metrics]).join(index, "series")
    held = F.map_from_entries(F.collect_list(F.struct("slot", F.struct(*metrics))))
    rows = cells.groupBy("block", date).agg(held.alias("held"))
    return rows.select("block", date, *[F.try_element_at("held", F.lit(k))[m].alias(f"{m}_{k}") for m in metrics for k in range(width)]), index


def named_block(blocks: DataFrame, index: DataFrame, block: int, metrics: list[str], date: str = "date") -> DataFrame:
    """One block with its series in the column names, ``<metric>_<series>``."""
    names = sorted((r.slot, r.series) for r in index.where(F.col("block") == block).collect())  # at most one block's series
    return blocks.where(F.col("block") == block).select(
        date, *[F.col(f"{m}_{slot}").alias(f"{m}_{name}") for m in metrics for slot, name in names]).orderBy(date)


# Substring renames of wide column names; the first matching rule wins.
METRIC_RENAMES = [("return_1w", "r_1w"), ("flow_pressure", "flow")]


def rename_metrics(df: DataFrame, rules: list[tuple[str, str]] = METRIC_RENAMES) -> DataFrame:
    """Rename columns by substring, the first matching rule per column winning (schema only)."""
    mapping = {}
    for name in df.columns:
        for old, new in rules:
            if old in name:
                mapping[name] = name.replace(old, new)
                break
    return df.withColumnsRenamed(mapping) if mapping else df
