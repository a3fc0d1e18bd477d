"""Running aggregates over a whole table in one global order, in parallel.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
task.  Instead the table is range-partitioned on the order columns, each
range is scanned locally, each range's total is carried forward over the
small table of range totals (one row per range), and the carry is folded
into the local result.  Supported running aggregates:

- ``last``: the last non-NULL value (a forward fill)
- ``max``: the running maximum
- ``count``: the running count of non-NULL values (a 1-based row number when
  applied to a column that is never NULL)
- ``product``: the running product of non-NULL values
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import ensure_checkpointing

_BLOCK = "_scan_block"


def _combine(kind: str, local: Column, carry: Column) -> Column:
    if kind == "last":
        return F.coalesce(local, carry)
    if kind == "max":
        return F.greatest(local, carry)  # greatest ignores NULLs
    if kind == "count":
        return local + F.coalesce(carry, F.lit(0))
    if kind == "product":
        return F.coalesce(local, F.lit(1.0)) * F.coalesce(carry, F.lit(1.0))
    raise ValueError(f"unknown running aggregate: {kind}")


def _running(kind: str, col: Column, window) -> Column:
    if kind == "last":
        return F.last(col, ignorenulls=True).over(window)
    if kind == "max":
        return F.max(col).over(window)
    if kind == "count":
        return F.count(col).over(window)
    if kind == "product":
        return F.product(col).over(window)
    raise ValueError(f"unknown running aggregate: {kind}")


def _block_total(kind: str, col: Column, order: list[Column]) -> Column:
    if kind == "last":
        # The value on the block's last row that has one.
        return F.max(F.when(col.isNotNull(), F.struct(*order, col.alias("_v"))))["_v"]
    if kind == "max":
        return F.max(col)
    if kind == "count":
        return F.count(col)
    if kind == "product":
        return F.product(col)
    raise ValueError(f"unknown running aggregate: {kind}")


def _carry_over_blocks(kind: str, col: Column, window) -> Column:
    if kind == "last":
        return F.last(col, ignorenulls=True).over(window)
    if kind == "max":
        return F.max(col).over(window)
    if kind == "count":
        return F.sum(col).over(window)
    if kind == "product":
        return F.product(col).over(window)
    raise ValueError(f"unknown running aggregate: {kind}")


def ordered_scan(df: DataFrame, order_cols: list[str], specs: dict[str, tuple[str, str]],
                 partitions: int | None = None, inclusive: bool = True, input_is_stable: bool = False) -> DataFrame:
    """Add running aggregates over the global order ``order_cols``.

    ``specs`` maps an output column to ``(kind, input column)``.  The frame
    is every row up to and including the current one, or only the rows
    before it when ``inclusive`` is false; ``order_cols`` must identify rows
    uniquely for the result to be well defined.

    ``input_is_stable`` says ``df`` is already materialized (a checkpoint or a
    stored table): its partitions and row order are fixed, so the sampled
    range bounds are the same every time and the range split need not be
    materialized again.
    """
    spark = df.sparkSession
    ensure_checkpointing(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) for c in order_cols]
    # Materialize the range split once: both the local scans and the block
    # totals must see the same ranges.
    ranged = df.repartitionByRange(n, *order).withColumn(_BLOCK, F.spark_partition_id())
    if not input_is_stable:
        ranged = ranged.checkpoint(eager=True)
    end = 0 if inclusive else -1
    local_window = Window.partitionBy(_BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = ranged.select(
        "*", *[_running(kind, F.col(src), local_window).alias(f"_local_{out}") for out, (kind, src) in specs.items()]
    )
    totals = ranged.groupBy(_BLOCK).agg(
        *[_block_total(kind, F.col(src), order).alias(f"_total_{out}") for out, (kind, src) in specs.items()]
    )
    # One row per range: a tiny table, so an unpartitioned window is fine here.
    before = Window.orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(
        _BLOCK,
        *[_carry_over_blocks(kind, F.col(f"_total_{out}"), before).alias(f"_carry_{out}") for out, (kind, _) in specs.items()],
    )
    joined = local.join(F.broadcast(carries), _BLOCK, "left")
    result = joined.select(
        *[F.col(c) for c in df.columns],
        *[_combine(kind, F.col(f"_local_{out}"), F.col(f"_carry_{out}")).alias(out) for out, (kind, _) in specs.items()],
    )
    return result
