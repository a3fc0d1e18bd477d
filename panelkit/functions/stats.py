"""Guarded statistics and return arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def simple_return(current: Column, previous: Column) -> Column:
    """``current / previous - 1`` with the panel's conventions.

    0 when either side is missing or both are 0 (no move), NULL when only the
    previous value is 0 (an undefined jump), never an error.
    """
    return (
        F.when(current.isNull() | previous.isNull(), F.lit(0.0))
        .when((previous == 0) & (current == 0), F.lit(0.0))
        .when(previous == 0, F.lit(None).cast("double"))
        .otherwise(current / previous - 1)
    )


def guarded_corr(x: Column, y: Column) -> Column:
    """Pearson correlation as an aggregate, NULL instead of an error or NaN.

    NULL with fewer than two pairs or when either side takes a single value;
    the min/max test keeps a constant column from producing a spurious value
    out of rounding in merged partial sums.
    """
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)) & (F.count(F.lit(1)) >= 2)
    value = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies, value)


def finite_or(col: Column, fallback: float) -> Column:
    """``col`` when finite and non-zero, else ``fallback``."""
    ok = col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))) & (col != 0)
    return F.when(ok, col).otherwise(F.lit(fallback))
