"""Projections and row filters used between the panel steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelkit.operators.models import FEATURES


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    return df.dropna(subset=cols)


def select_features(df: DataFrame, wanted: list[str] = FEATURES) -> list[str]:
    """The wanted feature columns present in ``df``, in the wanted order; error if none are."""
    present = [c for c in wanted if c in df.columns]
    if not present:
        raise ValueError(f"none of the features {', '.join(wanted)} exists")
    return present


def sort_panel(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Ascending by ``(series, date)``, or by ``keys``; for output only."""
    return df.orderBy(*(keys or ["series", "date"]))


PREVIEW_COLUMNS = ["date", "series", "predicted_return"]


def result_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Project the report columns, failing clearly when one is missing."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*cols)
