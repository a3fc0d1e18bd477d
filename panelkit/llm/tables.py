"""Working tables that cut lineage, and helpers for Arrow batch functions."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelkit.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back.

    Later steps then see fixed rows with a known size, whichever executors are lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sorted_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Slices of equal ``key`` (not null), each with its key; a group can go on in the next batch's first slice."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            yield keys[start], batch.slice(start, end - start)


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Whole groups of equal ``key`` (not null) from batches that are sorted by it."""
    for _, runs in groupby(sorted_runs(batches, key), key=lambda found: found[0]):
        yield pa.Table.from_batches([run for _, run in runs])
