"""Token counts of the documents in flat token files that have no index.

The files hold fixed-width token ids, each document followed by an
end-of-document id.  They are scanned in blocks, each with one vectorised
search for that id.  Documents that cross blocks are stitched together by a
prefix scan over one summary row per block.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_token_blocks(spark: SparkSession, path: str, block_tokens: int = 1 << 20, width: int = 2) -> DataFrame:
    """Cut every file in ``path`` into blocks of tokens: ``file``, ``block`` from 0 and ``data``.

    ``width`` is the size of a token id in bytes.  Files that end in ``.gz``
    are unpacked on the way.  A file must fit in one row, which is 2 GB at most.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("file").to_pylist(), batch.column("content")):
                source = io.BytesIO(content.as_buffer())
                source = gzip.GzipFile(fileobj=source) if file.endswith(".gz") else source
                block = 0
                while data := source.read(block_tokens * width):
                    yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([block], pa.int64()), pa.array([data], pa.binary())],
                                                     ["file", "block", "data"])
                    block += 1

    files = spark.read.format("binaryFile").load(path).select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    return files.mapInArrow(run, "file string, block long, data binary")


def document_token_counts(blocks: DataFrame, separator: int, dtype: str = "<u2") -> DataFrame:
    """Find where documents end and count their tokens, separators not included.

    ``blocks`` has ``file``, ``block`` (its place in the file) and ``data``,
    token ids of numpy type ``dtype``; every block holds whole ids, and a null
    block is empty.  Returns one row per document: ``file``, ``position`` from
    0 in the file, ``first_token``, ``n_tokens`` and ``ended``, which is false
    for tokens after a file's last separator.  Two separators in a row enclose
    an empty document; a file without tokens has no documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends = [], []
            for data in batch.column("data"):
                tokens = np.frombuffer(data.as_py() or b"", dtype)
                sizes.append(len(tokens))
                ends.append(np.flatnonzero(tokens == separator))
            yield pa.RecordBatch.from_arrays(
                [batch.column("file").cast(pa.string()), batch.column("block").cast(pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(ends, pa.list_(pa.int64()))], ["file", "block", "size", "ends"])

    found = blocks.select("file", "block", "data").mapInArrow(run, "file string, block long, size long, ends array<bigint>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = found.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0))).withColumns({
        "earlier": F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)),
        "open": F.coalesce(F.max(F.col("offset") + F.array_max("ends") + 1).over(before), F.lit(0)),
        "final": F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull(),
    })
    ends = F.transform("ends", lambda e: e + F.col("offset"))
    stop = F.col("offset") + F.col("size")
    tail = F.col("final") & (F.greatest("open", F.coalesce(F.array_max(ends) + 1, F.lit(0))) < stop)
    closed = placed.withColumn("stops", F.when(tail, F.array_append(ends, stop)).otherwise(ends)) \
        .withColumn("starts", F.concat(F.array("open"), F.transform("stops", lambda e: e + 1)))
    return closed.select("file", "earlier", "ends", F.posexplode(F.arrays_zip("starts", "stops")).alias("at", "d"), ) \
        .where(F.col("d.stops").isNotNull()).select(
            "file", (F.col("earlier") + F.col("at")).alias("position"), F.col("d.starts").alias("first_token"),
            (F.col("d.stops") - F.col("d.starts")).alias("n_tokens"), (F.col("at") < F.size("ends")).alias("ended"))
