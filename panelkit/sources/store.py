"""Named tables that change as a whole: replaced, or merged by key.

A store is a folder.  Every change writes new files beside the old ones and
then publishes one small file, the next version, which names the files of every
table.  That file appears whole or not at all, so a reader sees the state before
a change or after it, and a change that is stopped leaves nothing behind but
unused files.  A change can span several tables and carry a batch number, which
makes a replayed batch harmless.

Keyed tables are kept in buckets by a hash of the key.  A merge reads and
writes only the buckets it touches, and splits those that grew, so no task
writes more than a bounded bucket however large the table becomes.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelkit.session import workspace

BITS, ID = "bucket_bits", "bucket_id"
# A bucket that may hold more rows than this is split by the next merge that touches it.
BUCKET_ROWS = 2_000_000
# No split beyond this many buckets: rows of one key cannot be parted.
MOST_BITS = 24


_PUBLISHING = Lock()


@dataclass(frozen=True)
class Merge:
    """Rows to merge into the table ``name``.

    ``reduce`` maps stored and new rows together to the rows that stay, one per
    key.  Without it the new rows replace all stored rows that share their
    ``keys``.  Rows with equal ``keys`` share a bucket.
    """

    name: str
    rows: DataFrame
    keys: list[str]
    reduce: Callable[[DataFrame], DataFrame] | None = None


class TableStore:
    """The tables under ``root``, a folder that every executor can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = hadoop.Path
        self._files = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def read(self, name: str) -> DataFrame:
        """The current rows of a table; fails if there is none."""
        found = self._state()["tables"].get(name)
        if found is None:
            raise FileNotFoundError(f"no table {name} under {self.root}")
        return self._rows(found, found["buckets"])

    def has(self, name: str) -> bool:
        return name in self._state()["tables"]

    def last_batch(self) -> int:
        """Number of the last batch that was merged, -1 before the first."""
        return self._state()["batch"]

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the table's content, whatever it held, and return the stored table."""
        folder = f"data/{name}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.root}/{folder}")
        self._publish({name: _table(rows.schema, [[0, 0, folder, 0]])})
        return self.read(name)

    def merge(self, *merges: Merge, batch: int | None = None) -> None:
        """Apply all merges in one change; nothing happens if ``batch`` was merged before."""
        state = self._state()
        if batch is None or batch > state["batch"]:
            self._publish({m.name: self._merged(m, state["tables"].get(m.name)) for m in merges}, batch, state)

    def touched(self, name: str, keys: DataFrame) -> DataFrame | None:
        """Stored rows of the buckets that ``keys`` (the table's key columns) fall into; None without a table."""
        found = self._state()["tables"].get(name)
        if found is None:
            return None
        return self._rows(found, _hit(_placed(keys, keys.columns, found["buckets"]), found["buckets"]))

    def _merged(self, merge: Merge, found: dict | None) -> dict:
        columns = merge.rows.columns
        rows = (merge.rows if merge.reduce is None else merge.reduce(merge.rows).select(*columns)).persist()
        try:
            return _table(merge.rows.schema, self._merged_buckets(merge, rows, found))
        finally:
            rows.unpersist()

    def _merged_buckets(self, merge: Merge, rows: DataFrame, found: dict | None) -> list[list]:
        columns = merge.rows.columns
        buckets = [[0, 0, None, 0]] if found is None else found["buckets"]
        placed = _placed(rows, merge.keys, buckets)
        counts = {(r[BITS], r[ID]): r["count"] for r in placed.groupBy(BITS, ID).count().collect()}  # one row per bucket
        old = [b for b in buckets if (b[0], b[1]) in counts]
        if found is not None:
            stored = self._rows(found, old)
            if merge.reduce is None:
                rows = stored.join(rows.select(*merge.keys).distinct(), merge.keys, "left_anti").select(*columns).unionByName(rows)
            else:
                rows = merge.reduce(stored.select(*columns).unionByName(rows)).select(*columns)
        new = [child for bits, i, _, n in old for child in _split(bits, i, n + counts[bits, i])]
        folder = f"data/{merge.name}-{uuid.uuid4().hex[:12]}"
        if new:
            _placed(rows, merge.keys, new).repartition(BITS, ID).write.partitionBy(BITS, ID).parquet(f"{self.root}/{folder}")
            sizes = self.spark.read.schema(f"{BITS} int, {ID} long").parquet(f"{self.root}/{folder}").groupBy(BITS, ID).count().collect()
            sizes = {(r[BITS], r[ID]): r["count"] for r in sizes}
            new = [[bits, i, f"{folder}/{BITS}={bits}/{ID}={i}" if (bits, i) in sizes else None, sizes.get((bits, i), 0)] for bits, i in new]
        return [b for b in buckets if (b[0], b[1]) not in counts] + new

    def _rows(self, table: dict, buckets: list[list]) -> DataFrame:
        schema = StructType.fromJson(table["schema"])
        paths = [f"{self.root}/{folder}" for _, _, folder, _ in buckets if folder]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _versions(self) -> list[str]:
        log = self._path(f"{self.root}/versions")
        if not self._files.exists(log):
            return []
        return sorted(name for name in (f.getPath().getName() for f in self._files.listStatus(log)) if name.endswith(".json"))

    def _state(self) -> dict:
        versions = self._versions()
        if not versions:
            return {"version": 0, "batch": -1, "tables": {}}
        stream = self._files.open(self._path(f"{self.root}/versions/{versions[-1]}"))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, tables: dict[str, dict], batch: int | None = None, before: dict | None = None) -> None:
        """Make ``tables`` visible in the next version.

        Changes of other tables that were published meanwhile are kept.  A merge
        passes the state it read as ``before`` and fails if one of its own tables
        has changed since.
        """
        while True:
            state = self._state()
            if before is not None and any(state["tables"].get(name) != before["tables"].get(name) for name in tables):
                raise RuntimeError(f"another merge into {', '.join(tables)} was published under {self.root} at the same time")
            state["tables"].update(tables)
            state["version"] += 1
            state["batch"] = state["batch"] if batch is None else batch
            # Written under another name first: renaming is the one step that makes the change visible.
            draft = self._path(f"{self.root}/versions/_draft-{uuid.uuid4().hex}")
            stream = self._files.create(draft)
            try:
                stream.write(bytearray(json.dumps(state).encode()))
            finally:
                stream.close()
            final = self._path(f"{self.root}/versions/{state['version']:012d}.json")
            # Shared file systems refuse to rename onto a file; a local one needs the lock.
            with _PUBLISHING:
                if not self._files.exists(final) and self._files.rename(draft, final):
                    return


def derived_tables(spark: SparkSession, folder: str) -> TableStore:
    """The store of tables that jobs derive from the landed tables in ``folder``; every folder has its own."""
    return TableStore(spark, f"{workspace(spark)}/tables/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}")


def _table(schema: StructType, buckets: list[list]) -> dict:
    return {"schema": schema.jsonValue(), "buckets": buckets}


def _split(bits: int, i: int, rows: int) -> list[tuple[int, int]]:
    """The bucket itself, or the buckets it is split into when it may hold too many rows."""
    more = max(0, min(MOST_BITS - bits, (rows // BUCKET_ROWS).bit_length()))
    return [(bits + more, i + (k << bits)) for k in range(1 << more)]


def _placed(rows: DataFrame, keys: list[str], buckets: list[tuple] | list[list]) -> DataFrame:
    """Add the bucket of every row, ``bits`` and ``id``: the last ``bits`` bits of the key's hash are ``id``."""
    spark = rows.sparkSession
    key = F.xxhash64(*keys)
    levels = sorted({b[0] for b in buckets})
    if len(levels) == 1:
        return rows.withColumns({BITS: F.lit(levels[0]), ID: F.pmod(key, F.lit(1 << levels[0])).cast("long")})
    directory = spark.createDataFrame([(b[0], b[1]) for b in buckets], f"{BITS} int, {ID} long")
    places = F.array(*[F.struct(F.lit(bits).alias(BITS), F.pmod(key, F.lit(1 << bits)).cast("long").alias(ID)) for bits in levels])
    return rows.select("*", F.explode(places).alias("_place")).select(*rows.columns, "_place.*").join(directory, [BITS, ID], "left_semi")


def _hit(placed: DataFrame, buckets: list[list]) -> list[list]:
    hit = {(r[BITS], r[ID]) for r in placed.select(BITS, ID).distinct().collect()}
    return [b for b in buckets if (b[0], b[1]) in hit]
