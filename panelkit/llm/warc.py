"""Web archives in which every payload is stored once.

Pages with equal payloads are resolved by digest: one record keeps the payload
as a ``response``, the others become ``revisit`` records that refer to it.
Only digests and ids are shuffled to decide that; payloads stay where they are
read unless the decisions are too many to be sent to every task.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.tables import stored

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Headers of our own: a record's id names one record, these name its page.
PAGE, ORIGINAL_PAGE = "X-Page-ID", "X-Refers-To-Page-ID"
_LINE = "\r\n"


def resolve_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``payload_digest`` (SHA-1), ``payload_bytes`` and ``refers_to`` to pages.

    ``pages`` needs ``page_id`` and ``html``; a null html is an empty payload.
    Of the pages that share a payload of at least ``least_bytes`` bytes, the
    one with the largest id is the original and the others refer to its id;
    smaller payloads never refer to another.  Rows that repeat the original's
    id and payload are originals too.  A page without an id is never preferred.
    """
    pages = pages.drop("payload_digest", "payload_bytes", "refers_to")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.withColumns({"payload_digest": F.sha1(payload), "payload_bytes": F.octet_length(payload).cast("long")})
    headers = pages.where(F.col("payload_bytes") >= least_bytes).select("page_id", "payload_digest")
    originals = stored(headers.groupBy("payload_digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
                       .where("n > 1").drop("n"), "originals")
    original = originals["original"]
    return pages.join(originals, pages["payload_digest"] == originals["payload_digest"], "left").select(
        pages["*"], F.when(~original.eqNullSafe(pages["page_id"]), original).alias("refers_to"))


def write_archives(resolved: DataFrame, path: str) -> None:
    """Write one WARC/1.1 record per resolved page to gzip-compressed archives in the new folder ``path``.

    A revisit record carries the HTTP header of its page but no payload.  The
    address column ``url`` is optional; white space in it is percent-encoded.
    Record ids are derived from page id and payload, so only rows that repeat
    both are copies of one record; a page without an id gets a random one.
    """
    revisit = F.col("refers_to").isNotNull()
    url = F.col("url") if "url" in resolved.columns else F.lit(None).cast("string")
    http = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                  F.concat(F.lit("Content-Length: "), F.col("payload_bytes").cast("string")))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.coalesce("html", F.lit(""))))
    head = _lines(
        "WARC/1.1",
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id("page_id")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(url, r"\s", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id("refers_to"))),
        F.concat(F.lit(f"{PAGE}: "), F.col("page_id").cast("string")),
        F.concat(F.lit(f"{ORIGINAL_PAGE}: "), F.col("refers_to").cast("string")),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    # The text writer ends every row by the two line breaks that end a WARC record.
    resolved.select(F.concat(head, block)).write.option("lineSep", 2 * _LINE).option("compression", "gzip").text(path)


def _record_id(page: str) -> F.Column:
    """Id of the record that holds the row's payload for ``page``."""
    name = F.md5(F.concat_ws(" ", F.coalesce(F.col(page).cast("string"), F.uuid()), "payload_digest").cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _lines(*lines) -> F.Column:
    """Header lines and the empty line after them; a null line is left out."""
    return F.concat(F.concat_ws(_LINE, *[F.lit(x) if isinstance(x, str) else x for x in lines]), F.lit(2 * _LINE))


RECORDS = ("page_id long, record_type string, refers_to long, url string, record_id string, recorded_at string, "
           "payload_digest string, payload_bytes long, payload binary")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the page records of all archives in ``path``, one row each.

    ``payload`` is null for revisits; their digest and size are those of the
    full payload, taken from the record's headers.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_parse, RECORDS)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            rows, held = [], 0
            for row in _records(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))):
                rows.append(row)
                held += len(row["payload"] or b"")
                if held > 1 << 22:
                    yield _batch(rows)
                    rows, held = [], 0
            yield _batch(rows)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in RECORDS.split(", ")]
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, types[kind]) for name, kind in fields]))


def _records(archive: gzip.GzipFile) -> Iterator[dict]:
    while version := archive.readline():
        if not version.strip():
            continue
        fields = _fields(archive)
        block = io.BytesIO(archive.read(int(fields["content-length"])))
        if fields["warc-type"] not in ("response", "revisit"):
            continue
        block.readline()
        http = _fields(block)
        yield {
            "page_id": _page(fields.get(PAGE.lower())), "record_type": fields["warc-type"],
            "refers_to": _page(fields.get(ORIGINAL_PAGE.lower())), "url": fields.get("warc-target-uri"),
            "record_id": fields["warc-record-id"], "recorded_at": fields["warc-date"], "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
            "payload_bytes": int(http["content-length"]), "payload": block.read() if fields["warc-type"] == "response" else None,
        }


def _fields(source) -> dict[str, str]:
    fields = {}
    while line := source.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _page(page_id: str | None) -> int | None:
    return None if page_id is None else int(page_id)
