"""One job per corpus operator over a folder of landed tables.

Each takes ``(spark, folder)``, applies the operator to the whole table with
production settings and returns one digest row per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import personal_data, secrets
from panelkit.llm.contamination import mark_contamination
from panelkit.llm.language import learn_languages, predict_languages
from panelkit.llm.mixing import words_taken
from panelkit.llm.near_duplicates import near_duplicates
from panelkit.llm.neighbours import nearest_neighbours
from panelkit.llm.packing import count_words, pack
from panelkit.llm.personal_data import mark_personal_data
from panelkit.llm.phrases import collocations
from panelkit.llm.secrets import mark_secrets
from panelkit.llm.spans import count_plain, joined
from panelkit.llm.tables import stored
from panelkit.llm.warc import read_archives, resolve_revisits, write_archives
from panelkit.session import scratch_path
from panelkit.sources.tables import load


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose five-word shingles are at least 85 % similar."""
    return near_duplicates(load(spark, folder, "documents"), width=5, percent=85)


def _fold(column: str = "doc_id") -> F.Column:
    """Fifth of the documents that a row is in; null without an id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 5


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from a model that never saw the held-out fifth of the documents.

    A document without an id counts as held out.
    """
    docs = load(spark, folder, "documents")
    model = learn_languages(docs.where(_fold() != 0))
    held_out = F.coalesce(_fold() == 0, F.lit(True))
    return predict_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_accepted")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest of the plain finds and all spans of personal data for every document."""
    return _span_digest(mark_personal_data(load(spark, folder, "documents").select("doc_id", "text")), personal_data.KINDS)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest of the plain finds and all spans of secrets for every document."""
    return _span_digest(mark_secrets(load(spark, folder, "documents").select("doc_id", "text")), secrets.KINDS)


def _span_digest(marked: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    return marked.select(
        "doc_id", *[count_plain("spans", kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(joined("spans", only_plain=True), 256).alias("base_sha256"), joined("spans", only_plain=False).alias("spans"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives that store each payload once, and read the records back."""
    path = scratch_path(spark, "archives")
    write_archives(resolve_revisits(load(spark, folder, "pages")), path)
    stored_payload = F.col("payload").isNotNull()
    return read_archives(spark, path).select(
        "page_id", F.when(stored_payload, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored_payload, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to", "url")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Length bucket and batch of every document, lengths counted in words."""
    lengths = stored(load(spark, folder, "documents").select("doc_id", count_words().alias("length")), "lengths")
    return pack(lengths, "length")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all embeddings."""
    return nearest_neighbours(load(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the weighted mix of sources takes from every document."""
    return words_taken(load(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of ten words that a benchmark item has too."""
    marked = mark_contamination(load(spark, folder, "documents"), load(spark, folder, "benchmark"), span=10)
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two or three words per language that keep together most."""
    return collocations(load(spark, folder, "documents"), least=10, keep=2000)
