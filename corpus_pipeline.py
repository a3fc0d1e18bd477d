"""Prepare a corpus for training: known languages, no near duplicates, no secrets, mixed sources, packed batches.

Each stage reads what the stage before it wrote and returns a table with the
columns of ``documents``; the last adds the length bucket and batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.language import learn_languages, predict_languages
from panelkit.llm.mixing import mixed_documents
from panelkit.llm.near_duplicates import drop_near_duplicates
from panelkit.llm.packing import count_words, pack
from panelkit.llm.secrets import redact_secrets
from panelkit.llm.tables import stored
from panelkit.sources.tables import load


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language the model rejects: no letters, or too uncertain."""
    return predict_languages(docs, learn_languages(docs)).where("lang_accepted").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are at least 80 % similar."""
    return drop_near_duplicates(docs, width=5, percent=80)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials by their kind, also inside encoded passages."""
    return _counted(redact_secrets(docs), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents, or their parts within a block, as often as the source weights ask for."""
    return _counted(mixed_documents(docs), docs)


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign every document to a length bucket and a batch within the token budget."""
    return pack(docs.withColumn("n_words", count_words()), "n_words")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; every stage's result is written and read again."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs


def _counted(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` with ``n_chars`` brought up to date, and the columns in the order of ``docs``."""
    return changed.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)
