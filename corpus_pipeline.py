"""From raw documents to token ids: quality, near duplicates, personal data, source mix and encoding.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps.  All but the
last return the columns of ``documents``.  :func:`run` writes each stage's result as
Parquet and reads it again for the next, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm import bpe, near_duplicates, personal_data, quality, source_mixing
from vellum.llm.queries import MIX_WEIGHTS, trusted_documents, vocabulary
from vellum.llm.texts import stored
from vellum.session import table


def keep_clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose perplexity lies outside what clean documents of their language reach.

    Texts too short to judge, null and empty ones too, stay.
    """
    return quality.clean_documents(docs, trusted_documents(spark, tables_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group whose fingerprints differ in at most three bits."""
    return near_duplicates.without_near_duplicates(docs, width=3, distance=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces e-mail and IP addresses, card and phone numbers by marks such as ``[EMAIL]``; ``n_chars`` follows the text."""
    masked = personal_data.masked(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources' words come near their target shares."""
    return source_mixing.mixture(docs, MIX_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encodes every text and decodes it again: ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``."""
    return bpe.encoded(docs, vocabulary("word_bpe_49k.json"), decode=True)


STAGES = [
    ("quality", keep_clean),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Takes ``documents`` through all stages; the result has a row for each document of the mix."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
