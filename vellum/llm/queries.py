"""The corpus operators applied to whole tables, as functions of ``(spark, tables_dir)``.

Each query reads ``documents``, ``embeddings`` or ``pages`` and returns keys,
figures and digests; the operators themselves return texts, ids and spans.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm import (
    bpe,
    collocations,
    document_fingerprints,
    near_duplicates,
    page_language,
    personal_data,
    quality,
    repeated_passages,
    source_mixing,
    target_sampling,
    token_lengths,
    vector_duplicates,
    vector_search,
)
from vellum.llm.texts import pieces, stored
from vellum.operators.skew import salt_join_sides
from vellum.session import table

#: Sources of a mix take these weights in turn.
MIX_WEIGHTS = (5.0, 2.0, 1.0)


def vocabulary(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bits(fingerprint: str) -> Column:
    """A 64-bit fingerprint as 16 hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document length in tokens as a context limit: documents that fit and tokens that stay."""
    docs = table(spark, tables_dir, "documents")
    histogram = token_lengths.length_histogram(docs, vocabulary("byte_bpe_50k.tiktoken"))
    return token_lengths.by_limit(stored(histogram, "lengths"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The perplexity of each document, the range that clean documents of its language keep to, and whether it is kept."""
    judged = quality.judged(table(spark, tables_dir, "documents"), trusted_documents(spark, tables_dir))
    return judged.select("doc_id", "lang", "_verdict.*")


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents labelled as being of good quality and not toxic."""
    return table(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers.

    The counts and ``base_sha256`` are of the spans that the fixed patterns find, ``spans`` lists all.
    """
    docs = table(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal_data.span_finder(docs)(docs["text"]).alias("found"))
    base = found.withColumn("base", F.filter("found", lambda s: s["base"]))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: str) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    return base.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("found").alias("spans"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each web page, with the texts of ``documents`` as known examples."""
    return page_language.identified(table(spark, tables_dir, "pages"), table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = table(spark, tables_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def vector_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of each vector to others of its label with a cosine of 0.98 or more, and the component that they form."""
    return vector_duplicates.near_duplicate_vectors(table(spark, tables_dir, "embeddings"), threshold=0.98)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language that hold together best."""
    return collocations.collocations(table(spark, tables_dir, "documents"), least=30, longest=4, top=2000)


def target_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twentieth of the documents that a resampling towards the texts of ``benchmark`` draws."""
    return target_sampling.ranked(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), percent=5)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its smallest document."""
    docs = table(spark, tables_dir, "documents")
    return near_duplicates.near_duplicates(docs, width=3, distance=3).withColumn("fingerprint", bits("fingerprint"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources have weights 5, 2, 1 in turn."""
    docs = table(spark, tables_dir, "documents")
    sized = stored(docs.select("doc_id", "source", source_mixing.word_count("text").alias("size")), "sizes")
    mix = source_mixing.mixed(sized, MIX_WEIGHTS, F.col("size"))
    return mix.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in a passage of an earlier one, and a digest of the rest."""
    left = repeated_passages.without_repeats(table(spark, tables_dir, "documents"), width=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document and digests of its ids and of the text they decode to."""
    found = bpe.encoded(table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"), decode=True)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far a document's fingerprint follows an edit of its last third, against an unrelated document.

    The last third of each text is replaced by the beginning of the next document in
    falling order of doc_id; the first follows the last.  Documents without a doc_id come last, those that share one in
    order of their texts.  ``near_count`` is the number of documents whose fingerprint is within three bits, itself included.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("place"), "doc_id", "text")
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranks = [k / parts for k in range(1, parts + 1)]
    ends = docs.agg(F.percentile_approx("place", ranks, 100 * parts), F.max("place")).first()
    ends = np.unique([*(ends[0] or []), ends[1] or 0])  # the largest place of every part

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sends each document to its part, and the first of a part also to the part before it."""
        for batch in batches:
            places = batch.column("place").to_numpy()
            part = np.searchsorted(ends, places)
            first = np.flatnonzero(ends[part] == places)
            row = np.concatenate([np.arange(len(places)), first])
            to = np.concatenate([part, (part[first] + 1) % len(ends)])
            guest = np.arange(len(row)) >= len(places)
            yield pa.RecordBatch.from_arrays([pa.array(to), pa.array(guest), *batch.take(pa.array(row)).columns], ["part", "guest", *batch.schema.names])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fingerprints rows in order; the last row of a batch waits for the next batch."""
        schema = None
        for piece in pieces(_with_next(batches)):
            schema = piece.schema
            texts, following = piece.column("text").to_pylist(), piece.column("next").to_pylist()
            edited = [text[: len(text) - len(text) // 3] + other[: len(text) // 3] for text, other in zip(texts, following)]
            prints = [document_fingerprints.fingerprints_of(x) for x in (piece.column("text"), pa.array(edited, pa.string()), piece.column("next"))]
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.array([len(x) for x in texts], pa.int64()),
                    pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
                    *(pa.array(x.view(np.int64)) for x in prints[:2]),
                    *(pa.array(document_fingerprints.likeness(prints[0], x)) for x in prints[1:]),
                ],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    dealt = docs.mapInArrow(deal, "part long, guest boolean, place long, doc_id long, text string")
    ordered = dealt.repartition("part").sortWithinPartitions("part", "guest", F.desc("place"), "text")
    result = "doc_id long, n_chars long, edited_sha256 string, fingerprint long, edited_fingerprint long, near_edited double, near_next double"
    found = stored(ordered.mapInArrow(edit, result), "edited")
    near = stored(document_fingerprints.within_radius(found, radius=3).select("fingerprint", F.col("near").alias("near_count")), "near")
    found, near = salt_join_sides(found, near, ["fingerprint"], "doc_id", "fingerprint")
    joined = found.join(near, ["fingerprint", "salt"])
    return joined.select(
        "doc_id", "n_chars", "edited_sha256", bits("fingerprint").alias("fingerprint"), bits("edited_fingerprint").alias("edited_fingerprint"),
        "near_edited", "near_next", "near_count",
    )


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``next``, the text of the following row, and leaves out guests, which are there to be followed to."""
    waiting = None
    for batch in batches:
        if waiting is not None:
            batch = pa.Table.from_batches([waiting, batch]).combine_chunks().to_batches()[0]
        if batch.num_rows > 1:
            ahead = batch.slice(0, batch.num_rows - 1)
            following = ahead.append_column("next", batch.column("text").slice(1))
            yield following.filter(pc.invert(ahead.column("guest")))
        waiting = batch.slice(batch.num_rows - 1) if batch.num_rows else None
