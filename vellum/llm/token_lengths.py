"""Token counts of a corpus for every context limit, from one exact histogram of document lengths.

Documents are counted by their encoded length.  From sums over the longer and the shorter
documents follow, for every length as a context limit, how many tokens stay when longer documents are cut,
how many documents fit whole, and every quantile of the lengths.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.bpe import SPACE
from vellum.llm.texts import pieces

#: How the vocabularies' texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Lengths are summed in blocks of so many first, then over the blocks.
BLOCK = 1024

#: White space too long for the library's pattern; it is one piece, without its last character if a word follows.
LONG_SPACE = re.compile(f"[{SPACE}]{{10000,}}(?=[{SPACE}]|$)")

_encodings: dict[tuple[int, str], tiktoken.Encoding] = {}


def encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file's content, kept between the tasks of a Python worker."""
    key = hash(ranks), pattern  # bytes remember their hash
    if key not in _encodings:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _encodings[key] = tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=table, special_tokens={})
    return _encodings[key]


def token_count(ranks: bytes, text: str) -> int:
    """The number of tokens of a text."""
    known = encoding(ranks)
    if len(text) < 10_000:
        return len(known.encode_ordinary(text))
    total = at = 0
    for found in LONG_SPACE.finditer(text):
        total += len(known.encode_ordinary(text[at : found.start()])) + len(encoding(ranks, "(?s).+").encode_ordinary(found[0]))
        at = found.end()
    return total + len(known.encode_ordinary(text[at:]))


def length_histogram(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """The number of documents of each encoded length: ``length``, ``documents``.

    ``rank_file`` is a vocabulary of byte pairs in tiktoken's format.  Whole texts are encoded; a null or empty text has length
    zero.  Every row counts, repeated ones too.  An empty table gives no rows.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # one file of a fixed size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=16 << 20):
            lengths = [token_count(ranks.value, text or "") for text in piece.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(lengths, return_counts=True)], ["length", "documents"])

    found = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "length long, documents long")
    return found.groupBy("length").agg(F.sum("documents").alias("documents"))


def by_limit(histogram: DataFrame) -> DataFrame:
    """For every length that occurs, the corpus as it is under that context limit; one row for each length.

    ``documents`` have exactly this length, ``fitting`` at most this length and ``longer`` more;
    ``fitting_tokens`` are the tokens of those that fit, ``kept_tokens`` all tokens that stay if
    longer documents are cut at this length.  ``quantile`` is the share of
    documents that fit.
    """
    sums = histogram.select("length", "documents", (F.col("length") * F.col("documents")).alias("tokens"), F.floor(F.col("length") / BLOCK).alias("block"))
    blocks = sums.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(before), F.lit(0)).alias("documents_before"),
        F.coalesce(F.sum("t").over(before), F.lit(0)).alias("tokens_before"),
        F.sum("d").over(every).alias("all_documents"),
    )
    upto = Window.partitionBy("block").orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = sums.join(blocks, "block").select(
        "length", "documents", "all_documents",
        (F.col("documents_before") + F.sum("documents").over(upto)).alias("fitting"),
        (F.col("tokens_before") + F.sum("tokens").over(upto)).alias("fitting_tokens"),
    )
    longer = F.col("all_documents") - F.col("fitting")
    return summed.select(
        "length", "documents", "fitting", "fitting_tokens", longer.alias("longer"),
        (F.col("fitting_tokens") + F.col("length") * longer).alias("kept_tokens"), (F.col("fitting") / F.col("all_documents")).alias("quantile"),
    )


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """The same totals for given context limits, whether or not a document has that length: ``limit``, ``fitting``, ``kept_tokens``."""
    each = histogram.select(F.explode(F.array(*[F.lit(int(x)).cast("long") for x in limits])).alias("limit"), "length", "documents")
    return each.groupBy("limit").agg(
        F.sum(F.when(F.col("length") <= F.col("limit"), F.col("documents")).otherwise(0)).alias("fitting"),
        F.sum(F.least("length", "limit") * F.col("documents")).alias("kept_tokens"),
    )
