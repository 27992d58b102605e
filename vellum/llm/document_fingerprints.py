"""Document fingerprints by SimHash over weighted terms, and the search for close ones.

Every term (a run of ``width`` words) votes with its weight, its length in bytes, for
or against each of 64 bits, by the bits of its hash; the sign of the sum is the
bit.  Texts that share most of their terms differ in few bits.

To find all fingerprints within a Hamming radius, the 64 bits are cut into two
blocks more than the radius.  However the differing bits fall, two fingerprints within the radius
agree in at least two blocks.  There is one table for each choice of two blocks, with these moved to the front
as its key, and fingerprints are compared only where a key is equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.graphs import meetings
from vellum.llm.near_duplicates import packed, votes
from vellum.llm.texts import pieces, shingle_spans, span_hashes, utf8, word_spans


def fingerprints_of(texts: pa.Array, width: int = 2) -> np.ndarray:
    """The fingerprint of each text as an unsigned 64-bit integer; zero for texts without words."""
    data, offsets = utf8(texts)
    starts, ends, bounds = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    first, end, text = shingle_spans(bounds, width)
    weights = (ends[end - 1] - starts[first]).astype(np.float64)
    set_in = votes(span_hashes(words, first, end), text, len(texts), weights)
    total = np.bincount(text, weights, len(texts))
    return packed(2 * set_in > total[:, None])


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal bits."""
    return 1 - np.bitwise_count(a ^ b) / 64


def fingerprints(docs: DataFrame, width: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (a long) of every whole text; null counts as empty, and an empty table gives no rows.

    Equal texts have equal fingerprints; repeated or null keys stay as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = pa.array(fingerprints_of(piece.column("text"), width).view(np.int64))
            yield pa.RecordBatch.from_arrays([piece.column("key"), found], ["key", "fingerprint"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {dict(rows.dtypes)['key']}, fingerprint long").withColumnRenamed("key", key)


def block_masks(radius: int) -> list[int]:
    """The two kept blocks of every permuted table, as masks of 64 bits."""
    edges = np.linspace(0, 64, radius + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def within_radius(prints: DataFrame, radius: int = 3) -> DataFrame:
    """How many rows of ``prints`` lie within ``radius`` bits (0 to 20) of each distinct ``fingerprint``, itself included.

    Returns ``fingerprint`` and ``near``.  Equal fingerprints are compared once and counted as often
    as they occur.  Pairs are counted where they meet, in the first table in which their keys agree,
    and are never listed.  Rows with a null fingerprint take no part.
    """
    masks = [mask - (mask >> 63 << 64) for mask in block_masks(radius)]
    classes = prints.where("fingerprint IS NOT NULL").groupBy("fingerprint").agg(F.count("*").alias("n"))
    keys = [F.struct(F.lit(k).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key")) for k, mask in enumerate(masks)]
    postings = classes.select(F.explode(F.array(*keys)).alias("bucket"), "fingerprint", "n").withColumn("t", F.col("bucket.t"))
    earlier = [np.array(masks[:k], np.int64) for k in range(len(masks))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, counts = [], []
            for low, high, items in zip(*(batch.column(c) for c in ("low", "high", "items"))):
                part, table, value, n = (items.values.field(c).to_numpy() for c in ("part", "t", "fingerprint", "n"))
                near = np.zeros(len(value), np.int64)
                for at in range(len(value)):
                    differ = value[at] ^ value
                    met = np.bitwise_count(differ.view(np.uint64)) <= radius
                    met &= part != part[at] if low != high else differ != 0
                    found = np.flatnonzero(met)
                    first = ((differ[found, None] & earlier[table[0]]) != 0).all(axis=1)
                    near[at] = n[found[first]].sum()
                prints.append(value[near > 0])
                counts.append(near[near > 0])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (prints, counts)], ["fingerprint", "near"])

    met = meetings(postings).mapInArrow(run, "fingerprint long, near long")
    return met.union(classes).groupBy("fingerprint").agg(F.sum("near").alias("near"))
