"""Near-duplicate documents by SimHash and an inverted index over the bytes of the fingerprint.

A fingerprint bit is set if it is set in more than half of the document's word
shingles, hashed with XXH64.  Two fingerprints that differ in at most three of
64 bits agree in at least five of their eight bytes.  The index holds, for each
fingerprint, the bytes at fixed groups of three positions, chosen so that any
five positions contain a group.  Pairs that meet are tallied by shared
positional bytes; those with fewer than five are dropped, the rest verified by
their bit distance.

A list for a single byte would hold 1/256 of all documents; a group of three
holds 1/2^24, so lists stay short as the corpus grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.graphs import components, meetings
from vellum.llm.texts import pieces, short_batches, stored

#: Bit values of each byte value: row b holds the eight bits of b, lowest first.
BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def votes(hashes: np.ndarray, text: np.ndarray, texts: int, weights: np.ndarray | None = None) -> np.ndarray:
    """For each text, the (weighted) number of hashes in which each of the 64 bits is set."""
    lanes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    counted = [np.bincount(text * 256 + lanes[:, k], weights, texts * 256).reshape(texts, 256) @ BITS for k in range(8)]
    return np.concatenate(counted, axis=1)


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of 64 bits, lowest first, as 64-bit integers."""
    return np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()


def simhashes(texts: pa.Array, width: int) -> np.ndarray:
    """The fingerprint of each text's shingles of ``width`` words, A to Z lower-cased; zero for texts without words."""
    digest, hashes, counts = partial(xxhash.xxh64_intdigest, seed=42), [], []
    for text in texts.cast(pa.binary()).to_pylist():
        words = (text or b"").lower().split()
        shingles = zip(*(words[k:] for k in range(width))) if len(words) > width else [words] * bool(words)
        counts.append(max(len(words) - width + 1, bool(words)))
        hashes.append(np.fromiter(map(digest, map(b" ".join, shingles)), np.uint64, counts[-1]))
    counts = np.array(counts)
    set_in = votes(np.concatenate(hashes), np.repeat(np.arange(len(counts)), counts), len(counts))
    return packed(2 * set_in > counts[:, None])


def fingerprints(docs: DataFrame, width: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (the 64 bits as a long) and ``text_hash`` of every document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            prints = simhashes(piece.column("text"), width).view(np.int64)
            yield pa.RecordBatch.from_arrays([piece.column("key"), pa.array(prints), piece.column("text_hash")], ["key", "fingerprint", "text_hash"])

    short_batches(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"), text_hash(text).alias("text_hash"))
    return rows.mapInArrow(run, "key long, fingerprint long, text_hash long").withColumnRenamed("key", key)


def text_hash(text: str) -> Column:
    """Tells apart the texts of rows with equal keys."""
    return F.xxhash64(F.col(text).cast("string"))


def shared_bytes(fingerprint: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many positional bytes each of ``others`` shares with ``fingerprint``."""
    return ((fingerprint ^ others).view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)


def spanning_links(prints: np.ndarray, distance: int) -> tuple[list[int], list[int]]:
    """Links that connect the fingerprints as all their qualifying pairs would, at most one per fingerprint.

    Grows each group from one fingerprint; a fingerprint already reached is not compared again.
    """
    parents, children, left = [], [], np.arange(len(prints))
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            others = prints[left]
            near = shared_bytes(prints[at], others) >= 8 - distance
            near &= np.bitwise_count(prints[at] ^ others) <= distance
            if near.any():
                reached = left[near].tolist()
                parents += [at] * len(reached)
                children += reached
                frontier += reached
                left = left[~near]
    return parents, children


def byte_groups(distance: int) -> list[tuple[int, ...]]:
    """Groups of byte positions of which any two fingerprints within ``distance`` bits share one whole.

    The eight positions are cut into halves; ``8 - distance`` shared positions put at least half of
    them, rounded up, into one half.
    """
    least = -(-(8 - distance) // 2)
    return [group for half in (range(4), range(4, 8)) for group in combinations(half, least)]


def _posting(group: tuple[int, ...], number: int) -> Column:
    """The number of the group and its bytes, as one integer."""
    value = F.lit(number).cast("long")
    for position in group:
        value = F.shiftleft(value, 8).bitwiseOR(F.shiftright("fingerprint", 8 * position).bitwiseAND(F.lit(255).cast("long")))
    return value


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (long) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``distance``
    (0 to 6) bits; ``component_id`` is the smallest key reachable over links, itself
    included.  Documents with equal fingerprints enter the index once.  Null and
    empty texts have fingerprint zero and are linked like any other.  Repeated keys
    give repeated rows; rows with a null key take part as the smallest key of their
    fingerprint does and keep their null key.  An empty table gives no rows.
    """
    return _grouped(docs, width, distance, key, text).drop("text_hash")


def _grouped(docs: DataFrame, width: int, distance: int, key: str, text: str) -> DataFrame:
    """The rows of :func:`near_duplicates` with the ``text_hash`` of each."""
    prints = stored(fingerprints(docs, width, key, text), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min(key).alias("item")).where("item IS NOT NULL")
    postings = classes.select(
        F.explode(F.array(*[_posting(group, number) for number, group in enumerate(byte_groups(distance), 1)])).alias("bucket"),
        "item",
        "fingerprint",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("items")
            ends = np.cumsum(lists.value_lengths().to_numpy())
            flat = lists.flatten()
            items, values = flat.field("item").to_numpy(), flat.field("fingerprint").to_numpy().view(np.uint64)
            a, b = [], []
            for start, end in zip([0, *ends[:-1]], ends):
                parents, children = spanning_links(values[start:end], distance)
                a.append(items[start:end][parents])
                b.append(items[start:end][children])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in (a, b)], ["a", "b"])

    groups = components(meetings(postings).select("items").mapInArrow(run, "a long, b long"))
    roots = classes.join(groups, "item", "left").select("fingerprint", F.coalesce("component", "item").alias("component_id"))
    return prints.join(roots, "fingerprint", "left").select(key, "fingerprint", "component_id", "text_hash")


def without_near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the smallest key of each group, all columns as they were; rows with a null key stay.

    Rows with equal keys and different texts are judged each by its own text.
    """
    found = _grouped(docs, width, distance, key, text)
    copies = found.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("_copy"), F.col("text_hash").alias("_hash")).distinct()
    return docs.join(copies, (docs[key] == copies["_copy"]) & (text_hash(text) == copies["_hash"]), "left_anti")
