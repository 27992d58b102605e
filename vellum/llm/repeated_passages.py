"""Removing passages that already stand in an earlier document.

A window of consecutive words is removed if the same words also start in a document
with a smaller key.  Documents are gathered in units.  Each unit asks about its
distinct windows, by 64-bit hash and smallest key, packed into one row for each shard of
the hash range.  A shard finds the first document of every window and answers
each unit with the windows that stand earlier elsewhere.  Repeats within a unit are settled there, so a
passage that a third of all documents share is asked about once a unit, not once a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.texts import pieces, span_hashes, utf8, word_spans

#: Text of one shard of the hash range; a shard is held by one task.
SHARD_BYTES = 16 << 20
#: Prefix sums give some words of 1024 bytes and more the same hash, so words from here on are hashed one by one.
LONG_WORD = 256


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    hashes = span_hashes(data, starts, ends)
    for k in np.flatnonzero(ends - starts >= LONG_WORD):
        hashes[k] = xxhash.xxh3_64_intdigest(data[starts[k] : ends[k]].tobytes())
    return hashes


def windows(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and text number of every window, and the word spans with their bounds by text."""
    data, offsets = utf8(texts)
    starts, ends, bounds = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    runs = np.maximum(np.diff(bounds) - width + 1, 0)
    text = np.repeat(np.arange(len(runs)), runs)
    first = bounds[text] + np.arange(len(text)) - (np.cumsum(runs) - runs)[text]
    return span_hashes(words, first, first + width), first, text, starts, ends, bounds


def firsts(hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in order, and the smallest key of each."""
    order = np.argsort(hashes, kind="stable")
    hashes, keys = hashes[order], keys[order]
    start = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, int)
    return hashes[start], np.minimum.reduceat(keys, start) if len(start) else keys[:0]


def questions(unit: int, hashes: np.ndarray, keys: np.ndarray, bits: int) -> pa.RecordBatch:
    """One row for each shard: its hashes, grouped by key, and the keys with their numbers of hashes.

    The first ``bits`` bits of a hash, 8 or more, name its shard, so only the other seven bytes are sent.
    """
    shard = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    order = np.lexsort((keys, shard))
    hashes, keys, shard = hashes[order], keys[order], shard[order]
    present, edges = np.unique(shard, return_index=True)
    rows = []
    for k, a, b in zip(present.tolist(), edges, [*edges[1:], len(shard)]):
        own, count = np.unique(keys[a:b], return_counts=True)
        rest = hashes[a:b].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7]
        rows.append((unit, k, rest.tobytes(), own.astype("<i8").tobytes(), count.astype("<u4").tobytes()))
    return pa.RecordBatch.from_arrays(
        [pa.array(x, kind) for x, kind in zip(list(zip(*rows)) or [()] * 5, QUESTION.types)], schema=QUESTION
    )


QUESTION = pa.schema({"unit": pa.int32(), "shard": pa.int32(), "hashes": pa.binary(), "keys": pa.binary(), "counts": pa.binary()})


def answered(table: pa.Table, bits: int) -> pa.Table:
    """For one shard: each unit's hashes that stand in a smaller document of another unit."""
    rests = [np.frombuffer(x.as_buffer(), np.uint8).reshape(-1, 7) for x in table.column("hashes")]
    hashes = np.zeros((sum(map(len, rests)), 8), np.uint8)
    np.concatenate(rests, out=hashes[:, :7])
    hashes = hashes.view("<u8").ravel()
    keys = np.concatenate([np.repeat(np.frombuffer(k.as_buffer(), "<i8"), np.frombuffer(n.as_buffer(), "<u4")) for k, n in zip(table.column("keys"), table.column("counts"))])
    units = np.repeat(table.column("unit").to_numpy(), [len(x) for x in rests])
    known, first = firsts(hashes, keys)
    earlier = first[np.searchsorted(known, hashes)] < keys
    units, hashes = units[earlier], hashes[earlier] | np.uint64(table.column("shard")[0].as_py() >> (bits - 8)) << np.uint64(56)
    order = np.argsort(units, kind="stable")
    own, start = np.unique(units[order], return_index=True)
    found = [x.astype("<u8").tobytes() for x in np.split(hashes[order], start[1:])] if len(own) else []
    return pa.table({"unit": pa.array(own, pa.int32()), "earlier": pa.array(found, pa.binary())})


def without_repeats(
    docs: DataFrame, width: int = 13, unit_bytes: int = 4 << 20, shard_bytes: int = SHARD_BYTES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: ``key``, ``n_words``, ``n_removed`` and ``kept``, the words that stay, joined by one space.

    Windows of ``width`` words are judged on the input, not on what is left.
    ``unit_bytes`` is the text that one task holds at a time, ``shard_bytes`` the text whose windows one
    task compares; neither changes the result.  A
    null or empty text has no words.  A window repeated within one document alone
    stays, and so do rows with equal keys as far as they repeat each other.
    Rows with a null key are compared with nothing and stay whole.  An empty table gives no rows.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    units = size // unit_bytes + 1
    bits = min(max(8, (size // shard_bytes).bit_length()), 31)
    unit = F.pmod(F.xxhash64("key", F.when(F.col("key").isNull(), F.col("text"))), F.lit(units)).cast("int")
    dealt = rows.withColumn("unit", unit).repartition("unit")

    def ask(table: pa.Table) -> pa.Table:
        table = table.filter(table.column("key").is_valid())
        hashes, keys = [], []
        for piece in pieces(table.to_batches()):
            found, _, of, *_ = windows(piece.column("text"), width)
            own = firsts(found, piece.column("key").to_numpy()[of])
            hashes.append(own[0])
            keys.append(own[1])
        if not hashes:
            return QUESTION.empty_table()
        return pa.Table.from_batches([questions(table.column("unit")[0].as_py(), *firsts(np.concatenate(hashes), np.concatenate(keys)), bits)])

    asked = dealt.groupBy("unit").applyInArrow(ask, "unit int, shard int, hashes binary, keys binary, counts binary")
    answers = asked.groupBy("shard").applyInArrow(lambda shard: answered(shard, bits), "unit int, earlier binary")

    def remove(docs: pa.Table, answers: pa.Table) -> Iterator[pa.Table] | pa.Table:
        earlier = np.sort(np.concatenate([np.zeros(0, "<u8"), *(np.frombuffer(x.as_buffer(), "<u8") for x in answers.column("earlier"))]))
        cut = list(pieces(docs.to_batches()))
        found = [windows(piece.column("text"), width) for piece in cut]
        keys = [piece.column("key").fill_null(0).to_numpy(zero_copy_only=False) for piece in cut]
        named = [piece.column("key").is_valid().to_numpy(zero_copy_only=False) for piece in cut]
        own = [firsts(w[0][n[w[2]]], k[w[2]][n[w[2]]]) for w, k, n in zip(found, keys, named)]
        known, first = firsts(*(np.concatenate(x) for x in zip(*own))) if own else (earlier[:0], earlier[:0])
        out = []
        for piece, (hashes, begin, of, starts, ends, bounds), key, name in zip(cut, found, keys, named):
            repeat = name[of]
            asked = hashes[repeat]
            repeat[repeat] = (first[np.searchsorted(known, asked)] < key[of][repeat]) | _among(earlier, asked)
            cover = np.zeros(len(starts) + 1, np.int64)
            cover[begin[repeat]] += 1
            cover[begin[repeat] + width] -= 1
            gone = np.cumsum(cover[:-1]) > 0
            data, _ = utf8(piece.column("text"))
            out.append(_kept(piece.column("key"), data.tobytes(), starts, ends, bounds, gone))
        return pa.Table.from_batches(out, RESULT)

    parted = dealt.groupBy("unit").cogroup(answers.groupBy("unit"))
    return parted.applyInArrow(remove, "key long, n_words long, n_removed long, kept string").withColumnRenamed("key", key)


RESULT = pa.schema({"key": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.string()})


def _among(known: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Which of the hashes are in an ordered array."""
    if not len(known):
        return np.zeros(len(asked), bool)
    return known[np.minimum(np.searchsorted(known, asked), len(known) - 1)] == asked


def _kept(key: pa.Array, data: bytes, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, gone: np.ndarray) -> pa.RecordBatch:
    removed = np.concatenate([[0], np.cumsum(gone)])[bounds]
    kept = []
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        words = data[starts[a] : ends[b - 1]].split() if a < b else []
        kept.append(b" ".join(compress(words, (~gone[a:b]).tolist())))
    columns = [key, pa.array(np.diff(bounds)), pa.array(np.diff(removed)), pa.array(kept, pa.binary()).cast(pa.string())]
    return pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, RESULT.types)], schema=RESULT)
