"""Drawing the documents that are most like a target collection, by importance resampling of word features.

A document's features are its runs of one to three words, hashed into buckets by CRC-32.
A bucket that is more frequent in the target than in the documents adds to a document's weight, a less
frequent one takes from it.  The weight plus Gumbel noise, drawn from the key, ranks the
documents; taking the highest is sampling without replacement in proportion to the weights.

CRC-32 is linear: the checksum of a run is the exclusive or of what each byte gives by
its value and its distance from the end, and of a constant for the length.  Both stand in
tables, so the checksums of all runs of a batch are gathered and reduced at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.indexing import dense_index
from vellum.llm.texts import pieces, short_batches, stored, utf8, word_spans

BUCKETS = 10_000
#: A feature has at most so many words.
LONGEST = 3
#: Longer runs than so many bytes are folded in blocks of this size.
WIDTH = 128
#: So many bytes of runs are gathered at once.
GATHERED = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Everything that is no ASCII letter or digit, nor part of another character, stands between words.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What each byte adds to a checksum, by the number of bytes after it; and the constant of each length up to :data:`WIDTH`."""
    constants = np.array([crc32(bytes(n)) for n in range(WIDTH + 1)], np.uint32)
    parts = np.array([[crc32(bytes([b]) + bytes(after)) for b in range(256)] for after in range(WIDTH)], np.uint32)
    return parts ^ constants[1:, None], constants


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each ``data[start:end]``; no run is empty, and runs may overlap."""
    parts, constants = _tables()
    sizes = ends - starts
    out = np.zeros(len(starts), np.uint32)
    short = np.flatnonzero(sizes <= WIDTH)
    total = np.cumsum(sizes[short])
    done = 0
    while done < len(short):
        stop = max(done + 1, int(np.searchsorted(total, (total[done - 1] if done else 0) + GATHERED, "right")))
        some = short[done:stop]
        size = sizes[some]
        after = np.cumsum(size)
        flat = np.arange(after[-1])
        distance = np.repeat(after - 1, size) - flat
        values = data[np.repeat(ends[some] - 1, size) - distance]
        out[some] = np.bitwise_xor.reduceat(parts.ravel()[distance * 256 + values], after - size) ^ constants[size]
        done = stop
    long = np.flatnonzero(sizes > WIDTH)
    for done in range(0, len(long), 4096):
        some = long[done : done + 4096]
        out[some] = _folded(data, starts[some], ends[some], parts)
    return out


def _folded(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Checksums of long runs: the state after one block enters the first four bytes of the next."""
    blocks = -(-(ends - starts) // WIDTH)
    state = np.zeros(len(starts), np.uint32)
    after = np.arange(WIDTH - 1, -1, -1)
    for left in range(int(blocks.max()), 0, -1):
        now = np.flatnonzero(blocks >= left)
        at = (ends[now] - (left - 1) * WIDTH)[:, None] - 1 - after
        values = np.where(at >= starts[now, None], data[np.maximum(at, 0)], 0)  # zeros before a run add nothing
        found = np.bitwise_xor.reduce(parts[after, values], axis=1)
        for k in range(4):
            found ^= parts[WIDTH - 1 - k][state[now] >> np.uint32(8 * k) & np.uint32(255)]
        state[now] = found
    lengths, which = np.unique(ends - starts, return_inverse=True)
    return state ^ np.array([crc32(bytes(int(n))) for n in lengths], np.uint32)[which]


def feature_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and the text number of every feature, and the number of words of each text.

    Words are runs of ASCII letters and digits (A to Z lower-cased) and of other characters than ASCII.
    """
    data, offsets = utf8(texts)
    starts, ends, bounds = word_spans(data, offsets, _BETWEEN)
    size = ends - starts
    words = np.diff(bounds)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), words
    # The words again with one space after each, so that every feature is one run of bytes.
    ends = np.cumsum(size + 1) - 1
    starts = ends - size
    joined = np.full(ends[-1] + 1, 32, np.uint8)
    inside = np.ones(len(joined), bool)
    inside[ends] = False
    joined[inside] = _LOWER[data[~_BETWEEN[data]]]
    text = np.repeat(np.arange(len(words)), words)
    found, owner = [], []
    for length in range(1, LONGEST + 1):
        first = np.arange(max(len(starts) - length + 1, 0))
        first = first[text[first] == text[first + length - 1]]
        found.append(checksums(joined, starts[first], ends[first + length - 1]) % buckets)
        owner.append(text[first])
    return np.concatenate(found).astype(np.int64), np.concatenate(owner), words


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """How many features of all texts fall into each bucket: ``bucket``, ``n``.  Every task adds up its own first."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for piece in pieces(batches):
            total += np.bincount(feature_buckets(piece.column("text"), buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], ["bucket", "n"])

    short_batches(docs.sparkSession)
    counted = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "bucket int, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target, one added to every count."""
    share = (target + 1.0) * float(raw.sum() + len(raw)) / ((raw + 1.0) * float(target.sum() + len(target)))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def weighted(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """``key``, ``n_words``, ``n_features`` and ``weight`` of every document.

    ``target`` has a ``text`` column of the same name.  A text without words, a null one too, has weight 0.
    Repeated rows and null keys stay as they are, and an empty table gives no rows.
    """

    def counts(of: DataFrame) -> np.ndarray:
        found = bucket_counts(of, text, buckets).toArrow()  # one row for each bucket at most
        out = np.zeros(buckets, np.int64)
        out[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
        return out

    gain = docs.sparkSession.sparkContext.broadcast(gains(counts(docs), counts(target)))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            bucket, owner, words = feature_buckets(piece.column("text"), buckets)
            features = np.bincount(owner, minlength=len(words))
            weight = np.bincount(owner, gain.value[bucket], len(words)).astype(np.int64)
            columns = [piece.column("key"), *(pa.array(x.astype(np.int64)) for x in (words, features, weight))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    found = rows.mapInArrow(weigh, f"key {dict(rows.dtypes)['key']}, n_words long, n_features long, weight long")
    return found.withColumnRenamed("key", key)


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the key."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    drawn = F.conv(F.substring(digits, 1, 8), 16, 10).cast("long")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + F.lit(0.5)) / F.lit(4294967296.0))))


def ranked(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Draws ``percent`` of the documents with at least ``least_words`` words: ``key``, ``n_features``, ``weight``, ``score``, ``rank``.

    Every document has a row.  ``rank`` counts the drawn ones from 1, by falling ``score`` and then by key (null
    last); it is null for the others.  Rows are ranked in sorted ranges, not in one task.
    """
    scored = weighted(docs, target, key, text).withColumn("score", F.col("weight") + noise(F.col(key), seed))
    scored = stored(scored.withColumn("_short", F.col("n_words") < least_words), "weights")
    drawn = scored.where("NOT _short").count() * percent // 100
    order = [F.col("_short"), F.desc("score"), F.col(key).asc_nulls_last()]
    placed = dense_index(scored, order, "_place")
    return placed.select(key, "n_features", "weight", "score", F.when(F.col("_place") < drawn, F.col("_place") + 1).alias("rank"))
