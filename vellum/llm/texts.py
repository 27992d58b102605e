"""Texts as arrays: helpers for tasks that work on whole Arrow batches of documents.

A word is a run of characters other than space and the control characters
0x09 to 0x0D.  All functions keep whole texts; batches are cut between texts
only, so memory is bounded by a few megabytes of text or by one longer text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from vellum.session import work_dir

#: The word pattern for regular expressions, in Spark and in Python.
WORD = r"[^\x20\x09-\x0D]+"

_IS_WHITE = np.zeros(256, bool)
_IS_WHITE[[9, 10, 11, 12, 13, 32]] = True

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet below the shared checkpoint folder and continues from the written table.

    The copy survives lost executors, and what was computed for it is not computed again.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Lets an Arrow batch hold at most ``rows`` rows in this session, as texts are long rows; a smaller setting stays."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts batches into pieces of about ``limit`` bytes of text; a longer text is a piece of its own."""
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts of a column end to end as bytes, and the offsets where they begin and end; null is an empty text."""
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return content, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _IS_WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the number of words before it (with the total last).

    ``between`` tells for each of the 256 bytes whether it stands between words.
    """
    word = ~between[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner] = word[inner]
    last[inner - 1] = word[inner - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _cached_powers(factor: int, n: int) -> np.ndarray:
    powers = np.full(n, factor, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers, out=powers)


def _powers(factor: int, n: int) -> np.ndarray:
    usual = 1 << 22
    return _cached_powers(factor, usual)[:n] if n <= usual else _cached_powers.__wrapped__(factor, n)


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every bit depends on every input bit (the MurmurHash3 finalizer)."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``; equal contents hash alike wherever they stand.

    Polynomial hashes by prefix sums, so overlapping spans cost no more than separate ones.
    """
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers(_FACTOR, len(values) + 1)[:-1], out=sums[1:])
    return scrambled((sums[ends] - sums[starts]) * _powers(_INVERSE, len(values) + 1)[starts])


def shingle_spans(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end word and text number of each run of ``width`` words within one text.

    A text of fewer words gives one run of all its words; a text without words gives none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), runs)
    first = bounds[text] + np.arange(len(text)) - (np.cumsum(runs) - runs)[text]
    return first, np.minimum(first + width, bounds[text + 1]), text
