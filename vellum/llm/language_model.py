"""Interpolated modified Kneser-Ney model over short runs of characters.

Bytes fall into a fixed number of classes, so the counts of all runs fill an
array of a fixed size, however much text they come from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.texts import pieces, utf8

CLASSES = 48
ORDER = 4


def byte_classes() -> np.ndarray:
    """a to z by letter; capitals, digits and white space one class each; 6 classes of signs and 13 of other bytes."""
    classes = np.array([29 + b % 6 if b < 128 else 35 + b % 13 for b in range(256)], np.int32)
    classes[ord("a") : ord("z") + 1] = np.arange(26)
    classes[ord("A") : ord("Z") + 1] = 26
    classes[ord("0") : ord("9") + 1] = 27
    classes[[*range(9, 14), 32]] = 28
    return classes


def runs(texts: pa.Array, order: int = ORDER, classes: np.ndarray | None = None, base: int = CLASSES) -> tuple[np.ndarray, np.ndarray]:
    """The number of every run of ``order`` bytes within one text, and for each text how many runs come before it.

    ``classes`` gives the class, below ``base``, of each of the 256 bytes.
    """
    kind = np.int32 if base**order < 1 << 31 else np.int64
    data, offsets = utf8(texts)
    if len(data) < order:
        return np.zeros(0, kind), np.zeros(len(offsets), np.int64)
    classes = (byte_classes() if classes is None else classes)[data]
    codes = np.zeros(len(data) - order + 1, kind)
    for k in range(order):
        codes *= base
        codes += classes[k : k + len(codes)]
    lengths = np.diff(offsets)
    text = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    inside = text[: len(codes)] == text[order - 1 :]
    return codes[inside], np.concatenate([[0], np.cumsum(np.maximum(lengths - order + 1, 0))])


def run_counts(texts: DataFrame, group: str = "group", order: int = ORDER) -> DataFrame:
    """How often each run occurs in the texts of each group: ``group``, ``run``, ``n``.  Counted within tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=4 << 20):
            groups = piece.column("group").dictionary_encode()
            for k, name in enumerate(groups.dictionary):
                counts = np.bincount(runs(piece.column("text").filter(pc.equal(groups.indices, k)), order)[0])
                found = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.repeat(name, len(found)), pa.array(found.astype(np.int32)), pa.array(counts[found])], ["group", "run", "n"])

    rows = texts.select(F.col(group).cast("string").alias("group"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, "group string, run int, n long").groupBy("group", "run").agg(F.sum("n").alias("n"))


def discounts(rare: list[int]) -> np.ndarray:
    """What to take from the counts 0, 1, 2 and above, by how many runs were seen once, twice, three and four times."""
    once, twice, thrice, fourth = (max(int(k), 1) for k in rare)
    share = once / (once + 2 * twice)
    taken = [0, 1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * fourth / thrice]
    return np.clip(taken, [0, 0.1, 0.1, 0.1], [0, 0.9, 1.9, 2.9])


def probabilities(counts: np.ndarray) -> np.ndarray:
    """Probability of the last class of each run after the others; ``counts`` has one axis for each position.

    Each order takes a discount from its counts, by whether a run was seen once,
    twice or more often, and shares it out by the next lower order, which counts in how
    many different contexts a run occurs.
    """
    lower = probabilities(np.count_nonzero(counts, axis=0)) if counts.ndim > 1 else 1 / len(counts)
    taken = discounts([np.count_nonzero(counts == k) for k in range(1, 5)])
    left = counts - taken[np.minimum(counts, 3)]
    total = counts.sum(axis=-1, keepdims=True)
    freed = total - left.sum(axis=-1, keepdims=True)
    return np.where(total > 0, left + freed * lower, lower) / np.maximum(total, 1)
