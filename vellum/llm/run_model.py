"""Interpolated modified Kneser-Ney model over runs of five bytes, whose counts stay in a table.

The counts of trusted text grow with it, so they are never sent anywhere whole.
Texts are dealt into units.  Each unit asks for the runs that it holds, once each;
shards of the count table answer with probabilities, and the unit adds them up by text.
A run's shard follows from the two bytes before its last one, so a shard also holds
every shorter run and every context that the probability falls back on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.language_model import discounts, probabilities, runs
from vellum.llm.texts import pieces, stored

ORDER = 5
#: Runs of up to so many bytes have at most 65,536 probabilities, which go to every task.
SHORT = 2
#: A prime number, so that the two bytes that tell a run's shard spread evenly.
SHARDS = 61
#: So many units share one copy of a shard's counts, and one task answers them.
TOGETHER = 250


def alike() -> np.ndarray:
    """Bytes as the model sees them: capitals, digits and white space are one byte each, all others stay."""
    seen = np.arange(256)
    seen[ord("A") : ord("Z") + 1] = ord("A")
    seen[ord("0") : ord("9") + 1] = ord("0")
    seen[9:14] = ord(" ")
    return seen


def byte_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every run as a number of five base-256 digits, and for each text how many runs come before it."""
    return runs(texts, ORDER, alike(), 256)


def _shard(run):
    """The shard of runs, given as numbers or as a column, by the two bytes before the last one."""
    if isinstance(run, np.ndarray):
        return run // 256 % 65536 % SHARDS
    return (F.shiftright(run, 8).bitwiseAND(65535) % SHARDS).cast("int")


def packed(found: np.ndarray) -> bytes:
    """Runs in ascending order as five rows of bytes, the last byte's first; the other rows hardly change and compress well."""
    return found.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :ORDER].T.tobytes()


def unpacked(data: bytes | pa.Buffer) -> np.ndarray:
    rows = np.frombuffer(data, np.uint8).reshape(ORDER, -1)
    found = np.zeros((rows.shape[1], 8), np.uint8)
    found[:, :ORDER] = rows.T
    return found.view("<i8").ravel()


def _held(docs: pa.Table, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Every run of the texts once, by shard and then in ascending order, and the shards."""
    found = [np.unique(byte_runs(piece.column(text))[0]) for piece in pieces(docs.to_batches(), text)]
    held = np.unique(np.concatenate([np.zeros(0, np.int64), *found]))
    shards = _shard(held)
    order = np.argsort(shards, kind="stable")
    return held[order], shards[order]


def run_table(texts: DataFrame) -> DataFrame:
    """``run`` and how often it occurs (``n``) in the column ``text``.  Counted within tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found, n = np.unique(byte_runs(piece.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["run", "n"])

    return texts.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


class RunModel:
    """The model of the trusted column ``text`` of ``texts``; without text, all bytes are equally likely."""

    def __init__(self, texts: DataFrame):
        self.counts = stored(run_table(texts), "run-counts")
        tables = {ORDER: self.counts}
        for order in range(ORDER - 1, SHORT - 1, -1):
            shorter = F.col("run").bitwiseAND(F.lit(256**order - 1)).alias("run")
            tables[order] = tables[order + 1].groupBy(shorter).agg(F.count("*").alias("n"))
        rare = [F.count_if(F.col("n") == k).alias(f"n{k}") for k in range(1, 5)]
        tallies = reduce(DataFrame.union, [t.agg(F.lit(order).alias("order"), *rare) for order, t in tables.items() if order > SHORT])
        #: What each order takes from the counts 0, 1, 2 and above.
        self.discounts = {r.order: discounts(list(r)[1:]) for r in tallies.collect()}
        known = tables[SHORT].toArrow()
        short = np.zeros(256**SHORT, np.int64)
        short[known.column("run").to_numpy()] = known.column("n").to_numpy()
        self.short = probabilities(short.reshape((256,) * SHORT)).ravel()

    def surprise(self, docs: DataFrame, text: str, unit_bytes: int = 8 << 20) -> DataFrame:
        """Adds ``runs``, the number of runs scored, and ``total``, their negative log probability, to every row.

        ``unit_bytes`` is the text that one task holds at a time; it doesn't change the result.
        """
        size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
        unit = F.pmod(F.xxhash64(*[c for c, kind in docs.dtypes if kind in ("bigint", "int", "string")]), F.lit(size // unit_bytes + 1))
        dealt = docs.withColumn("unit", unit).repartition("unit")
        own, short = self.discounts, self.short

        def ask(docs: pa.Table) -> pa.Table:
            asked, shards = _held(docs, text)
            names, start = np.unique(shards, return_index=True)
            parts = [packed(x) for x in np.split(asked, start[1:])] if len(names) else []
            units = pa.repeat(docs.column("unit")[0].as_py(), len(names))
            return pa.table({"unit": units, "shard": pa.array(names, pa.int32()), "asked": pa.array(parts, pa.binary())})

        def answer(asked: pa.Table, counts: pa.Table) -> pa.Table:
            questions = [unpacked(x.as_buffer()) for x in asked.column("asked")]
            every, at = np.unique(np.concatenate([np.zeros(0, np.int64), *questions]), return_inverse=True)
            order = np.argsort(counts.column("run").to_numpy())
            found = interpolated(every, counts.column("run").to_numpy()[order], counts.column("n").to_numpy()[order], own, short)
            logs = np.split(-np.log(found).astype(np.float32)[at], np.cumsum([len(q) for q in questions])[:-1]) if questions else []
            return pa.table({"unit": asked.column("unit"), "shard": asked.column("shard"), "logs": pa.array([x.tobytes() for x in logs], pa.binary())})

        def add_up(docs: pa.Table, answers: pa.Table) -> pa.Table:
            # The answers come without the runs, which the unit knows: in the order of shards they fit each other.
            known, _ = _held(docs, text)
            answers = answers.sort_by("shard")
            logs = np.concatenate([np.zeros(0, np.float32), *(np.frombuffer(x.as_buffer(), np.float32) for x in answers.column("logs"))])
            order = np.argsort(known)
            known, logs = known[order], logs[order]
            n, total = [np.zeros(0, np.int64)], [np.zeros(0)]
            for piece in pieces(docs.to_batches(), text):
                codes, bounds = byte_runs(piece.column(text))
                sums = np.concatenate([[0.0], np.cumsum(logs[np.searchsorted(known, codes)], dtype=np.float64)])[bounds]
                n.append(np.diff(bounds))
                total.append(np.diff(sums))
            scored = docs.drop_columns(["unit"]).append_column("runs", pa.array(np.concatenate(n)))
            return scored.append_column("total", pa.array(np.concatenate(total)))

        together = F.floor(F.col("unit") / TOGETHER).alias("units")
        asked = dealt.groupBy("unit").applyInArrow(ask, "unit long, shard int, asked binary").select("*", together)
        copies = F.explode(F.sequence(*(F.lit(k).cast("long") for k in (0, size // unit_bytes // TOGETHER)))).alias("units")
        counts = self.counts.select("run", "n", _shard(F.col("run")).alias("shard"), copies)
        answers = asked.groupBy("shard", "units").cogroup(counts.groupBy("shard", "units")).applyInArrow(answer, "unit long, shard int, logs binary")
        result = docs.withColumns({"runs": F.lit(0).cast("long"), "total": F.lit(0.0)}).schema
        return dealt.groupBy("unit").cogroup(answers.groupBy("unit")).applyInArrow(add_up, result)


def interpolated(asked: np.ndarray, runs: np.ndarray, n: np.ndarray, own: dict[int, np.ndarray], short: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Probability of the last byte of each run in ``asked`` after the others.

    ``runs`` are the counted runs in ascending order and ``n`` their counts, ``own`` the discounts by order and ``short``
    the probabilities of the shortest runs.
    """
    if order == SHORT:
        return short[asked]
    base = 256 ** (order - 1)
    fewer, at = np.unique(asked % base, return_inverse=True)
    lower = interpolated(fewer, *np.unique(runs % base, return_counts=True), own, short, order - 1)[at]
    if not len(runs):
        return lower
    taken = own[order][np.minimum(n, 3)]
    contexts, start = np.unique(runs // 256, return_index=True)
    total = _found(contexts, np.add.reduceat(n, start), asked // 256)
    freed = _found(contexts, np.add.reduceat(taken, start), asked // 256)
    left = _found(runs, n - taken, asked)
    return np.where(total > 0, left + freed * lower, lower) / np.maximum(total, 1)


def _found(keys: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """The value of each asked key, 0 for unknown ones; ``keys`` ascend."""
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[at] == asked, values[at], 0)
