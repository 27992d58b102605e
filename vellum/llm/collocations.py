"""Phrases whose words stand together far more often than apart, by set-oriented relational mining.

A relation holds every occurrence of the phrases of one length, sorted by piece of text and position.  Joined
with itself on the next position of the same piece it gives the phrases that are one word longer.
These are grouped and counted, and only occurrences of frequent groups enter the next
relation, as no phrase is more frequent than a part of it.

Pieces of text are never split, so the join needs no shuffle: it runs within
blocks of some megabytes of text, each stored as one array in sorted order.  Counting and keeping frequent groups
are grouping and joining of Spark, on one row for each phrase of a block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.texts import pieces, short_batches, stored

#: Bytes of text in a block, about.
BLOCK = 4 << 20
#: Up to so many frequent groups are sent to every executor to pick their occurrences; more are joined by shuffling.
SENT = 1 << 20

#: A to Z lower-cased, every sign that ends a piece a line feed, and a tab a space.
_FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
_NO_WORD = np.isin(np.arange(256), [10, 32])


def _rows(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def _relation(block: int, places: np.ndarray, **groups: pa.Array) -> Iterator[pa.RecordBatch]:
    """A block of a relation: one row with the group number at each place (-1 for none), then one row per group."""
    size = len(groups["n"])
    nothing = {name: pa.nulls(1, column.type) for name, column in groups.items()}
    yield _rows(block=pa.array([block]), places=pa.array([places.astype("<i4").tobytes()]), number=pa.nulls(1, pa.int32()), **nothing)
    for start in range(0, size, 1 << 16):
        some = {name: column.slice(start, 1 << 16) for name, column in groups.items()}
        held = len(some["n"])
        numbers = pa.array(np.arange(start, start + held, dtype=np.int32))
        yield _rows(block=pa.repeat(block, held), places=pa.nulls(held, pa.binary()), number=numbers, **some)


class _Words:
    """The words of a block in order, numbered by language and word."""

    def __init__(self) -> None:
        number = count()
        self.known: dict[str, dict[bytes, int]] = defaultdict(lambda: defaultdict(number.__next__))
        self.places: list[np.ndarray] = []
        self.size = 0

    def add(self, lang: str, texts: list[bytes]) -> None:
        text = b"\n".join(texts).translate(_FOLDED)
        data = np.frombuffer(text, np.uint8)
        words = text.split()
        codes = np.fromiter(map(self.known[lang].__getitem__, words), np.int32, len(words))
        apart = _NO_WORD[data]
        first = np.flatnonzero(~apart & np.concatenate([[True], apart[:-1]]))
        piece = np.cumsum(data == 10)[first]
        self.places += [np.insert(codes, np.flatnonzero(np.diff(piece)) + 1, -1), np.array([-1], np.int32)]
        self.size += len(text)

    def rows(self, block: int) -> Iterator[pa.RecordBatch]:
        places = np.concatenate(self.places)
        number = np.concatenate([np.fromiter(own.values(), np.int64, len(own)) for own in self.known.values()])
        order = pa.array(np.argsort(number))
        lang = pa.array([lang for lang, own in self.known.items() for _ in own], pa.string())
        word = pa.array([word for own in self.known.values() for word in own], pa.binary()).cast(pa.string())
        held = pa.array(np.bincount(places[places >= 0], minlength=len(number)).astype(np.int64))
        yield from _relation(block, places, lang=lang.take(order), word=word.take(order), n=held)


def _words(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The relation of single words, in blocks of whole texts of about ``size`` bytes."""
    block, words = TaskContext.get().partitionId() << 32, _Words()
    for piece in pieces(batches):
        langs = piece.column("lang").dictionary_encode()
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            own = piece.column("text").filter(pc.equal(langs.indices, k))
            words.add(lang, own.cast(pa.binary()).to_pylist())
        if words.size >= size:
            yield from words.rows(block)
            block, words = block + 1, _Words()
    if words.size:
        yield from words.rows(block)


def _longer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins each block of frequent occurrences with itself on the next position."""
    for batch in batches:
        for row in range(batch.num_rows):
            places = np.frombuffer(batch.column("places")[row].as_buffer(), "<i4")
            kept = batch.column("kept")[row].values
            names = np.full(max(int(places.max(initial=0)), 0) + 2, -1)  # the last one stands for no group
            names[kept.field("number").to_numpy()] = kept.field("id").to_numpy()
            left, right = places[:-1], places[1:]
            met = np.flatnonzero((names[left] >= 0) & (names[right] >= 0))
            pairs, group, held = np.unique(left[met].astype(np.int64) << 32 | right[met], return_inverse=True, return_counts=True)
            longer = np.full(len(left), -1, np.int32)
            longer[met] = group
            ends = {"left": names[pairs >> 32], "right": names[pairs & 0xFFFFFFFF], "n": held.astype(np.int64)}
            yield from _relation(batch.column("block")[row].as_py(), longer, **{name: pa.array(x) for name, x in ends.items()})


def _frequent(relation: DataFrame, keys: list[str], least: int) -> DataFrame:
    """Groups with at least ``least`` occurrences: the keys and ``f``."""
    return relation.where("places IS NULL").groupBy(*keys).agg(F.sum("n").alias("f")).where(F.col("f") >= least)


def _kept(relation: DataFrame, frequent: DataFrame, keys: list[str]) -> DataFrame:
    """The blocks of a relation with the numbers of their frequent groups and the ids of these: ``block``, ``places``, ``kept``."""
    names = frequent.select(*keys, "id")
    if names.count() <= SENT:
        names = F.broadcast(names)
    groups = relation.where("places IS NULL").select("block", "number", *keys).join(names, keys)
    held = groups.groupBy("block").agg(F.collect_list(F.struct("number", "id")).alias("kept"))
    return relation.where("places IS NOT NULL").select("block", "places").join(held, "block")


def phrases(docs: DataFrame, least: int = 30, longest: int = 4, lang: str = "lang", text: str = "text") -> tuple[DataFrame, list[DataFrame]]:
    """The number of words of each language, and for each length the phrases with at least ``least`` occurrences.

    A phrase has ``id``, ``lang``, ``phrase``, ``f``, the ids ``left`` and ``right`` of the phrases without its last and first
    word, and in ``heads`` and ``tails`` the frequency of its first and last one, two and more words.
    """
    short_batches(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text"))
    relation = stored(
        rows.where("text <> ''").mapInArrow(partial(_words, size=BLOCK), "block long, places binary, number int, lang string, word string, n long"), "words"
    )
    totals = relation.where("places IS NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    keys = ["lang", "word"]
    words = _frequent(relation, keys, least).withColumn("id", F.monotonically_increasing_id())
    found = [stored(words.select("id", "lang", "word", F.col("word").alias("phrase"), "f", F.array("f").alias("heads"), F.array("f").alias("tails")), "phrases")]
    for _ in range(2, longest + 1):
        kept = _kept(relation, found[-1], keys)
        keys = ["left", "right"]
        relation = stored(kept.mapInArrow(_longer, "block long, places binary, number int, left long, right long, n long"), "occurrences")
        left = found[-1].select(F.col("id").alias("left"), "lang", F.col("phrase").alias("first"), "heads")
        right = found[-1].select(F.col("id").alias("right"), "word", "tails")
        longer = _frequent(relation, keys, least).join(left, "left").join(right, "right").select(
            F.monotonically_increasing_id().alias("id"), "left", "right", "lang", "word", F.concat_ws(" ", "first", "word").alias("phrase"), "f",
            F.array_append("heads", F.col("f")).alias("heads"), F.array_append("tails", F.col("f")).alias("tails"),
        )
        found.append(stored(longer, "phrases"))
    return totals, found


def weakest_cut(length: int) -> Column:
    """The lowest score of all ways to cut a phrase in two, with the frequencies of both parts.

    A score is 2,000,000 times the phrase's frequency by the sum of its parts', rounded down; decimals keep it exact.
    """
    cuts = []
    for k in range(1, length):
        l, r = F.col("heads")[k - 1], F.col("tails")[length - k - 1]
        score = F.expr(f"CAST(f AS DECIMAL(20, 0)) * 2000000 DIV (heads[{k - 1}] + tails[{length - k - 1}])")
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), l.alias("l"), r.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(
    docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, absorbed: int = 80, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` is the phrase's frequency, ``l`` and ``r`` those of the two parts it is cut into where it holds
    together worst, ``n`` the number of words of the language.  A phrase is left out if a longer one
    around it has at least ``absorbed`` percent of its occurrences.  Ties go to the more frequent phrase, then to the
    first in byte order.  A null language counts as ``und``; null and empty texts hold no words, and an empty table gives no rows.
    """
    totals, found = phrases(docs, least, longest, lang, text)
    results = []
    for length in range(2, longest + 1):
        own = found[length - 1].withColumn("cut", weakest_cut(length))
        if length < longest:
            around = found[length].select(F.explode(F.array_distinct(F.array("left", "right"))).alias("id"), F.col("f").alias("around"))
            own = own.join(around.groupBy("id").agg(F.max("around").alias("around")), "id", "left")
            own = own.where(F.coalesce(100 * F.col("around") < absorbed * F.col("f"), F.lit(True)))
        results.append(own.select("lang", "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "cut.score"))
    every = results[0]
    for other in results[1:]:
        every = every.union(other)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = every.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
