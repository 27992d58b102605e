"""Byte-pair encoding and decoding with a given vocabulary of word pieces with word ends.

Works with vocabulary files in the JSON form of the ``tokenizers`` library whose
normalizer composes characters, drops white space and lower-cases, and whose
words are letters, single digits, other signs or English contractions.

A word is merged on contiguous arrays: its parts, and the rank of each part joined
with the next.  The smallest rank is looked up, the boundary between its two parts
deleted and the neighbouring ranks refreshed, until no two neighbours have a rank.
Words of one length are rows of one matrix and are merged together, one boundary each at a time.
"""

from __future__ import annotations

import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.texts import pieces, short_batches

#: White space of the vocabulary's normalizer; everything else belongs to a word.
SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Separators that str.split() takes for white space, but the normalizer doesn't.
SPLIT_ONLY = regex.compile("[\x1c-\x1f]")
#: Words within a run of characters without white space.
PARTS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
RUN = regex.compile(f"[^{SPACE}]+")
NO_RANK = 1 << 40
#: So many encoded runs are remembered between batches; others are encoded again.
REMEMBERED = 1 << 17


def byte_signs() -> list[str]:
    """The printable sign that stands for each byte: itself if printable in Latin-1, else the next from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b if b in printable else next(other)) for b in range(256)]


def words_of(run: str) -> list[str]:
    """The words of a run; code points that Python's Unicode tables don't assign yet are signs, neither letters nor digits."""
    if run.isascii():
        return PARTS.findall(run)
    assigned = "".join("\ue000" if unicodedata.category(c) == "Cn" else c for c in run)
    return [run[slice(*word.span())] for word in PARTS.finditer(assigned)]


class Encoder:
    """Encodes batches of texts; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: str):
        self.known: dict[str, bytes] = {}  # ids of runs without white space
        content = json.loads(vocabulary)
        model = content["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([self.ids[a] << 32 | self.ids[b] for a, b in merges])
        self.rank = np.argsort(pairs)
        self.pairs = pairs[self.rank]
        self.made = np.array([self.ids[a + b] for a, b in merges])
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.special_text = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.inner = np.array([self.ids[sign] for sign in byte_signs()])
        self.last = np.array([self.ids[sign + self.end] for sign in byte_signs()])
        known = {**self.ids, **self.special}
        self.known |= {name: np.uint32(number).tobytes() for name, number in self.special.items()}
        self.pieces = [""] * (max(known.values()) + 1)
        for piece, number in known.items():
            self.pieces[number] = piece

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each part joined with the next."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank[at], NO_RANK)

    def merged(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each of the words, all of one length, with its ids."""
        signs = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)
        parts = self.inner[signs]
        parts[:, -1] = self.last[signs[:, -1]]
        ranks = self.ranks(parts[:, :-1], parts[:, 1:])
        rows = np.arange(len(words))
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), int)
            least = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_RANK)
            ended = least == NO_RANK
            if ended.any():
                ids, size = parts[ended].astype("<u4").tobytes(), 4 * parts.shape[1]
                yield from ((words[row], ids[k * size : (k + 1) * size]) for k, row in enumerate(rows[ended].tolist()))
                rows, parts, ranks, at, least = (x[~ended] for x in (rows, parts, ranks, at, least))
            each = np.arange(len(rows))
            parts[each, at] = self.made[least]
            parts = _without(parts, at + 1)
            ranks = _without(ranks, at)
            for inside, pair in ((at < parts.shape[1] - 1, at), (at > 0, at - 1)):
                row, pair = each[inside], pair[inside]
                ranks[row, pair] = self.ranks(parts[row, pair], parts[row, pair + 1])

    def learn(self, runs: set[str]) -> None:
        """Encodes runs without white space."""
        words = {}
        for run in runs:
            normal = run if run.isascii() else unicodedata.normalize("NFC", run)
            normal = normal.lower() if "Σ" not in normal else "".join(map(str.lower, normal))
            words[run] = [normal.encode()] if normal.isascii() and normal.isalpha() else [w.encode() for w in words_of(normal)]
        by_length = defaultdict(list)
        for word in {w for found in words.values() for w in found}:
            by_length[len(word)].append(word)
        ids = dict(pair for group in by_length.values() for pair in self.merged(group))
        self.known.update((run, b"".join([ids[w] for w in found])) for run, found in words.items())

    def runs(self, text: str) -> list[str]:
        """The runs without white space, and the names of special tokens, which are tokens wherever they stand."""
        if self.special_text.search(text):
            plain = self.special_text.split(text)
            special = [*self.special_text.findall(text), None]
            return [x for a, b in zip(plain, special) for x in (*self.runs(a), b) if x]
        return RUN.findall(text) if SPLIT_ONLY.search(text) else text.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        runs = [self.runs(text) for text in texts]
        new = {run for found in runs for run in found if run not in self.known}
        self.learn(new)
        out = [b"".join(map(self.known.__getitem__, found)) for found in runs]
        if len(self.known) > REMEMBERED:
            for run in new:
                del self.known[run]
        return out

    def decode(self, ids: bytes) -> str:
        """The pieces of the ids, separated by spaces."""
        return " ".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _without(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The matrix without one entry of each row."""
    keep = np.ones(rows.shape, bool)
    keep[np.arange(len(rows)), at] = False
    return rows[keep].reshape(len(rows), -1) if len(rows) else rows[:, 1:]


_encoders: dict[int, Encoder] = {}


def encoder(vocabulary: str) -> Encoder:
    """The encoder of a vocabulary, kept between the tasks of a Python worker."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(vocabulary)
    return _encoders[key]


def encoded(docs: DataFrame, vocabulary_file: str, key: str = "doc_id", text: str = "text", decode: bool = False) -> DataFrame:
    """``key``, ``n_tokens`` and ``ids`` (binary, little-endian unsigned 32-bit) of every whole text.

    With ``decode`` there is also ``decoded``, the text that the ids stand for.
    A null or empty text has no tokens.  Rows are encoded one by one, so repeated
    or null keys stay as they are, and an empty table gives no rows.
    """
    short_batches(docs.sparkSession)
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())  # one file of a fixed size

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(vocabulary.value)
        for piece in pieces(batches):
            ids = known.encode([x or "" for x in piece.column("text").to_pylist()])
            columns = [piece.column("key"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
            if decode:
                columns.append(pa.array(map(known.decode, ids), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names[: len(columns)])

    names = ["key", "n_tokens", "ids", "decoded"]
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {dict(rows.dtypes)['key']}, n_tokens long, ids binary{', decoded string' * decode}").withColumnRenamed("key", key)
