"""Importance resampling against plain Python, on small made-up texts."""

import hashlib
import random
import re
from collections import Counter
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa

from vellum.llm import target_sampling


def test_checksums_of_short_long_and_overlapping_runs():
    data = np.random.default_rng(1).integers(0, 256, 5000).astype(np.uint8)
    starts = np.array([0, 0, 1, 10, 100, 128, 3, 0, 4999, 77])
    ends = np.array([1, 128, 129, 139, 4999, 5000, 260, 5000, 5000, 80])
    assert target_sampling.checksums(data, starts, ends).tolist() == [crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]


def features(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def buckets(texts):
    return Counter(crc32(f.encode()) % 10_000 for text in texts for f in features(text)[1])


def test_ranks_equal_plain_python(spark):
    pick = random.Random(3)
    vocabulary = ["Alpha", "beta", "Ärger", "x1", "ŉ", "q" * 300, "the", "of", "42"]
    texts = [pick.choice([" ", ", ", "-"]).join(pick.choices(vocabulary, k=pick.randint(1, 60))) for _ in range(300)]
    texts += [None, "", " ,. ", "word", texts[0], texts[0], "z" * 100_000]
    target = ["the of the alpha", "Alpha beta alpha beta", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS weight", "2 AS rank", "3 AS key")
    rows = target_sampling.ranked(docs.repartition(5), spark.createDataFrame([(t,) for t in target], "text string")).collect()

    s, t = buckets(texts), buckets(target)
    gain = {b: floor(1000 * log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    expected = {}
    for k, text in enumerate(texts):
        h = int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
        words, own = features(text)
        weight = sum(gain[crc32(f.encode()) % 10_000] for f in own)
        expected[k] = [len(words), len(own), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2**32)))]
    long = sorted((k for k, e in expected.items() if e[0] >= 20), key=lambda k: (-expected[k][3], k))
    place = {k: n for n, k in enumerate(long[: 5 * len(long) // 100], 1)}
    assert place
    assert {r.doc_id: tuple(r)[1:] for r in rows} == {k: (*e[1:], place.get(k)) for k, e in expected.items()}


def test_null_and_repeated_keys_and_nothing(spark):
    text = " ".join(["word"] * 30)
    docs = spark.createDataFrame([(None, text), (None, text), (7, text), (7, text)] * 10, "doc_id long, text string")
    rows = target_sampling.ranked(docs, docs, percent=50).collect()
    assert len(rows) == 40 and sorted(r.rank for r in rows if r.rank) == list(range(1, 21))
    assert len({r.score for r in rows if r.doc_id == 7}) == 1
    assert target_sampling.ranked(docs.limit(0), docs.limit(0)).collect() == []


def test_feature_buckets_of_nothing():
    found, owner, words = target_sampling.feature_buckets(pa.array([None, ""], pa.string()))
    assert not len(found) and not len(owner) and words.tolist() == [0, 0]
