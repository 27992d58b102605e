"""Repeated passages, source mixing and encoding against brute force and the tokenizers library, over made-up rows."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vellum.llm import bpe, repeated_passages, source_mixing


def expected_rest(rows, width):
    """What stays of each document when windows that start in a smaller one are removed."""
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", text or "") for k, text in rows}
    first = {}
    for k in sorted(words):
        for at in range(len(words[k]) - width + 1):
            first.setdefault(tuple(words[k][at : at + width]), k)
    out = {}
    for k, own in words.items():
        gone = {at + i for at in range(len(own) - width + 1) if first[tuple(own[at : at + width])] < k for i in range(width)}
        out[k] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    return out


@pytest.mark.parametrize("unit_bytes, shard_bytes", [(200, 1 << 20), (1 << 20, 1 << 20), (2000, 8)])
def test_repeated_passages_match_brute_force(spark, unit_bytes, shard_bytes):
    pick = random.Random(2)
    passages = [" ".join(f"p{pick.randrange(60)}" for _ in range(n)) for n in (4, 5, 6, 30)]
    rows = [(0, None), (1, ""), (2, "\x1c \x0b é "), (3, "r " * 40), (4, "r r r r r r"), (5, passages[3] * 300)]
    for k in range(6, 60):
        own = [" ".join(f"w{pick.randrange(30)}" for _ in range(pick.randrange(12))) for _ in range(3)]
        rows.append((k * 17 % 211 + 6, f"{own[0]}\n{pick.choice(passages)} {own[1]}\t{pick.choice(passages)} {own[2]}"))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, unit string")
    found = repeated_passages.without_repeats(docs, width=5, unit_bytes=unit_bytes, shard_bytes=shard_bytes).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected_rest(rows, 5)


def test_long_regular_words_are_told_apart(spark):
    """Two words of 2048 letters, each the other with a and b swapped, in the order of the Thue-Morse sequence."""
    one = "".join("ab"[k.bit_count() % 2] for k in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    docs = spark.createDataFrame([(1, f"x {one} y"), (2, f"x {other} y"), (3, f"x {one} y")], "doc_id long, text string")
    found = repeated_passages.without_repeats(docs, width=3).collect()
    assert {r.doc_id: r.n_removed for r in found} == {1: 0, 2: 0, 3: 3}


def test_passages_of_rows_without_key_and_of_an_empty_table(spark):
    rows = [(None, "a b c"), (None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages.without_repeats(docs, width=2).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 3)]
    assert repeated_passages.without_repeats(docs.where("false")).collect() == []


def shared_out(sizes, weights, limit=3.0):
    """Targets by giving the rest again and again to the sources that are not full."""
    full, open_ = {}, dict(sizes)
    while open_:
        left = sum(sizes.values()) - sum(full.values())
        level = left / sum(weights[s] for s in open_)
        over = [s for s in open_ if level * weights[s] > limit * sizes[s]]
        if not over:
            return full | {s: level * weights[s] for s in open_}
        for s in over:
            full[s] = limit * open_.pop(s)
    return full


def test_mix_comes_near_its_targets(spark):
    pick = random.Random(4)
    names = [None, "b", "a", "é", "Z", "tiny", ""]
    rows = []
    for k in range(6000):
        source = "a" if k % 3 == 0 else pick.choice(names[:-1] if k > 20 else names)
        if source == "tiny" and pick.random() < 0.9:
            source = "b"
        rows.append((k, source, "w " * int(pick.lognormvariate(3, 1)) if k % 50 else None, "clash"))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size string")
    found = source_mixing.mixed(docs, (5.0, 2.0, 1.0), source_mixing.word_count("text")).select("doc.*", F.col("size").alias("n"), "source_size", "target", "copies")
    found = found.collect()
    assert len(found) == len(rows)
    sizes = {}
    for _, source, text, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    order = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None]
    targets = shared_out(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)})
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) < 1e-6 * (1 + r.target)
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.n
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 0.01 * target + 60, source
    again = source_mixing.mixed(docs.repartition(7), (5.0, 2.0, 1.0), source_mixing.word_count("text"))
    assert {r.doc_id: r.copies for r in found} == {r.doc_id: r.copies for r in again.select("doc.doc_id", "copies").collect()}
    mixture = source_mixing.mixture(docs, (5.0, 2.0, 1.0))
    assert mixture.columns == docs.columns and mixture.count() == sum(r.copies for r in found)


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a", None), (2, None, "")], "doc_id long, source string, text string")
    assert source_mixing.mixture(docs, (5.0,)).collect() == []
    assert source_mixing.mixture(docs.where("false"), (5.0,)).collect() == []


def test_encoding_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    odd = ["", " \n", "Don't WE'LL 'S", "ΑΣ ΟΔΟΣ", "é é ̈x", "İstanbul ſ K", "a<|endoftext|>b<|startoftext|>", "<|endoftext", "\x1c\x1da\x1f", "12½ ²³", "가각", "x\x00y", "a\u0558b!\u0558", "a" * 3000, "the,%%% ###", "日本語 　 текст"]
    pick = random.Random(6)
    texts = odd + ["".join(pick.choice("abcdeinorst ,.'ABCÉß\n") for _ in range(2000)) for _ in range(20)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate([*texts, None])], "doc_id long, text string, ids long")
    for row in bpe.encoded(docs, path, decode=True).collect():
        ids = known.encode([*texts, ""][row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == known.decode(ids, skip_special_tokens=False)
    assert bpe.encoded(docs.where("false"), path).collect() == []
