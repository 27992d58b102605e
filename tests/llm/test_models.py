"""Token totals, quality, personal data, page languages and vector search, over made-up rows."""

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from vellum.llm import language_model, page_language, personal_data, quality, token_lengths, vector_search


def sentence(pick, parts, n=60):
    """Words of random syllables of a made-up language."""
    return " ".join("".join(pick.choice(parts) for _ in range(pick.choice([1, 2, 2, 3]))) for _ in range(n))


NORTH, SOUTH = ["ther", "ing", "wh", "an", "ed"], ["ció", "os", "que", "lla", "ar"]


def test_totals_for_every_limit(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pick = random.Random(1)
    texts = [None, "", "a", "a", " " * 40_000 + "x", "x" * 3000] + [sentence(pick, NORTH, pick.randrange(2500)) for _ in range(80)]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, length long")
    histogram = token_lengths.length_histogram(docs, path)
    with open(path, "rb") as file:
        ranks = file.read()
    lengths = [token_lengths.token_count(ranks, t or "") for t in texts]
    assert lengths[:4] == [0, 0, 1, 1]
    found = token_lengths.by_limit(histogram).collect()
    assert {r.length for r in found} == set(lengths) and max(lengths) > token_lengths.BLOCK
    for r in found:
        assert r.documents == lengths.count(r.length)
        assert r.fitting == sum(n <= r.length for n in lengths) == len(lengths) - r.longer == round(r.quantile * len(lengths))
        assert r.fitting_tokens == sum(n for n in lengths if n <= r.length)
        assert r.kept_tokens == sum(min(n, r.length) for n in lengths)
    for r in token_lengths.at_limits(histogram, [0, 100, 10**6]).collect():
        assert r.kept_tokens == sum(min(n, r.limit) for n in lengths) and r.fitting == sum(n <= r.limit for n in lengths)
    assert token_lengths.by_limit(histogram.where("false")).collect() == []


def test_long_white_space_gives_the_same_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    for text in ("a" + " " * 12_000 + "b c", "\n" * 15_000 + "x" + " " * 12_000, "word " * 4000):
        assert token_lengths.token_count(ranks, text) == len(token_lengths.encoding(ranks).encode_ordinary(text))
    assert token_lengths.token_count(ranks, " " * 2_000_000 + "x") > 0


def test_probabilities_of_each_context_add_up_to_one():
    counts = np.random.default_rng(1).poisson(0.4, (7, 7, 7))
    found = language_model.probabilities(counts)
    assert np.allclose(found.sum(axis=-1), 1) and (found > 0).all()
    assert np.allclose(language_model.probabilities(counts * 0), 1 / 7)


def test_clean_documents_stay_and_junk_goes(spark):
    pick = random.Random(2)
    rows, junk = [], set()
    for k in range(1500):
        text = sentence(pick, NORTH if k % 2 else SOUTH, pick.choice([5, 60, 200]))
        if k % 10 == 0:
            junk.add(k)
            text = " ".join(f"{w}%$#" for w in text.split()) if k % 20 else "".join(pick.choice("QWXZ#0189 ") for _ in range(400))
        rows.append((k, text, ("en", "es")[k % 2 == 0], "clash"))
    rows += [(9001, None, "en", ""), (9002, "", None, ""), (9003, "ab", "xx", ""), (None, rows[1][1], None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, keep string")
    trusted = spark.createDataFrame([(k,) for k in range(1200) if k not in junk], "doc_id long")
    kept = quality.clean_documents(docs, trusted)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert not ids & junk and {9001, 9002, 9003, None} <= ids
    assert len(ids) > 0.97 * (len(rows) - len(junk))
    assert quality.clean_documents(docs, trusted.where("false")).count() == len(rows)
    assert quality.clean_documents(docs.where("false"), trusted).collect() == []


def valid_card(pick):
    digits = "".join(str(pick.randrange(10)) for _ in range(15))
    return next(digits + str(d) for d in range(10) if personal_data.luhn(digits + str(d)))


def test_personal_data(spark):
    """The addresses and numbers are made up for the test."""
    pick = random.Random(3)
    texts = [None, "", "9" * 5000, "no data here"]
    for _ in range(300):
        some = [f"u.{pick.randrange(99)}@mail{pick.randrange(9)}.example.com", f"10.{pick.randrange(300)}.0.{pick.randrange(256)}", valid_card(pick), f"+1 ({pick.randrange(200, 999)}) 555-{pick.randrange(1000, 9999)}"]
        texts.append(f"{sentence(pick, SOUTH, 5)} {pick.choice(some)} {sentence(pick, NORTH, 5)}")
    card = valid_card(pick)
    texts += [f"x é {card} {valid_card(pick)} y", "mail to joe(at)example.com, or call (555) 123-4567.", "from 2024-01-05 12:30 on", "a@b@c.de +1 2 300"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = docs.select("doc_id", personal_data.span_finder(docs)(docs["text"]).alias("s")).collect()
    for r in found:
        text = texts[r.doc_id] or ""
        mails = [(0, *m.span()) for m in personal_data.EMAIL.finditer(text)]
        assert [(personal_data.KINDS.index(s.kind), s.start, s.end) for s in r.s if s.base] == sorted(personal_data.base_spans(text))
        assert [(0, s.start, s.end) for s in r.s if s.base and s.kind == "email"] == mails
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.s] for r in found}
    n = len(texts)
    assert [s[0] for s in spans[n - 4]] == ["card", "card"]
    assert ("email", "joe(at)example.com") in spans[n - 3] and ("phone", "(555) 123-4567") in spans[n - 3]
    assert spans[n - 2] == [] and spans[n - 1] == [("email", "b@c.de")] and spans[0] == spans[1] == spans[3] == []
    masked = personal_data.masked(docs)
    assert masked.columns == docs.columns
    text = {r.doc_id: r.text for r in masked.collect()}
    assert text[n - 4] == "x é [CARD] [CARD] y" and text[0] is None and text[3] == texts[3]
    assert personal_data.masked(docs.where("false")).collect() == []


def test_personal_data_of_many_tokens(spark):
    """The addresses and numbers are made up for the test."""
    pick = random.Random(7)
    texts = []
    for k in range(300):
        some = [f"u.{k}@mail{k % 9}.example.com", valid_card(pick), f"+1 ({pick.randrange(200, 999)}) 555-{pick.randrange(1000, 9999)}"]
        texts.append(f"{sentence(pick, SOUTH, 5)} {some[k % 3]} {sentence(pick, NORTH, 5)}")
    texts += ["call 06 12 34 56 78 now", "write to user (at) example.com today", "rows 11 22 33 44 55 66 of it", "we met (at) noon"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    text = {r.doc_id: r.text for r in personal_data.masked(docs).collect()}
    assert [text[k] for k in range(300, 304)] == ["call [PHONE] now", "write to [EMAIL] today", *texts[302:]]


def test_long_numbers_and_many_spans():
    """The addresses and numbers are made up for the test."""
    assert personal_data.base_spans("0" * 5000 + ".1.1.1") == [(1, 0, 5006)]
    assert personal_data.base_spans("1.2.3.4.5.6.7.8 256.1.1.1 1.2.3") == [(1, 0, 7), (1, 8, 15)]
    weights = personal_data.trained(["reach me at a.b@example.com", "host 10.0.0.1 is up"])

    def seconds(text):
        start = time.perf_counter()
        personal_data.spans_of(text, weights)
        return time.perf_counter() - start

    for one, separator in (("7" * 4000, ""), ("10.1.2.3 " * 400, "")):
        assert seconds(one * 10) < 40 * max(seconds(one), 0.005)


def test_page_languages_use_all_evidence(spark):
    pick = random.Random(4)
    known = spark.createDataFrame([(sentence(pick, p), lang) for _ in range(60) for p, lang in ((NORTH, "en"), (SOUTH, "es"))] + [("x", None)], "text string, lang string")
    rows = []
    for k in range(400):
        lang, parts = (("en", NORTH), ("es", SOUTH))[k % 2]
        rows.append((k, f"https://www.{lang}{k % 5}.example.org/{k}", f'<html lang="{lang}-XX"><script>{sentence(pick, SOUTH)}</script><p>{sentence(pick, parts, 40)}</p></html>'))
    rows += [(1000, "http://es1.example.org", "<html lang=es></html>"), (1001, None, None), (1002, "www.en0.example.org", ""), (1003, "https://www.es1.example.org:80/x", "<p></p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in page_language.identified(pages, known).collect()}
    assert len(found) == len(rows) and all(found[k].lang == ("en", "es")[k % 2] for k in range(400))
    assert found[1000].lang == "es" and found[1003].lang == "es" and found[1003].host == "www.es1.example.org"
    assert all(0.5 <= r.probability <= 1.000001 for r in found.values())
    assert page_language.identified(pages.where("false"), known).collect() == []
    assert page_language.identified(pages, known.where("false")).where("lang IS NOT NULL").count() == 0


def recall(vectors, rows):
    """The share of the true 20 nearest among the answers."""
    found = {}
    for r in rows:
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for query, answers in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(answers & set(np.argsort(-scores, kind="stable")[:20].tolist()))
    return hits / (20 * len(found))


def test_vector_search_of_unrelated_vectors_and_very_long_ones(spark):
    vectors = np.random.default_rng(6).normal(size=(3000, 64))
    for longer in (1.0, 1e4, 1e20):
        vectors[7] *= longer
        table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        assert recall(vectors, vector_search.nearest(table, table.where("vec_id % 20 = 0"), k=20).collect()) >= 0.9


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_vector_search_finds_nearly_all_neighbours(spark, spread):
    random_state = np.random.default_rng(5)
    vectors = random_state.normal(size=(3000, 24)) * np.exp(spread * random_state.normal(size=(3000, 1)) / 2)
    vectors[::3] = vectors[1]
    vectors = vectors.astype(np.float32).astype(np.float64)
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    odd = [(5001, None, ""), (5002, [0.0] * 24, ""), (5003, [None] + [1.0] * 23, ""), (5004, [float("nan")] * 24, ""), (5005, [float("inf")] * 24, ""), (None, [1.0] * 24, ""), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    found = {}
    for r in vector_search.nearest(table, table.where("vec_id % 20 = 0"), k=20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for query, answers in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        true = sorted((k for k in range(3000) if k != query), key=lambda k: (-scores[k], k))[:20]
        assert [a[0] for a in answers] == list(range(1, 21)) and query not in {a[1] for a in answers}
        assert all(abs(s - scores[k]) < 1e-9 for _, k, s in answers)
        hits += len({a[1] for a in answers} & set(true))
    assert hits >= 0.95 * 20 * len(found)


def test_vector_search_walks_equally_many_graphs_in_a_larger_table(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SMALLEST", 20)
    built = []
    monkeypatch.setattr(vector_search, "stored", lambda df, name: built.append((name, df.localCheckpoint())) or built[-1][1])
    for size in (400, 4000):
        vectors = np.random.default_rng(8).normal(size=(size, 16))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) / 1.5
        table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        assert recall(vectors, vector_search.nearest(table, table.where("vec_id % 20 = 0"), k=20).collect()) >= 0.9
    assert [df.count() for name, df in built if name == "index"] == [16, 16]


def test_vector_search_of_few_vectors(spark):
    table = spark.createDataFrame([(3, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.0])], "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, table, k=20).orderBy("query_id", "rank").select("query_id", "vec_id").collect()
    assert [tuple(r) for r in found] == [(1, 3), (1, 2), (2, 1), (2, 3), (3, 1), (3, 2)]
    assert vector_search.nearest(table.where("false"), table, k=3).collect() == []
    assert vector_search.nearest(table, table.where(F.lit(False)), k=3).collect() == []
