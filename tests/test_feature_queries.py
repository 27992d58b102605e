"""Feature, preview and cluster queries against plain Python over the same records."""

import re
from collections import Counter
from math import ceil, log

import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import StopWordsRemover

import xml_oracle
from conftest import data_dir
from vellum.operators import features as feat
from vellum.operators.articles import latest_articles
from vellum.plans import corpus, similarity, subfields

SCALE = "odd"


@pytest.fixture(scope="module")
def rows():
    table = pq.read_table(data_dir(SCALE) + "/harvest_records.parquet").to_pylist()
    found = [xml_oracle.article(r["xml"], r["source_file"]) for r in table]
    return [r for r in found if r is not None]


def murmur(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 for 32 bits."""
    mask, h = 0xFFFFFFFF, seed

    def mixed(k):
        k = k * 0xCC9E2D51 & mask
        return (k << 15 | k >> 17) * 0x1B873593 & mask

    whole = len(data) // 4 * 4
    for at in range(0, whole, 4):
        h ^= mixed(int.from_bytes(data[at : at + 4], "little"))
        h = ((h << 13 | h >> 19) & mask) * 5 + 0xE6546B64 & mask
    if data[whole:]:
        h ^= mixed(int.from_bytes(data[whole:], "little"))
    h ^= len(data)
    h = (h ^ h >> 16) * 0x85EBCA6B & mask
    h = (h ^ h >> 13) * 0xC2B2AE35 & mask
    h ^= h >> 16
    return h - (1 << 32) if h >> 31 else h


def weighted(texts: dict, slots: int):
    """Term counts by id and slot, and the weight of every slot, with ln((N + 1) / (df + 1))."""
    counts = {k: Counter(murmur(t.encode()) % slots for t in tokens) for k, tokens in texts.items()}
    df = Counter(slot for own in counts.values() for slot in own)
    return counts, df, {slot: log((len(texts) + 1) / (n + 1)) for slot, n in df.items()}


def body_tokens(spark, body):
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    return [t for t in re.split(r"[^A-Za-z0-9_]+", (body or "").lower()) if t and t not in stop]


def test_body_features_and_what_they_are_made_of(spark):
    folder = data_dir(SCALE)
    texts = {r.id: body_tokens(spark, r.body) for r in corpus.latest(spark, folder, "id", "body").collect()}
    counts, df, idf = weighted(texts, 20)
    wanted = {(k, s): n for k, own in counts.items() for s, n in own.items()}
    assert {(r.id, r.slot): r.tf for r in similarity.hashing_tf(spark, folder).collect()} == wanted
    found = similarity.idf_weights(spark, folder).collect()
    assert {r.slot: r.df for r in found} == df and {r.slot: r.idf for r in found} == pytest.approx(idf)
    found = similarity.body_features(spark, folder).collect()
    assert {(r.id, r.slot): r.weight for r in found} == pytest.approx({(k, s): n * idf[s] for (k, s), n in wanted.items()})
    assert {r.id: r.tokens for r in found} == {k: len(t) for k, t in texts.items() if t}


def test_previews_and_counts(spark, rows):
    folder = data_dir(SCALE)
    bodies = [(r["id"], r["body"]) for r in rows]
    found = Counter(map(tuple, corpus.filter_present(spark, folder).collect()))
    assert found == Counter(b for b in bodies if b[1] is not None)
    found = Counter(map(tuple, corpus.token_count(spark, folder).collect()))
    lengths = [len(b) for _, b in bodies if b is not None]
    assert sum(found.values()) == len(bodies)
    assert Counter(n for (_, n), c in found.items() for _ in range(c) if n > 0) == Counter(n for n in (len(body_tokens(spark, b)) for _, b in bodies) if n)
    low, high = min(lengths), max(lengths)
    bins = Counter(min(int((n - low) * 10 / (high - low)), 9) for n in lengths)
    assert {r.bin: r.n for r in corpus.hist_body_length(spark, folder).collect()} == {b: bins[b] for b in range(10)}

    def order(r):
        return [(r[c] is None, str(r[c]) if c != "id" else r[c] or 0) for c in ("id", "harvest_day", "source_file", "title")]

    head = [tuple(r)[1:] for r in corpus.articles_head(spark, folder, 30).orderBy("rank").collect()]
    assert [(r[0], r[2], r[3]) for r in head] == [(r["id"], r["source_file"], r["title"]) for r in sorted(rows, key=order)[:30]]


def test_saved_model_gives_the_same_signatures(spark):
    folder = data_dir("sf0.001")
    assert sorted(similarity.model_sink(spark, folder).collect()) == sorted(similarity.minhash_signatures(spark, folder).collect())


def test_saved_model_hashes_the_articles_its_run_stored(spark, monkeypatch):
    parsed = []
    monkeypatch.setattr(similarity, "latest", lambda *args: parsed.append(args) or corpus.latest(*args))
    assert similarity.model_sink(spark, data_dir("sf0.001")).count() > 0
    assert len(parsed) == 1


def test_estimates_stay_within_their_errors(spark, rows):
    folder = data_dir(SCALE)
    names = {None: set()}
    for r in rows:
        own = names.setdefault(r["harvest_day"][:7] + "-01", set())
        own.update(r["authors"] or [])
        names[None].update(r["authors"] or [])
    found = {r.month and str(r.month): r.authors for r in corpus.approx_distinct_authors(spark, folder).collect()}
    assert set(found) == set(names)
    for month, own in names.items():
        assert abs(found[month] - len(own)) <= (0.05 * len(own) if len(own) >= 100 else 0)
    lengths = sorted(len(r["body"]) for r in rows if r["body"] is not None)
    quantiles = {r.q: r.value for r in corpus.approx_body_length_quantiles(spark, folder).collect()}
    assert set(quantiles) == {0.5, 0.9, 0.99}
    for q, value in quantiles.items():
        ranks = [k for k, n in enumerate(lengths, 1) if n == value]
        assert min(abs(k - ceil(q * len(lengths))) for k in ranks) <= 0.01 * len(lengths)


def test_recall_counts_the_pairs_of_both_joins(spark):
    folder = data_dir(SCALE)

    def pairs(df):
        return {(r.id1, r.id2) for r in df.where("id1 < id2").select("id1", "id2").collect()}

    true = pairs(similarity.exact_jaccard_pairs(spark, folder, num_features=4096))
    hashed = pairs(similarity.similarity_join(spark, folder, num_features=4096))
    found = similarity.lsh_pair_recall(spark, folder, num_features=4096).first()
    assert true and hashed <= true
    assert (found.true_pairs, found.found_pairs, found["both"]) == (len(true), len(hashed), len(hashed))
    assert found.recall == pytest.approx(len(hashed) / len(true)) and found.precision == (1 if hashed else None)


def test_texts_are_read_once_to_count_and_weigh_them(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    texts = [(1, "red green blue"), (2, "red green"), (3, None), (4, "the")]
    articles = spark.createDataFrame(spark.sparkContext.parallelize(texts, 2).map(seen), "id long, body string")
    model, featured = feat.fit_counts(feat.body_weighting(64), articles, "id", "tokens")
    found = {r.id: (r.tokens, r.rawFeatures, r.features) for r in featured.collect()}
    assert featured.columns == ["id", "tokens", "rawFeatures", "features"] and read.value == len(texts)
    plain = feat.body_weighting(64).fit(articles).transform(articles)
    assert found == {r.id: (r.tokens, r.rawFeatures, r.features) for r in plain.collect()}
    assert found == {r.id: (r.tokens, r.rawFeatures, r.features) for r in model.transform(articles).collect()}


def _no_pairs(*_, **__):
    raise AssertionError("pairs of single articles are not needed")


def test_newest_versions_are_found_with_counts_not_texts(spark):
    table = subfields.structure_table(spark, data_dir(SCALE))
    shuffled = [line for line in table._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line]
    assert shuffled and not any({"paragraphs", "body", "affiliations"} & set(re.split(r"\W+", line)) for line in shuffled)
    articles = {r.id: r for r in latest_articles(corpus.records(spark, data_dir(SCALE)), apply_deletions=True).collect()}
    found = table.collect()
    assert found
    for r in found:
        a = articles[r.id]
        counts = (len(a.authors or []), -1 if a.pages_count is None else a.pages_count, a.figures_count or 0, len(a.paragraphs), len(a.sections))
        assert (r.n_authors, r.n_pages, r.n_figures, r.n_paragraphs, r.n_sections) == counts


def test_neighbours_of_new_articles_are_known_ones(spark, rows):
    day = Counter(r["harvest_day"] for r in rows if r["harvest_day"] > "2016-06").most_common(1)[0][0]
    found = {}
    for r in similarity.new_article_neighbors(spark, data_dir(SCALE), day=day, k=3, num_features=64).orderBy("new_id", "rank").collect():
        found.setdefault(r.new_id, []).append((r.rank, r.jaccard_distance, r.known_id))
    new = {r["id"] for r in rows if r["harvest_day"] == day}
    known = {r["id"] for r in rows if r["harvest_day"] < day}
    assert found and set(found) <= new
    for article, near in found.items():
        assert [rank for rank, _, _ in near] == list(range(1, len(near) + 1)) and len(near) <= 3
        assert [n[1:] for n in near] == sorted(n[1:] for n in near)
        assert {k for *_, k in near} <= known - {article}
