import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import xml_oracle
from conftest import data_dir
from vellum.plans import corpus

SCALE = "odd"


@pytest.fixture(scope="module")
def table():
    return pq.read_table(data_dir(SCALE) + "/harvest_records.parquet").to_pylist()


def _local(tag):
    return tag.rsplit("}", 1)[-1]


def test_article_ids(spark, table):
    got = Counter((r.source_file, r.identifier, r.id) for r in corpus.article_ids(spark, data_dir(SCALE)).collect())
    want = Counter()
    for row in table:
        root = xml_oracle.parse(row["xml"])
        ident = xml_oracle.kid(xml_oracle.kid(root, "header"), "identifier") if root is not None else None
        if ident is not None:
            text = xml_oracle.text(ident)
            want[(row["source_file"], text, xml_oracle.record_id(text))] += 1
    assert got == want


def test_xml_parse_column(spark, table):
    got = Counter(tuple(r) for r in corpus.xml_parse_column(spark, data_dir(SCALE)).collect())
    want = Counter()
    for row in table:
        root = xml_oracle.parse(row["xml"])
        if root is None:
            want[(row["source_file"], None, None, None, row["xml"])] += 1
            continue
        ident = xml_oracle.kid(xml_oracle.kid(root, "header"), "identifier")
        meta = xml_oracle.kid(xml_oracle.kid(xml_oracle.kid(xml_oracle.kid(root, "metadata"), "article"), "front"), "article-meta")
        title = xml_oracle.kid(xml_oracle.kid(meta, "title-group"), "article-title")
        cats = xml_oracle.kid(meta, "article-categories")
        n = sum(1 for el in cats.iter() if _local(el.tag) == "subject") if cats is not None else 0
        want[(row["source_file"], xml_oracle.text(ident) if ident is not None else None,
              xml_oracle.text(title) if title is not None else None, n, None)] += 1
    assert got == want


def test_structure_counts_and_nested_project(spark, table):
    got = Counter(tuple(r) for r in corpus.structure_counts(spark, data_dir(SCALE)).collect())
    nested = Counter(tuple(r) for r in corpus.nested_project(spark, data_dir(SCALE)).collect())
    want, want_nested = Counter(), Counter()
    for row in table:
        root = xml_oracle.parse(row["xml"])
        art = xml_oracle.kid(xml_oracle.kid(root, "metadata"), "article") if root is not None else None
        if art is None:
            continue
        ident = xml_oracle.record_id(xml_oracle.text(xml_oracle.kid(xml_oracle.kid(root, "header"), "identifier")))
        tags = [el for el in art.iter()]
        names = [_local(el.tag) for el in tags]

        def nested_secs(el, inside):
            n = 0
            for c in el:
                is_sec = _local(c.tag) == "sec"
                n += (1 if is_sec and inside else 0) + nested_secs(c, inside or is_sec)
            return n

        cites = sum(1 for el in tags if _local(el.tag) == "xref" and el.get("ref-type") == "bibr")
        want[(ident, names.count("disp-formula") + names.count("inline-formula"), cites,
              names.count("table-wrap"), nested_secs(art, False), names.count("ref"))] += 1
        sec = xml_oracle.kid(xml_oracle.kid(art, "body"), "sec")
        p = xml_oracle.kid(sec, "p")
        want_nested[(ident, xml_oracle.text(p) if p is not None else None)] += 1
    assert got == want
    assert nested == want_nested


def test_word_frequencies_and_counts(spark, table):
    bodies = [a["body"] for a in (xml_oracle.article(r["xml"], r["source_file"]) for r in table) if a]
    want = Counter(w for b in bodies if b for w in re.findall(r"[^\W]+", b))
    got = {r.word: r["count"] for r in corpus.word_frequencies(spark, data_dir(SCALE)).collect()}
    assert got == dict(want)
    total = sum(r.words for r in corpus.body_word_count(spark, data_dir(SCALE)).collect())
    assert total == sum(want.values())


def test_reharvest_and_duplicates(spark, table):
    groups = defaultdict(list)
    for row in table:
        root = xml_oracle.parse(row["xml"])
        if root is None:
            continue
        header = xml_oracle.kid(root, "header")
        ident = xml_oracle.kid(header, "identifier")
        if ident is None:
            continue
        rid = xml_oracle.record_id(xml_oracle.text(ident))
        if rid is None:
            continue
        is_article = xml_oracle.kid(xml_oracle.kid(root, "metadata"), "article") is not None
        day = re.search(r"(\d{4}-\d{2}-\d{2})_", row["source_file"]).group(1)
        groups[rid].append((day, row["xml"] if is_article else None, header.get("status") == "deleted"))
    want = {
        rid: (len(v), len({x for _, x, _ in v if x is not None}), sum(d for _, _, d in v), min(x[0] for x in v), max(x[0] for x in v))
        for rid, v in groups.items() if len(v) > 1
    }
    got = {r.id: (r.deliveries, r.versions, r.deletions, str(r.first_day), str(r.last_day))
           for r in corpus.reharvest_report(spark, data_dir(SCALE)).collect()}
    assert got == want
    dups = corpus.duplicate_bodies(spark, data_dir(SCALE)).collect()
    latest = {r.id: r.body for r in corpus.latest(spark, data_dir(SCALE)).collect()}
    by_body = defaultdict(list)
    for i, b in latest.items():
        if b is not None and b != " ":
            by_body[b].append(i)
    want_dups = sorted(sorted(v) for v in by_body.values() if len(v) > 1)
    assert sorted(r.ids for r in dups) == want_dups


def test_latest_and_upsert_match_brute_force(spark, table):
    import datetime

    best, best_any = {}, {}
    for row in table:
        root = xml_oracle.parse(row["xml"])
        if root is None:
            continue
        header = xml_oracle.kid(root, "header")
        ident = xml_oracle.kid(header, "identifier")
        rid = xml_oracle.record_id(xml_oracle.text(ident)) if ident is not None else None
        if rid is None:
            continue
        art = xml_oracle.article(row["xml"], row["source_file"])
        deleted = header.get("status") == "deleted"
        if art is None and not deleted:
            continue
        stamp = xml_oracle.kid(header, "datestamp")
        try:
            ds = datetime.date.fromisoformat(xml_oracle.text(stamp).strip()) if stamp is not None else None
        except ValueError:
            ds = None
        key = (ds is not None, ds or datetime.date.min, art["harvest_day"] if art else re.search(r"(\d{4}-\d{2}-\d{2})_", row["source_file"]).group(1), row["xml"])
        value = None if deleted else art["title"]
        if rid not in best_any or key > best_any[rid][0]:
            best_any[rid] = (key, value, deleted)
        if not deleted and (rid not in best or key > best[rid][0]):
            best[rid] = (key, value)
    harvested = {r.id: r.title for r in corpus.latest(spark, data_dir(SCALE)).collect()}
    assert harvested == {k: v for k, (_, v) in best.items()}
    current = {r.id: r.title for r in corpus.article_upsert(spark, data_dir(SCALE)).collect()}
    assert current == {k: v for k, (_, v, d) in best_any.items() if not d}


def test_vocabulary_term_counts(spark):
    from vellum.functions.text import english_stop_words
    from vellum.plans import similarity

    stop = set(english_stop_words())
    latest = corpus.latest(spark, data_dir(SCALE)).collect()
    per_article = {}
    for a in latest:
        tokens = [t for t in re.split(r"[^a-z0-9_]", (a.body or "").lower()) if t and t not in stop]
        per_article[a.id] = Counter(tokens)
    df = Counter(t for c in per_article.values() for t in c)
    want = {(i, t): (n, df[t]) for i, c in per_article.items() for t, n in c.items()}
    got = {(r.id, r.term): (r["count"], r.df) for r in similarity.vocabulary_term_counts(spark, data_dir(SCALE)).collect()}
    assert got == want


def test_category_similarity_summary(spark):
    import itertools

    from vellum.operators import features as feat
    from vellum.plans import similarity

    folder = data_dir("sf0.01")
    _, featured = similarity._body_features(spark, folder, 1 << 18)
    sets = {r.id: set(r.set) for r in feat.article_sets(featured).collect()}
    cats = {r.id: (r.categories[0] if r.categories else None) for r in corpus.latest(spark, folder).collect()}
    partners = defaultdict(set)
    for (i, a), (j, b) in itertools.combinations(sets.items(), 2):
        if 1 - len(a & b) / len(a | b) < 0.5:
            partners[i].add(j)
            partners[j].add(i)
    want = defaultdict(lambda: [0, 0, 0])
    for i, c in cats.items():
        want[c][0] += 1
        if partners[i]:
            want[c][1] += 1
            if any(cats[j] != c for j in partners[i]):
                want[c][2] += 1
    got = {r.category: [r.articles, r.with_similar, r.with_similar_elsewhere]
           for r in similarity.category_similarity_summary(spark, folder).collect()}
    assert got == dict(want)


def test_full_text_and_whitespace_tokens(spark, table):
    arts = [a for a in (xml_oracle.article(r["xml"], r["source_file"]) for r in table) if a]
    texts = Counter()
    tokens = Counter()
    for a in arts:
        text = " ".join(p for p in (a["abstract"], a["body"], a["title"]) if p is not None)
        texts[(a["id"], text)] += 1
        lowered = text.lower()
        parts = re.split(r"[ \t\n\r\f\x0b]", lowered)
        if lowered == "":
            parts = [""]
        else:
            while parts and parts[-1] == "":
                parts.pop()
        tokens[(a["id"], tuple(parts))] += 1
    assert Counter((r.id, r.text) for r in corpus.full_text(spark, data_dir(SCALE)).collect()) == texts
    assert Counter((r.id, tuple(r.words)) for r in corpus.tokenize_whitespace(spark, data_dir(SCALE)).collect()) == tokens


def test_explode_elements_and_paragraph_lengths(spark, table):
    arts = [a for a in (xml_oracle.article(r["xml"], r["source_file"]) for r in table) if a]
    rows, lengths = Counter(), Counter()
    for a in arts:
        groups = [a["paragraphs"]] + a["sections"]
        for s, texts in enumerate(groups):
            for p, text in enumerate(texts, 1):
                rows[(a["id"], s, p, text)] += 1
        allp = a["paragraphs"] + [p for sec in a["sections"] for p in sec]
        words = sum(len(re.findall(r"[^\W]+", p)) for p in allp)
        lengths[(a["id"], len(allp), round(words / len(allp), 9) if allp else None)] += 1
    got = Counter(tuple(r) for r in corpus.explode_elements(spark, data_dir(SCALE)).collect())
    assert got == rows
    got_len = Counter(
        (r.id, r.paragraphs, round(r.avg_words, 9) if r.avg_words is not None else None)
        for r in corpus.avg_paragraph_length(spark, data_dir(SCALE)).collect()
    )
    assert got_len == lengths
