import itertools
import math
import re
import statistics
from collections import Counter, defaultdict

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import xml_oracle
from conftest import data_dir
from vellum.plans import corpus

SCALE = "odd"


@pytest.fixture(scope="module")
def table():
    return pq.read_table(data_dir(SCALE) + "/harvest_records.parquet").to_pylist()


@pytest.fixture(scope="module")
def rows(table):
    return [a for a in (xml_oracle.article(r["xml"], r["source_file"]) for r in table) if a]


def test_counts_and_quarantine(spark, table):
    per_day = defaultdict(lambda: [0, 0, 0])
    bad = Counter()
    for r in table:
        day = re.search(r"(\d{4}-\d{2}-\d{2})_\d{4}-\d{2}-\d{2}/", r["source_file"]).group(1)
        root = xml_oracle.parse(r["xml"])
        per_day[day][0] += 1
        if root is None:
            per_day[day][2] += 1
            bad[(r["source_file"], day, r["xml"])] += 1
        elif xml_oracle.kid(root, "header") is not None and xml_oracle.kid(root, "header").get("status") == "deleted":
            per_day[day][1] += 1
    got = {str(r.harvest_day): [r.records, r.deleted, r.malformed] for r in corpus.daily_record_counts(spark, data_dir(SCALE)).collect()}
    assert got == dict(per_day)
    q = Counter((r.source_file, str(r.harvest_day), r.xml) for r in corpus.corrupt_record_quarantine(spark, data_dir(SCALE)).collect())
    assert q == bad
    rc = corpus.record_count(spark, data_dir(SCALE)).first()
    assert rc.records == len(table)


def test_null_ratio_and_describe(spark, rows):
    n = len(rows)
    got = {r.field: (r.missing, r.ratio) for r in corpus.null_ratio(spark, data_dir(SCALE)).collect()}
    for f in ["title", "abstract", "body", "authors", "pages_count", "figures_count"]:
        missing = sum(1 for a in rows if a[f] is None)
        assert got[f] == (missing, missing / n)
    desc = {r.measure: r for r in corpus.describe_columns(spark, data_dir(SCALE)).collect()}
    values = {
        "pages_count": [a["pages_count"] for a in rows if a["pages_count"] is not None],
        "authors": [len(a["authors"]) for a in rows if a["authors"] is not None],
        "sections": [len(a["sections"]) for a in rows],
    }
    for m, v in values.items():
        assert desc[m]["count"] == len(v)
        assert desc[m]["mean"] == pytest.approx(statistics.fmean(v))
        assert desc[m]["stddev"] == pytest.approx(statistics.stdev(v))
        assert desc[m]["min"] == min(v) and desc[m]["max"] == max(v)


def test_stats_by_category_and_country(spark):
    latest = corpus.latest(spark, data_dir(SCALE)).collect()
    cats, countries = defaultdict(list), defaultdict(list)
    for a in latest:
        for c in {x.strip(" \t\n\r\f\x0b").lower() for x in a.categories}:
            cats[c].append(a)
        for c in {e.country for entry in (a.affiliations or []) for e in entry if e.country is not None}:
            countries[c].append(a)

    def mean(v):
        v = [x for x in v if x is not None]
        return statistics.fmean(v) if v else None

    got = {r.category: r for r in corpus.stats_by_category(spark, data_dir(SCALE)).collect()}
    assert set(got) == set(cats)
    for c, arts in cats.items():
        g = got[c]
        assert g.articles == len(arts)
        assert g.mean_pages == pytest.approx(mean([a.pages_count for a in arts]))
        assert g.mean_sections == pytest.approx(mean([len(a.sections) for a in arts]))
        assert g.mean_words == pytest.approx(mean([len(re.findall(r"[^\W]+", a.body or "")) for a in arts]))
    got = {r.country: r for r in corpus.stats_by_country(spark, data_dir(SCALE)).collect()}
    assert set(got) == set(countries)
    for c, arts in countries.items():
        assert got[c].articles == len(arts)
        assert got[c].mean_authors == pytest.approx(mean([len(a.authors) if a.authors is not None else None for a in arts]))


def test_stats_by_institution(spark):
    latest = corpus.latest(spark, data_dir(SCALE)).collect()
    arts, links, countries = defaultdict(set), Counter(), defaultdict(set)
    for a in latest:
        for entry in a.affiliations or []:
            for e in entry:
                if e.institution is None:
                    continue
                arts[e.institution].add(a.id)
                links[e.institution] += 1
                if e.country is not None:
                    countries[e.institution].add(e.country)
    got = {r.institution: (r.articles, r.author_links, r.countries) for r in corpus.stats_by_institution(spark, data_dir(SCALE)).collect()}
    assert got == {i: (len(arts[i]), links[i], len(countries[i])) for i in arts}


def test_harvest_latency(spark, table):
    import datetime

    lags = defaultdict(list)
    for r in table:
        root = xml_oracle.parse(r["xml"])
        stamp = xml_oracle.kid(xml_oracle.kid(root, "header"), "datestamp") if root is not None else None
        if stamp is None:
            continue
        try:
            ds = datetime.date.fromisoformat(xml_oracle.text(stamp).strip())
        except ValueError:
            continue
        day = datetime.date.fromisoformat(re.search(r"(\d{4}-\d{2}-\d{2})", r["source_file"]).group(1))
        lags[day].append((day - ds).days)
    got = {r.harvest_day: r for r in corpus.harvest_latency(spark, data_dir(SCALE)).collect()}
    assert set(got) == set(lags)
    for day, v in lags.items():
        g = got[day]
        assert (g.records, g.max_lag_days, g.late_records) == (len(v), max(v), sum(1 for x in v if x > 30))
        assert g.mean_lag_days == pytest.approx(statistics.fmean(v))
        assert g.median_lag_days in v


def test_corpus_statistics_report(spark, rows):
    measures = {
        "authors": [len(a["authors"]) if a["authors"] is not None else -1 for a in rows],
        "pages": [a["pages_count"] if a["pages_count"] is not None else -1 for a in rows],
        "figures": [a["figures_count"] if a["figures_count"] is not None else -1 for a in rows],
        "paragraphs": [len(a["paragraphs"]) for a in rows],
        "sections": [len(a["sections"]) for a in rows],
        "body_words": [len(re.findall(r"[^\W]+", a["body"] or "")) for a in rows],
    }
    want = {}
    for m, values in measures.items():
        lo, hi = float(min(values)), float(max(values))
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        n = [0] * 10
        for x in values:
            n[min(math.floor((x - lo) * 10 / (hi - lo)), 9)] += 1
        for b in range(10):
            want[(m, b)] = (lo + b * (hi - lo) / 10, lo + (b + 1) * (hi - lo) / 10, n[b])
    got = {(r.measure, r.bin): (r.lower, r.upper, r.n) for r in corpus.corpus_statistics_report(spark, data_dir(SCALE)).collect()}
    assert got == want
    hist = {r.bin: r.n for r in corpus.hist_authors(spark, data_dir(SCALE)).collect()}
    assert hist == {b: want[("authors", b)][2] for b in range(10)}
