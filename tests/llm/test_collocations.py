"""Collocations against a count of all phrases in plain Python, on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from vellum.llm import collocations


def expected(rows, least, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[k : k + n]) for n in range(1, 5) for k in range(len(words) - n + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    found = []
    for (lang, *words), a in candidates.items():
        if any(
            other[0] == lang and len(other) > len(words) + 1 and 100 * b >= 80 * a
            and any(list(other[k : k + len(words)]) == words for k in range(1, len(other)))
            for other, b in candidates.items()
        ):
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        found.append((lang, -score, -a, " ".join(words).encode(), l, r))
    out, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return out


@pytest.mark.parametrize("block, sent", [(1 << 24, 1 << 20), (300, 0)])
def test_equals_plain_python(spark, monkeypatch, block, sent):
    monkeypatch.setattr(collocations, "BLOCK", block)
    monkeypatch.setattr(collocations, "SENT", sent)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 20)
    pick = random.Random(5)
    vocabulary = ["New", "york", "city", "the", "of", "a", "É", "é", "x\x1cy", " ", "in front of", "as well as the", "a a a"]
    rows = []
    for _ in range(400):
        signs = pick.choices([" ", "  ", "\t", ". ", ",", "\n", "\r", "?"], [20, 1, 1, 2, 1, 1, 1, 1], k=30)
        rows.append((pick.choice(["en", "de", None, "und"]), "".join(w + s for w, s in zip(pick.choices(vocabulary, range(13, 0, -1), k=30), signs))))
    rows += [("en", None), ("en", ""), ("en", " .,"), (None, None), ("en", "word"), ("fr", "one two"), ("en", rows[0][1])]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS n", "2 AS block", "3 AS id").repartition(3)
    found = collocations.collocations(docs, least=12, top=25).collect()
    spark.conf.set(setting, before)
    wanted = expected(rows, 12, 25)
    assert len(wanted) > 60 and any(len(w[2].split(" ")) == 4 for w in wanted)
    assert sorted(map(tuple, found)) == wanted


def test_nothing_comes_of_nothing(spark):
    docs = spark.createDataFrame([(None, None), ("en", "a b")], "lang string, text string")
    assert collocations.collocations(docs).collect() == []
    assert collocations.collocations(docs.limit(0)).collect() == []
