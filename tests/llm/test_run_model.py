"""The language model kept in tables, against a plain Python version over made-up texts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np

from vellum.llm import run_model
from vellum.llm.language_model import discounts

from test_models import NORTH, SOUTH, sentence


def plain_model(texts):
    """Probability of the last of five bytes after the others, one dictionary for each length of run."""
    seen = run_model.alike()
    coded = [tuple(seen[list(t.encode())]) for t in texts]
    counts = {5: Counter(c[k : k + 5] for c in coded for k in range(len(c) - 4))}
    for n in (4, 3, 2, 1):
        counts[n] = Counter(run[1:] for run in counts[n + 1])
    taken = {n: discounts([sum(v == k for v in c.values()) for k in range(1, 5)]) for n, c in counts.items()}
    after = {n: defaultdict(list) for n in counts}
    for n, c in counts.items():
        for run, v in c.items():
            after[n][run[:-1]].append(v)

    def probability(run):
        if not run:
            return 1 / 256
        n, lower = len(run), probability(run[1:])
        known = after[n].get(run[:-1])
        if not known:
            return lower
        left = counts[n][run] - taken[n][min(counts[n][run], 3)]
        return (left + sum(taken[n][min(v, 3)] for v in known) * lower) / sum(known)

    def surprise(text):
        codes = tuple(seen[list((text or "").encode())])
        return -sum(math.log(probability(codes[k : k + 5])) for k in range(len(codes) - 4))

    return surprise


def test_surprise_equals_a_plain_model(spark):
    pick = random.Random(4)
    fitted = [sentence(pick, NORTH, 30) for _ in range(20)]
    told = fitted[:3] + [sentence(pick, SOUTH, 20), "Ünlike 1 2 3 %$#", "same", "exact", "", None] + ["copy of a text"] * 3
    model = run_model.RunModel(spark.createDataFrame([(t,) for t in fitted], "text string"))
    plain = plain_model(fitted)
    docs = spark.createDataFrame([(k, t, {"k": 1}) for k, t in enumerate(told)], "id long, text string, extra map<string,int>")
    for unit_bytes in (1 << 20, 100):
        found = model.surprise(docs, "text", unit_bytes).collect()
        assert sorted(r.id for r in found) == list(range(len(told)))
        for r in found:
            assert r.text == told[r.id] and r.extra == {"k": 1}
            assert r.runs == max(len((r.text or "").encode()) - 4, 0)
            assert math.isclose(r.total, plain(r.text), rel_tol=1e-4, abs_tol=1e-4)


def test_packed_runs_are_whole_and_short():
    found = np.unique(np.random.default_rng(3).integers(0, 256**5, 20_000))
    for some in (found, found[:1], found[:0]):
        data = run_model.packed(some)
        assert len(data) == 5 * len(some)
        assert run_model.unpacked(data).tolist() == some.tolist()
