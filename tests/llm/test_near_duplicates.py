"""Near duplicates and fingerprint search against brute force over made-up texts."""

import random

import xxhash
from pyspark.sql import functions as F

from vellum.llm import document_fingerprints, near_duplicates
from vellum.llm.graphs import components, meetings

SCHEMA = "doc_id long, text string, fingerprint string"


def simhash(text, width=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + width]) for k in range(max(len(words) - width + 1, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(keys, linked):
    """Smallest key reachable from each key, by repeated relaxation."""
    root, changed = {k: k for k in keys}, True
    while changed:
        changed = False
        for a in keys:
            for b in keys:
                if linked(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def made_up(seed=1, n=120):
    pick = random.Random(seed)
    texts = [None, "", " \t\n", "One", "one", "Zwei Wörter", "x " * 30_000, "a b c " * 4]
    while len(texts) < n:
        words = [f"w{pick.randrange(5000)}" for _ in range(pick.choice([3, 40, 400]))]
        texts.append(" ".join(words))
        for _ in range(pick.randrange(4)):
            copy = list(words)
            copy[pick.randrange(len(copy))] = "changed"
            texts += [" ".join(copy).upper(), "  ".join(copy)]
    return texts


def test_groups_match_brute_force(spark):
    rows = [(k * 7 % 1009, text, "clash") for k, text in enumerate(made_up())]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {k: simhash(text) for k, text, _ in rows}
    expected = roots(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == expected
    assert len(set(expected.values())) < len(expected) - 20


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d", "x"), (3, "A b  c d", "y"), (9, "quite another text here", "z"), (None, "a b c d", "n")]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "fingerprint"]
    assert {(r.doc_id, r.fingerprint) for r in kept.collect()} == {(3, "y"), (9, "z"), (None, "n")}


def test_rows_that_share_a_key_are_judged_by_their_texts(spark):
    rows = [(1, "the first text of them all"), (5, "the first text of them all"), (5, "another one that stands nowhere else")]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicates(empty).collect() == []
    assert document_fingerprints.within_radius(document_fingerprints.fingerprints(empty)).collect() == []


def test_large_buckets_are_cut_and_every_two_items_meet(spark):
    postings = spark.range(500).select(F.lit(1).alias("bucket"), "id")
    lists = [[i.id for i in r["items"]] for r in meetings(postings, block=60).collect()]
    assert max(map(len, lists)) < 250
    assert {(a, b) for items in lists for a in items for b in items} == {(a, b) for a in range(500) for b in range(500)}


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(5, k) for k in range(6, 40)] + [(70, 70), (81, 80), (80, 81)]
    found = {r.item: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(100, 161)}, **{k: 5 for k in range(5, 40)}, 80: 80, 81: 80}


def test_search_counts_all_fingerprints_within_the_radius(spark):
    pick = random.Random(3)
    prints = []
    for _ in range(60):
        base = pick.getrandbits(64)
        for _ in range(pick.randrange(1, 12)):
            prints.append(base ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(4))))
    prints += prints[:20] + [0, 0, 2**64 - 1]
    rows = [(p - (p >> 63 << 64),) for p in prints]
    found = document_fingerprints.within_radius(spark.createDataFrame(rows, "fingerprint long"), radius=3).collect()
    expected = {p: sum((p ^ q).bit_count() <= 3 for q in prints) for p in prints}
    assert {r.fingerprint % 2**64: r.near for r in found} == expected


def test_fingerprints_follow_the_text(spark):
    pick = random.Random(5)
    words = [[f"w{pick.randrange(10**6)}" for _ in range(300)] for _ in range(2)]
    rows = [(1, " ".join(words[0])), (2, " ".join(words[0][:200] + words[1][:100])), (3, " ".join(words[1])), (4, " ".join(words[0])), (5, None), (6, "")]
    found = {r.doc_id: r.fingerprint for r in document_fingerprints.fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    differ = {k: ((found[1] ^ found[k]) % 2**64).bit_count() for k in found}
    assert differ[4] == 0 and differ[2] < differ[3] and found[5] == found[6] == 0
