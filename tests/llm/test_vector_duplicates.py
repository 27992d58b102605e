"""Near-duplicate vectors against a comparison of all pairs, on small made-up vectors."""

import numpy as np
import pytest

from vellum.llm import vector_duplicates


def expected(rows, threshold):
    """Links and smallest reachable key of every row, by comparing all pairs."""
    usable = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and any(v) and label is not None for _, v, label in rows]
    links = [set() for _ in rows]
    for i, (_, a, la) in enumerate(rows):
        for j, (_, b, lb) in enumerate(rows[:i]):
            if usable[i] and usable[j] and la == lb:
                x, y = np.array(a) / np.abs(a).max(), np.array(b) / np.abs(b).max()
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= threshold:
                    links[i].add(j)
                    links[j].add(i)
    out = []
    for i, (key, *_) in enumerate(rows):
        seen, open_ = {i}, [i]
        while open_:
            for j in links[open_.pop()] - seen:
                seen.add(j)
                open_.append(j)
        least = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        out.append((key, len(links[i]), least, key == least))
    return sorted(out, key=str)


@pytest.mark.parametrize("tile", [2048, 16])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_duplicates, "TILE", tile)
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(12, 10))
    rows = [(k, (centres[k % 12] + pick.normal(size=10) * 0.12).tolist(), k % 3) for k in range(240)]
    rows += [(300 + k, rows[5][1], 2) for k in range(30)]  # copies
    rows += [(400, [3.0 * x for x in rows[5][1]], 2), (401, [1e200 * x for x in rows[5][1]], 2), (402, [-x for x in rows[5][1]], 2)]
    rows += [(500, None, 1), (501, [], 1), (502, [0.0] * 10, 1), (503, rows[5][1], None), (504, [float("nan")] + [1.0] * 9, 1)]
    rows += [(505, [None] + [1.0] * 9, 1), (None, rows[7][1], 1), (8, rows[20][1], 2), (7, rows[7][1], 1), (None, None, None)]
    found = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 AS tile", "2 AS v")
    found = vector_duplicates.near_duplicate_vectors(found.repartition(4), 0.98).collect()
    wanted = expected(rows, 0.98)
    assert sum(n > 1 for _, n, *_ in wanted) > 100
    assert sorted(map(tuple, found), key=str) == wanted


def test_one_vector_and_none(spark):
    one = spark.createDataFrame([(3, [1.0, 2.0], "a")], "vec_id long, embedding array<float>, label string")
    assert [tuple(r) for r in vector_duplicates.near_duplicate_vectors(one).collect()] == [(3, 0, 3, True)]
    assert vector_duplicates.near_duplicate_vectors(one.limit(0)).collect() == []


def test_dense_and_sparse_tiles_give_the_same_pairs():
    pick = np.random.default_rng(5)
    close = pick.normal(size=40) + pick.normal(size=(150, 40)) * 0.1
    vectors = np.concatenate([close, pick.normal(size=(850, 40))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    every = np.arange(1000)
    for rows in (every, every[:150]):
        i, j = vector_duplicates.close_pairs(vectors, rows, every, 0.98)
        assert set(zip(i.tolist(), j.tolist())) == {(a, b) for a, b in np.argwhere(unit[rows] @ unit.T >= 0.98).tolist()}
