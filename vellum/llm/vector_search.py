"""Approximate nearest neighbours by inner product, on robust-pruned graphs.

Distinct vectors are dealt over about 16 shards, which grow with the table, so that a query
walks equally many graphs in a larger one.  Each shard holds a directed graph: a greedy
search for every vector proposes neighbours, and pruning keeps a neighbour only if no
closer one that is kept already lies much nearer to it, so edges point in all directions.  A query walks each shard's graph with a beam
of the best vectors found so far; the shards' best are merged.

The largest inner product is the nearest neighbour once each vector is given one more
component that brings all to the same length.  A shard holds vectors of about one length (within a factor of two), so
that this component never outweighs the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.texts import stored

#: Edges of a vector after pruning and before it is pruned again, and how much nearer a kept neighbour must be to replace another.
DEGREE, CROWDED, RELAXED = 48, 64, 1.2
#: Width of the beam in building and in searching.
BUILD_BEAM, SEARCH_BEAM = 96, 96
#: Shards, about, however many vectors there are, the fewest and most vectors worth one, and queries that search it at once.
SHARDS, SMALLEST, LARGEST, BLOCK = 16, 512, 1 << 17, 256
#: Queries, about, that are sent to a shard together.
ASKED = 1 << 14


def search(points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest points found for each query, nearest first (-1 for none), and the points whose edges were followed."""
    rows = np.arange(len(queries))
    squares = np.einsum("ij,ij->i", points, points)
    ids = np.full((len(queries), beam), -1)
    far = np.full(ids.shape, np.inf, np.float32)
    ids[:, 0], far[:, 0] = start, squares[start] - 2 * queries @ points[start]
    followed, seen = np.zeros(ids.shape, bool), np.zeros((len(queries), len(points)), bool)
    seen[:, start] = True
    trail = []
    while True:
        waiting = ~followed & (ids >= 0)
        rows = np.flatnonzero(waiting.any(axis=1))
        if not len(rows):
            return ids, np.stack(trail, axis=1)
        at = waiting[rows].argmax(axis=1)
        node = ids[rows, at]
        followed[rows, at] = True
        step = np.full(len(queries), -1)
        step[rows] = node
        trail.append(step)
        near = edges[node]
        fresh = (near >= 0) & ~seen[rows[:, None], near]
        row, place = np.nonzero(fresh)
        seen[rows[row], near[row, place]] = True
        gap = np.full(near.shape, np.inf, np.float32)
        gap[row, place] = squares[near[row, place]] - 2 * np.einsum("ij,ij->i", points[near[row, place]], queries[rows[row]])
        every = np.concatenate([far[rows], gap], axis=1)
        order = np.argsort(every, axis=1, kind="stable")[:, :beam]
        far[rows] = np.take_along_axis(every, order, axis=1)
        ids[rows] = np.where(np.isinf(far[rows]), -1, np.take_along_axis(np.concatenate([ids[rows], near], axis=1), order, axis=1))
        followed[rows] = np.take_along_axis(np.concatenate([followed[rows], np.zeros(near.shape, bool)], axis=1), order, axis=1)


def pruned(points: np.ndarray, nodes: np.ndarray, proposed: np.ndarray) -> np.ndarray:
    """Up to :data:`DEGREE` diverse neighbours of each node among those proposed (-1 for none)."""
    proposed = np.sort(proposed, axis=1)
    bad = (proposed < 0) | (proposed == nodes[:, None])
    bad[:, 1:] |= proposed[:, 1:] == proposed[:, :-1]
    others = points[proposed]
    gap = np.where(bad, np.inf, ((others - points[nodes][:, None]) ** 2).sum(axis=2))
    squares = (others**2).sum(axis=2)
    left, rows = gap.copy(), np.arange(len(nodes))
    out = np.full((len(nodes), DEGREE), -1)
    for k in range(DEGREE):
        at = left.argmin(axis=1)
        found = np.isfinite(left[rows, at])
        if not found.any():
            break
        out[found, k] = proposed[rows, at][found]
        kept = others[rows, at]
        between = squares + (kept**2).sum(axis=1)[:, None] - 2 * np.matmul(others, kept[:, :, None])[:, :, 0]
        left[RELAXED**2 * between <= gap] = np.inf
        left[rows, at] = np.inf
    # Free places go to the nearest of the others, which helps where most vectors lie close together.
    gap[(proposed[:, :, None] == out[:, None]).any(axis=2)] = np.inf
    order = np.argsort(gap, axis=1, kind="stable")[:, :DEGREE]
    rest = np.where(np.isinf(np.take_along_axis(gap, order, axis=1)), -1, np.take_along_axis(proposed, order, axis=1))
    taken = (out >= 0).sum(axis=1)[:, None]
    place = np.arange(DEGREE) - taken
    inside = (place >= 0) & (place < rest.shape[1])
    return np.where(inside, np.take_along_axis(rest, np.clip(place, 0, rest.shape[1] - 1), axis=1), out)


def graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges of every point, and the point where searches start."""
    start = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    edges = np.full((len(points), CROWDED), -1, np.int32)
    order = np.random.default_rng(0).permutation(len(points))
    order = order[order != start]
    done = 0
    while done < len(order):
        nodes = order[done : done + min(max(done, 1), BLOCK)]
        found, trail = search(points, edges, start, points[nodes], BUILD_BEAM)
        edges[nodes, :DEGREE] = pruned(points, nodes, np.concatenate([found, trail], axis=1))
        source = np.repeat(nodes, DEGREE)
        back = edges[nodes, :DEGREE].ravel()
        source, back = source[back >= 0], back[back >= 0]
        by = np.argsort(back, kind="stable")
        target, first, count = np.unique(back[by], return_index=True, return_counts=True)
        row, place = np.repeat(np.arange(len(target)), count), np.arange(len(by)) - np.repeat(first, count)
        held = (edges[target] >= 0).sum(axis=1)
        room = held + count <= CROWDED
        here = room[row]
        edges[target[row[here]], held[row[here]] + place[here]] = source[by][here]
        arriving = np.full((len(target), count[~room].max(initial=1)), -1)
        arriving[row[~here], place[~here]] = source[by][~here]
        for wide in (False, True):  # nodes with many new neighbours apart, to keep the arrays small
            own = ~room & ((count > DEGREE) == wide)
            for k in range(0, own.sum(), 512 if not wide else 16):
                some = np.flatnonzero(own)[k : k + (512 if not wide else 16)]
                near = np.concatenate([edges[target[some]], arriving[some, : count[some].max()]], axis=1)
                edges[target[some], :DEGREE], edges[target[some], DEGREE:] = pruned(points, target[some], near), -1
        done += len(nodes)
    return edges, start


def usable(vector: str | Column) -> Column:
    """Whether a vector takes part: not null, not empty or zero, and all components finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query the ``k`` vectors found with the largest inner product: ``query_id``, ``rank``, the key and ``score``.

    A query's own key is no answer; ties go to the smaller key.  Equal vectors stand in the index
    once, with their smallest ``k + 1`` keys, which is all that an answer can hold.  Vectors that are null, empty, zero or
    not finite take no part, nor do null keys; all others have one length.  Repeated rows count once.  An empty table
    or query set gives no rows.
    """

    def taking_part(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
        return rows.where(usable("v") & F.col("id").isNotNull()).distinct()

    ranked = taking_part(vectors).withColumn("n", F.row_number().over(Window.partitionBy("v").orderBy("id"))).where(F.col("n") <= k + 1)
    grouped = ranked.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    classes = stored(grouped.withColumn("top", F.array_max(F.transform("v", F.abs))), "vectors")
    # The power of two below each length; the largest component is taken out first, so that no square is out of range.
    length = F.log2("top") + F.log2(F.aggregate("v", F.lit(0.0), lambda a, x: a + (x / F.col("top")) ** 2)) / 2
    classes = classes.withColumn("length", F.floor(length))
    size = min(max(classes.count() / SHARDS, SMALLEST), LARGEST)
    plan = classes.groupBy("length").agg(F.greatest(F.lit(1), F.round(F.count("*") / size).cast("long")).alias("parts"))  # a row for each power of two at most
    plan = plan.withColumn("before", F.sum("parts").over(Window.orderBy("length")) - F.col("parts"))
    shards = plan.agg(F.sum("parts")).first()[0] or 1

    def build(table: pa.Table) -> pa.Table:
        vectors = _matrix(table.column("v"))
        edges, start = graph(_of_one_length(vectors))
        ids = table.column("ids").combine_chunks()
        return pa.table(
            {
                "shard": table.column("shard")[:1],
                "start": pa.array([start], pa.int32()),
                "vectors": pa.array([vectors.tobytes()], pa.binary()),
                "edges": pa.array([edges.astype("<i4").tobytes()], pa.binary()),
                "ids": pa.array([ids.to_pylist()], pa.list_(pa.list_(pa.int64()))),
            }
        )

    dealt = classes.join(F.broadcast(plan), "length").withColumn("shard", (F.col("before") + F.pmod(F.xxhash64("v"), F.col("parts"))).cast("int"))
    tasks = 4 * int(shards)  # more than shards, so that few tasks get two
    index = stored(dealt.repartition(tasks, "shard").groupBy("shard").applyInArrow(build, "shard int, start int, vectors binary, edges binary, ids array<array<bigint>>"), "index")

    asked = taking_part(queries).select(F.col("id").alias("query"), F.col("v").alias("asked"))
    blocks = -(-asked.count() // ASKED) or 1
    asked = asked.groupBy(F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("query", "asked")).alias("asked"))
    # Every block of queries visits every shard.
    visits = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(int(shards) - 1))))
    visits = visits.repartition(tasks, "shard").join(index.repartition(tasks, "shard").hint("merge"), "shard")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield from _answers(*(batch.column(c)[row] for c in ("asked", "vectors", "edges", "start", "ids")), k)

    found = visits.select("asked", "vectors", "edges", "start", "ids").mapInArrow(walk, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(key), "score")


def _matrix(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of a matrix."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _of_one_length(vectors: np.ndarray) -> np.ndarray:
    """The vectors, scaled alike, with one more component that brings all to length one."""
    scaled = vectors / np.abs(vectors).max()
    squares = (scaled**2).sum(axis=1)
    return (np.column_stack([scaled, np.sqrt(squares.max() - squares)]) / np.sqrt(squares.max())).astype(np.float32)


def _answers(asked, vectors, edges, start, ids, k: int) -> Iterator[pa.RecordBatch]:
    """The best answers of one shard to a list of queries, with exact scores."""
    every, towards = asked.values.field("query").to_numpy(), _matrix(asked.values.field("asked"))
    vectors = np.frombuffer(vectors.as_buffer(), np.float64).reshape(-1, towards.shape[1])
    edges = np.frombuffer(edges.as_buffer(), "<i4").reshape(len(vectors), -1)
    points, members = _of_one_length(vectors), ids.as_py()
    for at in range(0, len(every), BLOCK):
        own, queries = every[at : at + BLOCK], towards[at : at + BLOCK]
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)  # the length of a query changes no order
        scaled = np.column_stack([scaled, np.zeros(len(queries))]).astype(np.float32)
        near, _ = search(points, edges, start.as_py(), scaled, max(SEARCH_BEAM, 2 * k))
        scores = np.where(near >= 0, (vectors[near] * queries[:, None]).sum(axis=2), -np.inf)
        out = []
        for query, row, score in zip(own.tolist(), near, scores):
            best = np.argsort(-score, kind="stable")[: k + 1]
            # Classes with the same score as the last one may hold smaller keys.
            best = np.flatnonzero((score >= score[best[-1]]) & (row >= 0))
            found = [(-score[c], i) for c in best for i in members[row[c]] if i != query]
            out += [(query, i, -s) for s, i in sorted(found)[:k]]
        columns = list(zip(*out)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "id", "score"])
