"""Near-duplicate vectors by cosine, compared tile by tile with the most telling dimensions first.

Vectors of a group are sorted along the principal components of the table and cut into tiles.  Two
tiles are compared unless their ranges lie too far apart.  Within a comparison the vectors are
turned onto the principal components of the tiles, so that most of what tells them
apart stands in the leading dimensions.  Products add up over these first; what the other dimensions
can still add is bounded by the lengths of the vectors' remaining parts, and a pair is given up
as soon as it cannot reach the threshold.

Nothing lists all pairs: each comparison returns, for a vector, its number of links and one link that holds its component together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.indexing import dense_index
from vellum.llm.graphs import components
from vellum.llm.texts import stored
from vellum.llm.vector_search import usable
from vellum.operators.skew import salt_join_sides

#: Vectors in a tile, and rows of a tile that are compared at once.
TILE, STRIP = 2048, 64
#: Dimensions in the first step; every further step doubles them.
LEADING = 8
#: Components that tiles are sorted by.
SORTED_BY = 3
#: Rounding error allowed for; pairs this close to the threshold are decided on the vectors as given.
SLACK = 1e-9


def unit_length(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows divided by their largest component, which keeps squares in range, and brought to length one."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled, scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def lengths_left(x: np.ndarray, steps: list[int]) -> np.ndarray:
    """For each row, the length of what follows the first ``steps[k]`` dimensions."""
    rest = np.cumsum((x**2)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.column_stack([rest[:, k] if k < x.shape[1] else np.zeros(len(x)) for k in steps]))


def close_pairs(vectors: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (i in ``left``, j in ``right``) of rows with a cosine of at least ``threshold``; no row is zero.

    For vectors of length one, ``2 - 2 cos`` is the squared distance, which stays the same when all are
    moved and turned.  So they are moved to their common mean and turned onto their principal components.
    """
    scaled, unit = unit_length(vectors)
    moved = unit - unit.mean(axis=0)
    turned = moved @ np.linalg.eigh(moved.T @ moved)[1][:, ::-1]
    steps = [LEADING]
    while steps[-1] < turned.shape[1]:
        steps.append(2 * steps[-1])
    rest = lengths_left(turned, steps)
    half = (turned**2).sum(axis=1) / 2
    other = turned[right]
    pairs = []
    for start in range(0, len(left), STRIP):
        rows = left[start : start + STRIP]
        # A pair is close if its product reaches this.
        needed = half[rows, None] + half[right] - (1 - threshold) - SLACK
        product = turned[rows, :LEADING] @ other[:, :LEADING].T
        near = product + rest[rows, :1] * rest[right, 0] >= needed
        if near.mean() > 0.1:  # a dense tile is faster as one product
            i, j = np.nonzero(turned[rows] @ other.T >= needed)
        else:
            i, j = np.nonzero(near)
            product, needed = product[i, j], needed[i, j]
            for k in range(1, len(steps)):
                part = slice(steps[k - 1], steps[k])
                product += np.einsum("ij,ij->i", turned[rows[i], part], other[j, part])
                keep = product + rest[rows[i], k] * rest[right[j], k] >= needed
                i, j, product, needed = i[keep], j[keep], product[keep], needed[keep]
        pairs.append((rows[i], right[j]))
    i, j = (np.concatenate(x) for x in zip(*pairs))
    gap = ((unit[i] - unit[j]) ** 2).sum(axis=1) / 2 - (1 - threshold)
    unsure = np.flatnonzero(np.abs(gap) <= 2 * SLACK)
    a, b = scaled[i[unsure]], scaled[j[unsure]]
    keep = gap < 0
    keep[unsure] = (a * b).sum(axis=1) / np.sqrt((a**2).sum(axis=1) * (b**2).sum(axis=1)) >= threshold
    return i[keep], j[keep]


def smallest_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the smallest one that the links (i, j) lead to, itself included."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        for end in (i, j):
            np.minimum.at(new, end, low)
            np.minimum.at(new, root[end], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of a matrix in double precision."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _tiled(classes: DataFrame) -> DataFrame:
    """Numbers the vectors (``place``) by group and along the leading principal components, and cuts them into tiles.

    Adds ``at``, the vector's place on these components.
    """
    first = classes.select(F.size("v").alias("n")).first()
    n = first["n"] if first else 0
    leading = np.eye(n)[:, :SORTED_BY]
    if n and len(classes.take(2)) == 2:
        units = Normalizer(inputCol="x", outputCol="unit").transform(classes.select(array_to_vector(F.col("v").cast("array<double>")).alias("x")))
        leading = PCA(k=min(SORTED_BY, n), inputCol="unit", outputCol="at").fit(units).pc.toArray()
    leading = classes.sparkSession.sparkContext.broadcast(leading)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = unit_length(_matrix(batch.column("v")))[1] @ leading.value
                yield batch.append_column("at", pa.array(list(at), pa.list_(pa.float64())))

    schema = ", ".join(f"`{name}` {kind}" for name, kind in classes.dtypes)
    placed = classes.mapInArrow(place, f"{schema}, at array<double>")
    cells = F.transform("at", lambda x: F.floor(x * 4))
    numbered = dense_index(placed, [F.col("label"), cells, F.col("v")], "place")
    return stored(numbered.withColumn("tile", F.floor(F.col("place") / TILE)), "tiles")


def _meetings(placed: DataFrame, threshold: float) -> DataFrame:
    """Which tiles have to be compared: ``low``, ``high`` and, on a row for each of the two, ``tile``.

    Tiles follow the order of the groups, so two tiles share a group only if the first ends with the
    one that the second begins with.  The distance of their ranges must not exceed that of the farthest linked vectors.
    """
    ranges = [f(F.get("at", F.lit(k))).alias(f"{name}{k}") for k in range(SORTED_BY) for name, f in (("from", F.min), ("to", F.max))]
    tiles = placed.groupBy("tile").agg(F.min("label").alias("first"), F.max("label").alias("last"), *ranges)
    a, b = tiles.alias("a"), tiles.alias("b")

    def gap(k: int) -> Column:
        return F.coalesce(F.greatest(F.col(f"b.from{k}") - F.col(f"a.to{k}"), F.col(f"a.from{k}") - F.col(f"b.to{k}"), F.lit(0.0)), F.lit(0.0))

    near = sum((gap(k) ** 2 for k in range(SORTED_BY)), F.lit(0.0)) <= 2 - 2 * threshold + SLACK
    others = a.join(b, (F.col("a.last") == F.col("b.first")) & (F.col("a.tile") < F.col("b.tile")) & near)
    pairs = others.select(F.col("a.tile").alias("low"), F.col("b.tile").alias("high")).union(tiles.select("tile", "tile"))
    return pairs.select("low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("tile"))


def _compared(table: pa.Table, threshold: float) -> pa.Table:
    """Links between the two tiles that the rows belong to, or within one: ``place``, ``links`` and ``root`` of linked rows."""
    place, tile, held = (table.column(c).to_numpy() for c in ("place", "tile", "held"))
    label = table.column("label").combine_chunks().dictionary_encode().indices.to_numpy()
    low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
    i, j = close_pairs(_matrix(table.column("v")), np.flatnonzero(tile == low), np.flatnonzero(tile == high), threshold)
    keep = (label[i] == label[j]) & ((low != high) | (i < j))
    i, j = i[keep], j[keep]
    links = np.bincount(i, held[j], len(place)) + np.bincount(j, held[i], len(place))
    linked = np.flatnonzero(links)
    root = smallest_reachable(len(place), i, j)
    return pa.table({"place": place[linked], "links": links[linked].astype(np.int64), "root": place[root[linked]]})


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, key: str = "vec_id", vector: str = "embedding", group: str = "label"
) -> DataFrame:
    """One row per vector: the key, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their groups are equal and not null and their cosine, in double precision, is at
    least ``threshold``.  ``component_id`` is the smallest key reachable over links, itself included, and
    ``kept`` marks the rows that have it.  Vectors that are null, empty, zero or not finite link with nothing; all
    others have one length.  Every row counts as a vector of its own, also one with a repeated key.  A
    null key is passed over by ``component_id``, which is null only where no other key can be reached.  An empty
    table gives no rows.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(group).alias("label"), F.col(vector).alias("v"))
    rows = rows.withColumn("compared", usable("v") & F.col("label").isNotNull())
    # Equal vectors enter the comparison once, with the number of rows they stand for.
    classes = rows.where("compared").groupBy("label", "v").agg(F.min("id").alias("item"), F.count("*").alias("held"))
    placed = _tiled(stored(classes, "vectors"))
    met = placed.join(_meetings(placed, threshold), "tile").select("low", "high", "tile", "place", "label", "held", "v")
    compared = met.groupBy("low", "high").applyInArrow(lambda table: _compared(table, threshold), "place long, links long, root long")
    found = stored(compared, "vector-links")

    tied = placed.select("place", "item").join(
        components(found.select(F.col("place").alias("a"), F.col("root").alias("b"))).withColumnRenamed("item", "place"), "place"
    )
    least = tied.groupBy("component").agg(F.min("item").alias("component_id"))
    tied, least = salt_join_sides(tied, least, ["component"], "place", "component", TILE)
    named = tied.join(least, ["component", "salt"]).select("place", "component_id")
    links = found.groupBy("place").agg(F.sum("links").alias("links"))
    told = placed.join(links, "place", "left").join(named, "place", "left").select(
        F.xxhash64("v").alias("code"), F.col("label").alias("_label"), F.col("v").alias("_v"),
        (F.coalesce("links", F.lit(0)) + F.col("held") - 1).alias("n_links"), F.coalesce("component_id", "item").alias("component_id"),
    )
    # A vector that many rows repeat is joined back in blocks.
    asked, told = salt_join_sides(rows.where("compared").withColumn("code", F.xxhash64("v")), told, ["code"], "id", "code", TILE)
    same = (asked["code"] == told["code"]) & (asked["salt"] == told["salt"]) & (F.col("label") == F.col("_label")) & (F.col("v") == F.col("_v"))
    joined = asked.join(told, same).select("id", "n_links", "component_id")
    alone = rows.where("NOT compared").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return joined.union(alone).select(F.col("id").alias(key), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
