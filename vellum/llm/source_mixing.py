"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected ``target / source size`` times.  Running
over the source's documents in a fixed order, the expected copies add up; a
document is emitted once for each whole number that the sum, shifted by one
random offset per source, crosses on it.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.texts import WORD

#: Every size class of a source is dealt over so many parts, so that a large source is not one sorted group.
PARTS = 64


def word_count(text: str | Column) -> Column:
    """The number of words of a text, zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Gives the sources in code-point order, null last, the weights in turn; one row per source comes in."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), rank % len(weights) + 1))


def targets(sizes: DataFrame, limit: float = 3.0) -> DataFrame:
    """Adds ``target`` to ``source``, ``source_size`` and ``weight``: each source's share of the total size.

    Shares are in proportion to the weights and stop at ``limit`` times the source's size; what is above
    is shared again by weight until none is above.  With the sources in order of limit by weight, the
    full ones come first, and the level that the rest reach follows from running sums.  There is one row per source.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    most = F.col("source_size") * F.lit(float(limit))
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    level = sizes.withColumn("_level", left / F.sum("weight").over(after))
    return level.withColumn("target", F.least(most, F.max("_level").over(every) * F.col("weight"))).drop("_level")


def mixed(docs: DataFrame, weights: tuple[float, ...], size: Column, source: str = "source", limit: float = 3.0, seed: int = 42) -> DataFrame:
    """How often the mix takes each document: ``doc`` (the input row), ``size``, ``source_size``, ``target``, ``copies``.

    ``size`` measures a document.  Sources take the weights in turn, in code-point order, null (a
    source like any other) last.  ``limit`` (a whole number or more) bounds the copies of a document.
    Documents run in order of size, so each source's taken size comes near its
    target; equal rows are interchangeable.  The same input and seed give the
    same result.  A source of size zero has target zero and gives no copies; an
    empty table gives no rows.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.col(source).alias("source"), size.alias("size"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    shares = targets(cycled_weights(sizes, weights), limit)
    # Documents of about one size share a class; its parts follow each other in a fixed order.
    mark = F.xxhash64(F.lit(seed), "doc")
    rows = rows.select("*", mark.alias("mark"), F.floor(F.log2(F.col("size") + 1) * 8).alias("class"), F.pmod(mark, F.lit(PARTS)).alias("part"))
    counts = rows.groupBy("source", "class", "part").count()
    earlier = Window.partitionBy("source").orderBy("class", "part").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        counts.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
        .join(shares.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own")))
        .select(
            F.col("source").alias("_source"), F.col("class").alias("_class"), F.col("part").alias("_part"), "before", "source_size", "target",
            F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("expected"),
            (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / F.lit(float(1 << 30))).alias("offset"),
        )
    )
    within = Window.partitionBy("source", "class", "part").orderBy("size", "mark")
    ranked = rows.withColumn("rank", F.row_number().over(within))
    placed = ranked.join(
        plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("class") == F.col("_class")) & (F.col("part") == F.col("_part"))
    )
    position = F.col("before") + F.col("rank")
    crossed = F.floor(position * F.col("expected") + F.col("offset")) - F.floor((position - 1) * F.col("expected") + F.col("offset"))
    return placed.select("doc", "size", "source_size", "target", crossed.cast("long").alias("copies"))


def mixture(docs: DataFrame, weights: tuple[float, ...], source: str = "source", text: str = "text", limit: float = 3.0, seed: int = 42) -> DataFrame:
    """The mixed documents themselves: every document as often as the mix takes it, measured in words."""
    taken = mixed(docs, weights, word_count(docs[text]), source, limit, seed).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
