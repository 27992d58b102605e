"""Groups of linked items, found without listing all pairs of a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.texts import stored


def meetings(postings: DataFrame, block: int = 2048) -> DataFrame:
    """Lists of items that share a bucket, short enough for one task.

    ``postings`` has ``bucket`` and any other columns.  A bucket of up to about
    ``block`` items is one list.  A larger one is cut into blocks, and every two
    blocks meet in one list, so any two items of a bucket meet and no task gets
    the whole bucket.  Returns ``low`` and ``high`` (the two blocks, equal for a
    block by itself) and ``items``, an array of structs with ``part`` (the item's
    block) and the other columns.  Items alone in their bucket are left out.
    """
    columns = [c for c in postings.columns if c != "bucket"]
    large = postings.groupBy("bucket").agg(F.count("*").alias("held")).where(F.col("held") > block)
    parts = postings.join(large, "bucket", "left").select(
        "bucket", *columns, F.coalesce(F.ceil(F.col("held") / block), F.lit(1)).cast("int").alias("parts")
    )
    parts = parts.withColumn("part", F.pmod(F.xxhash64(*columns), F.col("parts")).cast("int"))
    met = parts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return (
        met.groupBy("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list(F.struct("part", *columns)).alias("items"))
        .where(F.size("items") > 1)
        .select("low", "high", "items")
    )


def components(edges: DataFrame) -> DataFrame:
    """The smallest item reachable from each linked item: ``item``, ``component``.

    ``edges`` has two long columns ``a`` and ``b``; items without an edge to another item
    are not returned.  Alternating star contraction (Kiveris et al., 2014): each
    round hangs neighbours on the smallest item near them, until only stars are left.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("item"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("item"), F.col("b").alias("component")).distinct()
            )
        seen = state
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(nearest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = stored(small.select("e.*").where("a <> b").distinct(), "links")
