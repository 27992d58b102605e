"""Cutting the hot keys of a join into blocks, so no single task receives a whole hot group.

A key that holds a large share of all rows (one LSH bucket, one common slot)
would send all of its rows to one task.  The rows of such a key are cut into
blocks of about ``hot_rows`` rows on each side, by a hash of an id, and every
pair of blocks gets a salt of its own: a row is repeated once for each block
of the other side.  A task then compares one block with one block, however
large the key is.  Other keys are one block on both sides and are not repeated.

The table of hot keys is joined as a broadcast: it has at most
``total rows / hot_rows`` entries, a bound that holds whatever the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salt_join_sides(
    left: DataFrame, right: DataFrame, keys: list[str], left_id: str, right_id: str, hot_rows: int = 50_000
) -> tuple[DataFrame, DataFrame]:
    """Adds ``salt`` to both sides of a join on ``keys``; join them on ``keys + ['salt']``.

    Every matching pair still meets exactly once.  Finding the hot keys is an
    aggregation of each side combined map-side; when there are none, both
    sides get salt 0 and no extra join is planned.
    """

    def hot(df: DataFrame, blocks: str) -> DataFrame:
        sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > hot_rows)
        return sizes.select(*keys, F.ceil(F.col("_rows") / hot_rows).cast("int").alias(blocks))

    blocks = hot(left, "_m").join(hot(right, "_n"), keys, "full_outer").fillna(1, ["_m", "_n"])
    if not blocks.take(1):
        return left.withColumn("salt", F.lit(0)), right.withColumn("salt", F.lit(0))

    def tag(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(blocks), keys, "left").fillna(1, ["_m", "_n"])

    def block(id_col: str, of: str):
        return F.pmod(F.xxhash64(id_col), F.col(of)).cast("int")

    # Pair (i, j) of the m blocks on the left and the n on the right has salt i * n + j.
    salted_left = tag(left).withColumn(
        "salt", F.explode(F.transform(F.sequence(F.lit(0), F.col("_n") - 1), lambda j: block(left_id, "_m") * F.col("_n") + j))
    )
    salted_right = tag(right).withColumn(
        "salt", F.explode(F.transform(F.sequence(F.lit(0), F.col("_m") - 1), lambda i: i * F.col("_n") + block(right_id, "_n")))
    )
    return salted_left.drop("_m", "_n"), salted_right.drop("_m", "_n")
