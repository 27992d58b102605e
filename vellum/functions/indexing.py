"""Consecutive row numbers over a total order, without a single-task window.

``row_number()`` over an unpartitioned window sends every row to one task.
Here the rows are range-partitioned and sorted by Spark; each row's position
inside its partition comes from ``monotonically_increasing_id`` (whose low 33
bits count rows within a partition), and each partition's offset is the sum of
the sizes of the partitions before it, a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.session import cut_lineage


def dense_index(df: DataFrame, order: list[Column], name: str = "index") -> DataFrame:
    """Adds ``name``: 0-based consecutive positions in ``order`` (which must be total)."""
    # Ranges are cut by a sample, so another evaluation could cut them elsewhere:
    # the numbered rows are written once, and both branches below read that copy.
    ordered = cut_lineage(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_size")).alias("_offset"),
    )
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_pid", "_local", "_offset")
    )


def running_total(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over all rows before this one in ``order`` (which must be total)."""
    ordered = cut_lineage(df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()))
    before = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = ordered.groupBy("_pid").agg(F.sum(value).alias("_sum"))
    offsets = sums.select("_pid", F.coalesce(F.sum("_sum").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    inside = ordered.withColumn(name, F.coalesce(F.sum(value).over(before), F.lit(0)))
    return inside.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col(name) + F.col("_offset")).cast("long")).drop("_pid", "_offset")
