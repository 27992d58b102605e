"""Fixed-width histograms, computed by Spark.

The range of each measure is its minimum and maximum value (widened by 0.5
each way when they are equal).  Value x falls in bin
``min(floor((x - lo) * bins / (hi - lo)), bins - 1)``, so the maximum lands in
the last bin.  Empty bins are reported with n = 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCHEMA = "measure string, bin int, lower double, upper double, n bigint"


def histograms(df: DataFrame, measures: dict[str, Column], bins: int = 10) -> DataFrame:
    """(measure, bin, lower, upper, n) for several measures in one scan.

    The input is read once: it is reduced to counts per distinct value (a
    grouped aggregation combined map-side), which is checkpointed.  The ranges
    (two numbers per measure) come to the driver and the bins are summed from
    the value counts.
    """
    spark = df.sparkSession
    from vellum.session import cut_lineage

    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("measure"), v.cast("double").alias("x")) for k, v in measures.items()])
        ).alias("m")
    ).select("m.*").where(F.col("x").isNotNull())
    # One pass over the input: counts per distinct value, a table bounded by
    # the number of distinct values, not by the number of rows.
    values = cut_lineage(long.groupBy("measure", "x").agg(F.count(F.lit(1)).alias("c")))
    ranges = {r["measure"]: (r["lo"], r["hi"]) for r in values.groupBy("measure").agg(
        F.min("x").alias("lo"), F.max("x").alias("hi")).collect()}
    if not ranges:
        return spark.createDataFrame([], SCHEMA)
    bounds = []
    for name, (lo, hi) in ranges.items():
        lo, hi = float(lo), float(hi)
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        bounds.append((name, lo, hi))
    lo_col = F.lit(None).cast("double")
    hi_col = F.lit(None).cast("double")
    for name, lo, hi in bounds:
        lo_col = F.when(F.col("measure") == name, F.lit(lo)).otherwise(lo_col)
        hi_col = F.when(F.col("measure") == name, F.lit(hi)).otherwise(hi_col)
    b = F.least(F.floor((F.col("x") - lo_col) * F.lit(float(bins)) / (hi_col - lo_col)), F.lit(bins - 1)).cast("int")
    counts = values.groupBy("measure", b.alias("bin")).agg(F.sum("c").alias("n"))
    frame = spark.createDataFrame(
        [(name, i, lo + i * (hi - lo) / bins, lo + (i + 1) * (hi - lo) / bins) for name, lo, hi in bounds for i in range(bins)],
        "measure string, bin int, lower double, upper double",
    )
    return frame.join(counts, ["measure", "bin"], "left").select(
        "measure", "bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )
