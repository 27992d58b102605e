import math

from pyspark.sql import functions as F

from vellum.functions.histogram import histograms


def _brute(values, bins=10):
    lo, hi = min(values), max(values)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    n = [0] * bins
    for x in values:
        n[min(math.floor((x - lo) * bins / (hi - lo)), bins - 1)] += 1
    return [(b, lo + b * (hi - lo) / bins, lo + (b + 1) * (hi - lo) / bins, n[b]) for b in range(bins)]


def _run(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = histograms(df, {"m": F.col("x")}).orderBy("bin").collect()
    return [(r.bin, r.lower, r.upper, r.n) for r in rows]


def test_matches_brute_force(spark):
    values = [-1.0, -1.0, 0.0, 3.0, 7.0, 7.0, 7.0, 12.0, 12.0, 2.5]
    assert _run(spark, values) == _brute(values)


def test_single_value_widens_range(spark):
    assert _run(spark, [4.0, 4.0, 4.0]) == _brute([4.0, 4.0, 4.0])


def test_nulls_ignored_and_empty_gives_no_rows(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert histograms(df, {"m": F.col("x")}).count() == 0
