"""Checks on physical plans: the shapes that matter at scale."""

from conftest import data_dir
from vellum.operators.articles import article_rows
from vellum.plans import corpus
from vellum.sources.harvest import read_records_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_is_one_scan_without_join_or_python(spark):
    plan = _plan(article_rows(read_records_table(spark, data_dir("sf0.01") + "/harvest_records.parquet")))
    assert plan.count("FileScan") == 1
    assert "Join" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("from_xml") == 1


def test_aggregations_combine_map_side(spark):
    plan = _plan(corpus.word_frequencies(spark, data_dir("sf0.01")))
    assert "partial_count" in plan
    latest = _plan(corpus.latest(spark, data_dir("sf0.01")))
    assert "partial_max" in latest and "Window" not in latest
