import os
import tempfile
import uuid

import pytest

from conftest import data_dir
from vellum.plans import similarity


def test_similarity_run_layout(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-sim-"), "out")
    pairs = similarity.article_similarity_run(spark, data_dir("sf0.001"), output=out, run="r1")
    base = os.path.join(out, "r1")
    assert sorted(os.listdir(base)) == ["articles", "articles_jaccard_distances", "articles_partitioned_by_hashes", "min_hash_model"]
    articles = spark.read.parquet(os.path.join(base, "articles"))
    assert {"words", "filtered", "tokens", "rawFeatures", "features"} <= set(articles.columns)
    assert spark.table("articles_jaccard_distances_r1").count() == pairs.count()
    rows = pairs.collect()
    assert all(r.jaccard_distance < 0.5 and r.id1 != r.id2 for r in rows)
    assert {(r.id1, r.id2) for r in rows} == {(r.id2, r.id1) for r in rows}
