"""The whole pipeline over made-up documents."""

import random

import corpus_pipeline
from vellum.llm import bpe
from vellum.llm.queries import trusted_documents, vocabulary
from vellum.llm.texts import stored

from test_models import NORTH, sentence


def test_stages_keep_columns_and_take_effect(spark, scratch):
    """Addresses in the texts are made up for the test."""
    pick = random.Random(8)
    rows = [(k, sentence(pick, NORTH, 80) + f" u{k}@mail.example.com", "en", f"s{k % 3}", 1) for k in range(400)]
    rows += [(1000 + k, rows[0][1], "en", "s0", 1) for k in range(30)]
    rows += [(2000 + k, "".join(pick.choice("QWXZ#%018 ") for _ in range(500)), "en", "s1", 1) for k in range(30)]
    rows += [(3000, None, None, None, None), (3001, "", "en", "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(k, 1, 0) for k in range(300)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    ids = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, scratch), "stage")
        ids.append([r.doc_id for r in docs.select("doc_id").collect()])
        if name != "encoding":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        if name == "personal data":
            assert docs.where("text LIKE '%@%'").count() == 0 and docs.where("text LIKE '%[EMAIL]'").count() > 380
    assert not any(2000 <= k < 3000 for k in ids[0]) and len(ids[0]) > 420
    assert not any(1000 <= k < 2000 for k in ids[1]) and 0 in ids[1]
    assert len(ids[1]) == len(ids[2]) and len(ids[3]) == len(ids[4])
    encoder = bpe.encoder(open(vocabulary("word_bpe_49k.json"), encoding="utf-8").read())
    for r in docs.collect():
        assert r.decoded == encoder.decode(r.ids) and bool(r.decoded) == (r.n_tokens > 0)
    assert corpus_pipeline.run(spark, scratch).count() == len(ids[4])


def test_toxic_documents_are_not_trusted(spark, scratch):
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (3, 0, 0), (4, 0, 1), (5, 1, None)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    assert [r.doc_id for r in trusted_documents(spark, scratch).collect()] == [1]


def test_nothing_comes_of_nothing(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
