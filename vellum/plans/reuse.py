"""Text reuse between articles: which paragraphs stood in an earlier article, and which one that was."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.text import word_count
from vellum.operators.articles import latest_articles
from vellum.operators.skew import salt_join_sides
from vellum.plans.corpus import records
from vellum.session import cut_lineage


def text_reuse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per article: words, words in paragraphs that an earlier article holds, their share, and the main source.

    Paragraphs are equal if their texts are after runs of white space are
    made one space.  A paragraph belongs to the article with the earliest
    datestamp that holds it (no datestamp last, ties to the smaller id) and
    counts as reused in every other one.  Paragraphs are compared by digest,
    so texts are not shuffled, and a stock statement that many articles end
    with is cut into blocks before it is joined with its origin.
    """
    articles = latest_articles(records(spark, tables_dir), columns=["paragraphs", "sections"])
    texts = articles.select("id", "datestamp", F.explode(F.concat("paragraphs", F.flatten("sections"))).alias("text"))
    text = F.trim(F.regexp_replace("text", r"[ \t\r\n]+", " "))
    held = cut_lineage(
        texts.select("id", "datestamp", text.alias("text")).where("text != ''")
        .groupBy("id", "datestamp", F.sha2("text", 256).alias("paragraph"))
        .agg(F.sum(word_count(F.col("text"))).alias("words"))
    )
    earliest = F.min(F.struct(F.col("datestamp").isNull().alias("undated"), "datestamp", "id"))
    origins = held.groupBy("paragraph").agg(earliest.alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    origins = origins.select("paragraph", F.col("first.id").alias("source_id"))
    copies, sources = salt_join_sides(held, origins, ["paragraph"], "id", "source_id")
    reused = copies.join(sources, ["paragraph", "salt"]).where("id != source_id").groupBy("id", "source_id").agg(
        F.sum("words").alias("words")
    )
    # The most words win, then the smaller source: the maximum of (words, -source).
    main = F.max(F.when(F.col("words") > 0, F.struct("words", (-F.col("source_id")).alias("negated"))))
    per_article = reused.groupBy("id").agg(F.sum("words").alias("reused_words"), (-main["negated"]).alias("source_id"))
    totals = held.groupBy("id").agg(F.sum("words").alias("words"))
    reused_words = F.coalesce("reused_words", F.lit(0))
    return totals.join(per_article, "id", "left").select(
        "id", "words", reused_words.alias("reused_words"),
        F.when(F.col("words") > 0, reused_words / F.col("words")).alias("reused_share"), "source_id",
    )
