"""Telling clean documents from junk by a language model of trusted text.

An interpolated modified Kneser-Ney model is fitted to trusted documents.  A
document is kept if its perplexity lies between two quantiles that trusted documents of
its language, held out of the fit, reach.  Far above lies text unlike language, far below text that repeats itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.run_model import RunModel
from vellum.llm.texts import short_batches, stored

#: Up to so many trusted keys (about 50 MB) go to every task; with more, the texts are shuffled to meet them.
FEW_KEYS = 2_000_000
#: The thresholds of all languages together count as much as so many held-out documents of a language's own.
SHARED = 10
#: Short texts vary more, so each is judged as if so many characters of usual text followed it.
USUAL = 200


def judged(docs: DataFrame, trusted: DataFrame, low: float = 0.002, high: float = 0.995) -> DataFrame:
    """Adds ``_verdict`` to every document: a struct of ``perplexity``, ``lowest``, ``highest`` and ``keep``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``, ``trusted`` the ``doc_id`` of clean documents among
    them; four fifths are fitted, the rest gives the quantiles ``low`` and ``high`` by language.  A null
    language is one of its own.  Texts of under five bytes (null and empty ones too) have no perplexity and
    are kept, and so is everything where nothing is trusted.  An empty table gives no rows.
    """
    short_batches(docs.sparkSession)
    known = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct()
    known = F.broadcast(known) if known.count() <= FEW_KEYS else known
    clean = docs.select("doc_id", "lang", F.col("text").cast("string").alias("text")).join(known, "doc_id", "left_semi")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    model = RunModel(clean.where(~held_out))

    told = stored(model.surprise(stored(clean.where(held_out), "held-out"), "text").select("lang", "runs", "total"), "told").where("runs > 0")
    usual = told.agg(F.sum("total") / F.sum("runs")).first()[0]
    level = (F.col("total") + USUAL * F.lit(usual)) / (F.col("runs") + USUAL)
    quantiles = [F.percentile_approx("level", q, 10_000).alias(name) for q, name in ((low, "lowest"), (high, "highest"))]
    levels = told.select("lang", level.alias("level"))
    overall = levels.agg(*quantiles).first()
    own = levels.groupBy(F.col("lang").alias("_lang")).agg(*quantiles, F.count("*").alias("n"))

    # Columns go by their position, as extra ones may have any name.
    names = [f"c{k}" for k in range(len(docs.columns))]
    text, lang = (names[docs.columns.index(c)] for c in ("text", "lang"))
    scored = model.surprise(docs.select(*[docs[c].alias(name) for c, name in zip(docs.columns, names)]), text)
    scored = scored.join(own, F.col(lang).eqNullSafe(F.col("_lang")), "left")
    n = F.coalesce("n", F.lit(0))
    lowest, highest = (
        (n * F.coalesce(name, F.lit(0.0)) + SHARED * F.lit(overall[name])) / (n + SHARED) for name in ("lowest", "highest")
    )
    keep = F.coalesce((F.col("runs") == 0) | level.between(lowest, highest), F.lit(True))
    perplexity = F.when(F.col("runs") > 0, F.exp(F.col("total") / F.col("runs")))
    verdict = F.struct(perplexity.alias("perplexity"), F.exp(lowest).alias("lowest"), F.exp(highest).alias("highest"), keep.alias("keep"))
    return scored.select(*[F.col(name).alias(c) for c, name in zip(docs.columns, names)], verdict.alias("_verdict"))


def clean_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents that :func:`judged` keeps, all columns as they were."""
    return judged(docs, trusted).where("_verdict.keep").drop("_verdict")
