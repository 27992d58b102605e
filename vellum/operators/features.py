"""TF-IDF features of article text, built with Spark ML.

Similarity features use the body: ASCII tokens, English stop words removed,
term counts hashed into ``num_features`` slots (MurmurHash3, seed 42), then
inverse document frequency ``ln((N + 1) / (df + 1))``.  Clustering features
use the full text split at white space, without stop-word removal.

The fitted weighting is kept as a ``PipelineModel`` so that articles of a
later harvest can be weighted with the same document frequencies.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, SQLTransformer, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions.vectors import sparse_entries
from vellum.session import cut_lineage

SIMILARITY_FEATURES = 1 << 18
CLUSTERING_FEATURES = 100

# Keeps the rows whose weighted vector has at least one non-zero entry.  SQL text, which a saved
# pipeline needs, cannot unwrap a vector, so it goes through JSON here.
NON_ZERO_FEATURES = (
    "SELECT * FROM __THIS__ WHERE exists(from_json(to_json(named_struct('v', features)), "
    "'struct<v:struct<`values`:array<double>>>').v.`values`, x -> x != 0)"
)


def body_weighting(num_features: int = 20) -> Pipeline:
    """body -> words -> filtered -> tokens -> rawFeatures (term counts) -> features (TF-IDF)."""
    return Pipeline(
        stages=[
            SQLTransformer(statement="SELECT *, coalesce(body, '') AS body_text FROM __THIS__"),
            RegexTokenizer(inputCol="body_text", outputCol="words", pattern="\\W", toLowercase=True, minTokenLength=1),
            StopWordsRemover(inputCol="words", outputCol="filtered"),
            SQLTransformer(statement="SELECT *, size(filtered) AS tokens FROM __THIS__"),
            HashingTF(inputCol="filtered", outputCol="rawFeatures", numFeatures=num_features),
            IDF(inputCol="rawFeatures", outputCol="features"),
        ]
    )


def fulltext_weighting(num_features: int = CLUSTERING_FEATURES) -> Pipeline:
    """(abstract, body, title) -> text -> white-space words -> term counts -> TF-IDF."""
    return Pipeline(
        stages=[
            SQLTransformer(statement="SELECT *, concat_ws(' ', abstract, body, title) AS text FROM __THIS__"),
            Tokenizer(inputCol="text", outputCol="words"),
            HashingTF(inputCol="words", outputCol="rawFeatures", numFeatures=num_features),
            IDF(inputCol="rawFeatures", outputCol="features"),
        ]
    )


def slot_rows(featured: DataFrame, with_weight: bool = True) -> DataFrame:
    """One row per article and hashed slot: (id, slot, tf[, weight][, tokens]).

    The term-count and weight vectors share their slots, so their entries are
    zipped position by position; everything stays in the JVM.
    """
    raw = sparse_entries(F.col("rawFeatures"))
    weighted = sparse_entries(F.col("features"))
    entries = F.arrays_zip(
        F.transform(raw, lambda e: e["index"]).alias("slot"),
        F.transform(raw, lambda e: e["value"]).alias("tf"),
        F.transform(weighted, lambda e: e["value"]).alias("weight"),
    )
    keep = [c for c in ("tokens",) if c in featured.columns]
    exploded = featured.select("id", *keep, F.explode(entries).alias("e"))
    cols = ["id", F.col("e.slot").cast("int").alias("slot"), F.col("e.tf").alias("tf")]
    if with_weight:
        cols.append(F.col("e.weight").alias("weight"))
    cols += [F.col(c).cast("int").alias(c) for c in keep]
    return exploded.select(*cols)


def article_sets(featured: DataFrame, *keep: str) -> DataFrame:
    """(id, set) and the columns to keep: each article's sorted slots with non-zero weight; empty sets left out."""
    entries = sparse_entries(F.col("features"))
    slots = F.transform(F.filter(entries, lambda e: e["value"] != 0), lambda e: e["index"])
    return featured.select("id", F.array_sort(slots).alias("set"), *keep).where(F.size("set") > 0)


def document_frequencies(featured: DataFrame, model: PipelineModel) -> DataFrame:
    """(slot, df, idf) for every slot held by at least one article.

    N, the number of articles (those without tokens included), comes from the
    fitted IDF stage; the per-slot counts are a grouped aggregation that
    combines map-side, so at most ``num_features`` keys are shuffled.
    """
    n = model.stages[-1].numDocs
    slots = F.transform(sparse_entries(F.col("rawFeatures")), lambda e: e["index"])
    df = featured.select(F.explode(slots).alias("slot")).groupBy("slot").agg(F.count(F.lit(1)).alias("df"))
    return df.select(
        F.col("slot").cast("int").alias("slot"),
        "df",
        F.log(F.lit(float(n + 1)) / (F.col("df") + 1)).alias("idf"),
    )


def fit_body_features(articles: DataFrame, num_features: int = 20) -> tuple[PipelineModel, DataFrame]:
    """Fits the body weighting on ``articles``; returns the model and the weighted articles."""
    model = body_weighting(num_features).fit(articles)
    return model, model.transform(articles)


def fit_counts(weighting: Pipeline, articles: DataFrame, *keep: str) -> tuple[PipelineModel, DataFrame]:
    """Fits a weighting on ``articles``; returns the model and the columns to keep with the counts and weights, without the texts.

    Each text is read and split into words once: the counts are written, and the document frequencies and weights come from them.
    """
    *counting, idf = weighting.getStages()
    counted = cut_lineage(PipelineModel(counting).transform(articles).select(*keep, "rawFeatures"))
    weights = idf.fit(counted)
    return PipelineModel([*counting, weights]), weights.transform(counted)
