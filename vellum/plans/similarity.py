"""Similar-article jobs: features, signatures, buckets and pairs over the harvest tables.

All of them start from the newest version of every harvested article (one row per
id, deletion records ignored) and the body weighting of ``vellum.operators.features``.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.feature import MinHashLSHModel, SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.text import ascii_tokens, remove_stop_words
from vellum.operators import features as feat
from vellum.operators import pair_store
from vellum.operators import similarity as sim
from vellum.operators.skew import salt_join_sides
from vellum.plans.corpus import latest, records
from vellum.sinks.tables import save_table
from vellum.session import cut_lineage, work_dir


def _body_features(spark: SparkSession, tables_dir: str, num_features: int):
    """Fitted body weighting and the weighted articles without their texts."""
    articles = latest(spark, tables_dir, "id", "title", "body")
    return feat.fit_counts(feat.body_weighting(num_features), articles, "id", "title", "tokens")


def signed_articles(featured: DataFrame, num_tables: int = 2, seed: int = sim.SEED):
    """MinHash model and the signed articles (id, set, sig) of non-empty weighted vectors.

    The model fails on an empty vector, and Spark may evaluate a filter after
    the model's function, so the model reads a written copy without such vectors.
    """
    sets = cut_lineage(feat.article_sets(featured, "features"))
    mh_model = sim.minhash(num_tables, seed).fit(sets)
    return mh_model, cut_lineage(sim.signatures(mh_model.transform(sets)))


def save_model(weighting: PipelineModel, mh_model: MinHashLSHModel, path: str) -> None:
    """Saves the fitted weighting and MinHash model as one pipeline."""
    stages = [*weighting.stages, SQLTransformer(statement=feat.NON_ZERO_FEATURES), mh_model]
    PipelineModel(stages=stages).write().save(path)


def signed_by_saved_model(articles: DataFrame, path: str) -> DataFrame:
    """(id, set, sig) of articles weighted and hashed by a saved model; empty vectors are left out.

    The weighted articles are checkpointed before the last stage, the MinHash
    model, so that it only ever sees vectors with a non-zero entry.
    """
    model = PipelineModel.load(path)
    weighted = cut_lineage(PipelineModel(stages=model.stages[:-1]).transform(articles).select("id", "features"))
    return sim.signatures(model.stages[-1].transform(feat.article_sets(weighted, "features")))


def hashing_tf(spark: SparkSession, tables_dir: str, num_features: int = 20) -> DataFrame:
    """Filtered body tokens of every article counted into hashed slots, one row per article and slot."""
    _, featured = _body_features(spark, tables_dir, num_features)
    return feat.slot_rows(featured, with_weight=False).select("id", "slot", "tf")


def idf_weights(spark: SparkSession, tables_dir: str, num_features: int = 20) -> DataFrame:
    """Document frequency and inverse document frequency of every hashed body slot."""
    model, featured = _body_features(spark, tables_dir, num_features)
    return feat.document_frequencies(featured, model)


def body_features(spark: SparkSession, tables_dir: str, num_features: int = 20) -> DataFrame:
    """Term counts, TF-IDF weights and token count of every article's body slots."""
    _, featured = _body_features(spark, tables_dir, num_features)
    return feat.slot_rows(featured).select("id", "slot", "tf", "weight", "tokens")


def minhash_signatures(spark: SparkSession, tables_dir: str, num_features: int = 20) -> DataFrame:
    """MinHash value of every article's weighted slot set in each hash table."""
    _, featured = _body_features(spark, tables_dir, num_features)
    _, signed = signed_articles(featured)
    return sim.signature_rows(signed)


def minhash_buckets(spark: SparkSession, tables_dir: str, num_features: int = 20) -> DataFrame:
    """Articles grouped by their whole MinHash signature, with their ids and titles."""
    _, featured = _body_features(spark, tables_dir, num_features)
    _, signed = signed_articles(featured)
    return sim.buckets(signed, featured.select("id", "title"))


def similarity_join(
    spark: SparkSession, tables_dir: str, num_features: int = 20, threshold: float = 0.5,
    num_tables: int = 2, band_size: int = 1,
) -> DataFrame:
    """Ordered pairs of articles that share a MinHash value and have Jaccard distance below the threshold."""
    _, featured = _body_features(spark, tables_dir, num_features)
    _, signed = signed_articles(featured, num_tables)
    return sim.lsh_join(signed, threshold, band_size=band_size)


def similar_pairs_refresh(
    spark: SparkSession, tables_dir: str, store: str | None = None, num_features: int = feat.SIMILARITY_FEATURES, threshold: float = 0.5
) -> DataFrame:
    """Merges the harvest into stored similar pairs day by day and returns the pairs of the current articles.

    ``store`` is a folder that later harvests are merged into by further calls; without one the pairs go to a new
    scratch folder.  Revised and deleted articles lose their old pairs, and merging a day again changes nothing.
    """
    store = store or work_dir(spark, "similar-pairs")
    pair_store.merge_days(records(spark, tables_dir), store, num_features, threshold=threshold)
    return pair_store.similar_pairs(spark, store, threshold)


def similar_pairs_ranked(spark: SparkSession, tables_dir: str, k: int | None = None) -> DataFrame:
    """Similar pairs ranked from most to least similar, with similarity in percent, optionally the top k."""
    if k is not None:
        return sim.ranked_pairs(similarity_join(spark, tables_dir), k)
    _, featured = _body_features(spark, tables_dir, 20)
    return sim.ranked_lists(sim.neighbour_lists(signed_articles(featured)[1]))


def exact_jaccard_pairs(
    spark: SparkSession, tables_dir: str, num_features: int = feat.SIMILARITY_FEATURES, threshold: float = 0.5
) -> DataFrame:
    """Every ordered pair of articles whose slot sets have Jaccard distance below the threshold, found exactly."""
    _, featured = _body_features(spark, tables_dir, num_features)
    return sim.exact_join(feat.article_sets(featured), threshold)


def lsh_pair_recall(
    spark: SparkSession, tables_dir: str, num_features: int = feat.SIMILARITY_FEATURES, threshold: float = 0.5
) -> DataFrame:
    """How many truly similar pairs (exact Jaccard) the MinHash join finds, and its precision.

    Both joins are compared by their distinct sets; a pair of sets counts once for each pair of articles that hold them.
    """
    _, featured = _body_features(spark, tables_dir, num_features)
    _, signed = signed_articles(featured)
    true, members = sim.exact_links(signed.select("id", "set"), threshold)
    found = sim.with_itself(*sim.lsh_links(signed, threshold))
    flagged = sim.with_itself(true, members).withColumn("in_true", F.lit(True)).join(
        found.withColumn("in_found", F.lit(True)), ["id1", "id2"], "full_outer"
    )
    held = cut_lineage(members.select("id", F.size("ids").cast("long").alias("n")))
    weighted = flagged.join(held.select(F.col("id").alias("id1"), F.col("n").alias("n1")), "id1").join(
        held.select(F.col("id").alias("id2"), F.col("n").alias("n2")), "id2"
    )
    # In both orders, and each article with itself.
    pairs = F.col("n1") * F.col("n2") - F.when(F.col("id1") == F.col("id2"), F.col("n1")).otherwise(0)

    def unordered(chosen: Column) -> Column:
        return (F.coalesce(F.sum(F.when(chosen, pairs)), F.lit(0)) / 2).cast("long")

    counts = weighted.agg(
        unordered(F.col("in_true")).alias("true_pairs"),
        unordered(F.col("in_found")).alias("found_pairs"),
        unordered(F.col("in_true") & F.col("in_found")).alias("both"),
    )
    return counts.select(
        "true_pairs", "found_pairs", "both",
        F.when(F.col("true_pairs") > 0, F.col("both") / F.col("true_pairs")).alias("recall"),
        F.when(F.col("found_pairs") > 0, F.col("both") / F.col("found_pairs")).alias("precision"),
    )


def vocabulary_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per article and term of the corpus vocabulary: occurrences in the article and document frequency."""
    articles = latest(spark, tables_dir, "id", "body").select("id", remove_stop_words(ascii_tokens(F.col("body"))).alias("t"))
    # Written once: the frequencies, the search for common terms and the join all read the counts.
    counts = cut_lineage(articles.select("id", F.explode("t").alias("term")).groupBy("id", "term").agg(
        F.count(F.lit(1)).alias("count")
    ))
    df = cut_lineage(counts.groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    # A common term is held by a large share of articles: its rows are cut into blocks
    # and its single document-frequency row repeated, instead of one task taking them all.
    spread, repeat = salt_join_sides(counts, df, ["term"], "id", "df")
    return spread.join(repeat, ["term", "salt"]).select("id", "term", "count", "df")


def new_article_neighbors(
    spark: SparkSession, tables_dir: str, day: str | None = None, k: int = 5,
    num_features: int = feat.SIMILARITY_FEATURES, model_path: str | None = None,
) -> DataFrame:
    """Nearest known articles of each article harvested on ``day`` (default: the last day).

    The weighting and MinHash model are fitted on the articles known before
    that day and saved; the saved model hashes the new ones.  ``model_path`` is
    where it is saved (by default a new scratch folder).
    """
    from vellum.operators.articles import latest_articles
    from vellum.sources.harvest import harvest_day

    recs = records(spark, tables_dir).withColumn("_day", harvest_day(F.col("source_file")))
    if day is None:
        day = recs.agg(F.max("_day")).first()[0]
    known = cut_lineage(latest_articles(recs.where(F.col("_day") < F.lit(day)), columns=["body"]).select("id", "body"))
    new = latest_articles(recs.where(F.col("_day") == F.lit(day)), columns=["body"]).select("id", "body")
    weighting, featured = feat.fit_body_features(known, num_features)
    mh_model, known_signed = signed_articles(featured.select("id", "features"))
    model_path = model_path or f"{work_dir(spark, 'neighbors')}/min_hash_model"
    save_model(weighting, mh_model, model_path)
    return sim.nearest_known(cut_lineage(signed_by_saved_model(new, model_path)), known_signed, k)


def article_similarity_run(
    spark: SparkSession, tables_dir: str, output: str | None = None, run: str | None = None,
    num_features: int = 20, num_tables: int = 2, threshold: float = 0.5,
) -> DataFrame:
    """The whole matching job, persisting its outputs under ``<output>/<run>``.

    Writes ``articles`` (words, filtered tokens, token count, term counts and
    weights), the fitted model with its weighting stages (``min_hash_model``),
    ``articles_partitioned_by_hashes`` and ``articles_jaccard_distances``
    sorted by distance, registering each as a catalog table named with the run.
    The features are computed once and read back from Parquet by the later steps.
    """
    output = output or work_dir(spark, "similarity")
    run = run or f"run_{uuid.uuid4().hex[:8]}"
    articles = latest(spark, tables_dir, "id", "title", "abstract", "body", "categories")
    return match_articles(articles, f"{output.rstrip('/')}/{run}", run, num_features, num_tables, threshold)


def match_articles(
    articles: DataFrame, base: str, run: str, num_features: int = 20, num_tables: int = 2, threshold: float = 0.5,
) -> DataFrame:
    """The matching job over any table of articles (id, title, body and more), one row per id; see ``article_similarity_run``."""
    spark = articles.sparkSession
    weighting, featured = feat.fit_body_features(cut_lineage(articles), num_features)
    save_table(featured.drop("body_text"), f"{base}/articles", f"articles_{run}")
    stored = spark.read.parquet(f"{base}/articles")
    mh_model, signed = signed_articles(stored, num_tables)
    save_model(weighting, mh_model, f"{base}/min_hash_model")
    bucket_rows = sim.buckets(signed, stored.select("id", "title"))
    save_table(bucket_rows, f"{base}/articles_partitioned_by_hashes", f"articles_partitioned_by_hashes_{run}")
    pairs = sim.pairs_by_distance(sim.neighbour_lists(signed, threshold))
    save_table(pairs, f"{base}/articles_jaccard_distances", f"articles_jaccard_distances_{run}")
    return spark.read.parquet(f"{base}/articles_jaccard_distances")


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reloads the pair table of a finished similarity run (default parameters)."""
    output, run = work_dir(spark, "similarity"), f"run_{uuid.uuid4().hex[:8]}"
    article_similarity_run(spark, tables_dir, output=output, run=run)
    return spark.read.parquet(f"{output}/{run}/articles_jaccard_distances").select("id1", "id2", "jaccard_distance")


def model_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signatures computed by the saved and reloaded similarity model."""
    output, run = work_dir(spark, "similarity"), f"run_{uuid.uuid4().hex[:8]}"
    article_similarity_run(spark, tables_dir, output=output, run=run)
    articles = spark.read.parquet(f"{output}/{run}/articles").select("id", "body")  # stored by the run, so not parsed again
    return sim.signature_rows(signed_by_saved_model(articles, f"{output}/{run}/min_hash_model"))


def category_similarity_summary(
    spark: SparkSession, tables_dir: str, num_features: int = feat.SIMILARITY_FEATURES, threshold: float = 0.5
) -> DataFrame:
    """Per primary category: articles, those with a similar article, and those with one in another category.

    Similar means an exact body Jaccard distance below ``threshold``.  Sets of
    slots are compared, not articles: the least and greatest category around
    a set tell whether an article that holds it has a similar one elsewhere.
    """
    from vellum.operators.articles import primary_category

    articles = latest(spark, tables_dir, "id", "body", "categories").withColumn("category", primary_category(F.col("categories")))
    _, featured = feat.fit_counts(feat.body_weighting(num_features), articles, "id", "category")
    links, members = sim.exact_links(feat.article_sets(featured), threshold)
    cats = featured.select("id", F.struct("category").alias("c"))  # in a struct, a missing category is one like any other
    holders = cut_lineage(members.select(F.col("id").alias("set"), F.explode("ids").alias("id")).join(cats, "id"))
    held = holders.groupBy("set").agg(F.count(F.lit(1)).alias("n"), F.min("c").alias("least"), F.max("c").alias("greatest"))
    around = sim.with_itself(links, members).join(held.withColumnRenamed("set", "id2"), "id2").groupBy(F.col("id1").alias("set")).agg(
        F.sum("n").alias("n"), F.min("least").alias("least"), F.max("greatest").alias("greatest")
    )
    similar = holders.join(around.where("n > 1"), "set").select(
        "id", (~F.col("least.category").eqNullSafe(F.col("greatest.category"))).alias("elsewhere")
    )
    return featured.select("id", "category").join(similar, "id", "left").groupBy("category").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count("elsewhere").alias("with_similar"),
        F.count(F.when(F.col("elsewhere"), 1)).alias("with_similar_elsewhere"),
    )
