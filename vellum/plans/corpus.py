"""Article and corpus jobs over a folder of harvest tables.

Each job takes the session and the folder holding ``harvest_records.parquet``
(and, where needed, ``harvest_files.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.functions.text import (
    ascii_tokens,
    full_text as join_full_text,
    normalize,
    remove_stop_words as drop_stop_words,
    whitespace_tokens,
    word_count,
)
from vellum.functions.xmltext import clean, restore_lt
from vellum.operators import profile
from vellum.operators.articles import article_rows, latest_articles, primary_category, store_batch, stored_articles
from vellum.operators.nested import nested_value
from vellum.session import table, work_dir
from vellum.sources.harvest import (
    DAY_DIR_REGEX,
    RECORD_FILE_REGEX,
    harvest_day,
    has_header_identifier,
    is_article,
    is_well_formed,
    parse_records,
    read_records_table,
    record_id,
)


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The harvest records table, (source_file, xml), of a tables folder."""
    return read_records_table(spark, f"{tables_dir.rstrip('/')}/harvest_records.parquet")


def parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every harvest record with its parsed form (``rec``) and harvest day."""
    return parse_records(records(spark, tables_dir))


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed article record as a typed row, repeats kept."""
    return article_rows(records(spark, tables_dir))


def latest(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """One row per article id: its latest article version (deletion records ignored), whole or the named columns."""
    current = latest_articles(records(spark, tables_dir), columns=list(columns) or None)
    return current.select(*columns) if columns else current


def article_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standalone body paragraphs of every article record, in document order, as clean text."""
    return articles(spark, tables_dir).select("id", "paragraphs")


def article_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per article record, one list of paragraph texts per top-level body section that has any."""
    return articles(spark, tables_dir).select("id", "sections")


def article_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body text of every article record: standalone paragraphs, one space, then section paragraphs."""
    return articles(spark, tables_dir).select("id", "body")


def article_abstract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of the first abstract of every article record, paragraphs first, then its sections."""
    return articles(spark, tables_dir).select("id", "abstract")


def article_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title of every article record as plain text, inline markup removed."""
    return articles(spark, tables_dir).select("id", "title")


def article_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All subjects of every article record's subject groups, in document order, text kept exactly."""
    return articles(spark, tables_dir).select("id", "categories")


def article_primary_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First category of every article record, the label shown beside its cluster."""
    return articles(spark, tables_dir).select("id", primary_category(F.col("categories")).alias("category"))


def article_page_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page count of every article record as an integer, NULL when absent or not a number."""
    return articles(spark, tables_dir).select("id", "pages_count")


def article_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors of every article record as 'given-names surname', skipping editors and unnamed contributors."""
    return articles(spark, tables_dir).select("id", "authors")


def article_affiliations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each author of every article record, the (country, institution) of each affiliation it points to."""
    return articles(spark, tables_dir).select("id", "affiliations")


def article_figure_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of figures at any depth in every article record, NULL when there are none."""
    return articles(spark, tables_dir).select("id", "figures_count")


def article_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable id of every well-formed record with a header identifier."""
    ident = F.col("rec.header.identifier")
    return (
        parsed(spark, tables_dir)
        .where(has_header_identifier())
        .select("source_file", restore_lt(ident).alias("identifier"), record_id(ident).alias("id"))
    )


def nested_project(spark: SparkSession, tables_dir: str, path: str = "article/body/sec[1]/p[1]") -> DataFrame:
    """The text at a path of element names and 1-based positions, for every article record."""
    p = parsed(spark, tables_dir).where(is_article())
    return p.select(record_id(F.col("rec.header.identifier")).alias("id"), nested_value(p, path).alias("value"))


def filter_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article records that have a body element, even an empty one."""
    return articles(spark, tables_dir).where(F.col("body").isNotNull()).select("id", "body")


def articles_simple(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The simple article table: abstract, body, categories and title, all from the same record."""
    return articles(spark, tables_dir).select("id", "abstract", "body", "categories", "title")


def xml_parse_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields of every record string; malformed strings set aside in corrupt_record."""
    p = parsed(spark, tables_dir)
    groups = F.col("rec.metadata.article.front.article-meta.article-categories.subj-group")
    subjects = F.aggregate(groups, F.lit(0), lambda acc, g: acc + F.when(g["subject"].isNotNull(), F.size(g["subject"])).otherwise(0))
    ok = is_well_formed()
    return p.select(
        "source_file",
        F.when(ok, restore_lt(F.col("rec.header.identifier"))).alias("identifier"),
        F.when(ok, clean(F.col("rec.metadata.article.front.article-meta.title-group.article-title"))).alias("title"),
        F.when(ok, F.coalesce(subjects, F.lit(0))).cast("int").alias("n_subjects"),
        F.when(~ok, F.col("xml")).alias("corrupt_record"),
    )


def explode_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per paragraph: section 0 for standalone paragraphs, then sections 1, 2, ..."""
    a = articles(spark, tables_dir)
    groups = F.concat(F.array(F.col("paragraphs")), F.col("sections"))
    per_group = a.select("id", F.posexplode(groups).alias("section_no", "texts"))
    return per_group.select(
        "id",
        F.col("section_no").cast("int").alias("section_no"),
        F.posexplode("texts").alias("pos", "text"),
    ).select("id", "section_no", (F.col("pos") + 1).cast("int").alias("paragraph_no"), "text")


def full_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Abstract, body and title of every article record joined by single spaces, missing parts skipped."""
    a = articles(spark, tables_dir)
    return a.select("id", join_full_text(F.col("abstract"), F.col("body"), F.col("title")).alias("text"))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every body lower-cased with each punctuation character replaced by a space."""
    return articles(spark, tables_dir).select("id", normalize(F.col("body")).alias("normalized"))


def body_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of Unicode words in every body (NULL body counts 0)."""
    return articles(spark, tables_dir).select("id", word_count(F.col("body")).alias("words"))


def tokenize_regex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased ASCII tokens of every body; other characters separate tokens."""
    return articles(spark, tables_dir).select("id", ascii_tokens(F.col("body")).alias("words"))


def tokenize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased full text of every article record split at each white-space character."""
    a = articles(spark, tables_dir)
    text = join_full_text(F.col("abstract"), F.col("body"), F.col("title"))
    return a.select("id", whitespace_tokens(text).alias("words"))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASCII body tokens without English stop words, order and repeats kept, with their number."""
    filtered = drop_stop_words(ascii_tokens(F.col("body")))
    return articles(spark, tables_dir).select("id", filtered.alias("filtered")).select(
        "id", "filtered", F.size("filtered").alias("tokens")
    )


def structure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Formulas, citations, tables, subsections and references counted in every article record."""
    return profile.structure_counts(parsed(spark, tables_dir))


def avg_paragraph_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paragraph count and mean words per paragraph of every article record."""
    return profile.paragraph_lengths(articles(spark, tables_dir))


def record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records in the whole harvest, and how many are well-formed articles."""
    return profile.record_counts(parsed(spark, tables_dir))


def daily_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per harvest day: records, deletions and malformed records."""
    return profile.daily_counts(parsed(spark, tables_dir))


def corrupt_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that are not well-formed XML, kept with their file and day for re-harvesting."""
    return parsed(spark, tables_dir).where(~is_well_formed()).select("source_file", "harvest_day", "xml")


def reharvest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered more than once: deliveries, distinct versions, deletions, first and last day."""
    return profile.reharvest_report(parsed(spark, tables_dir))


UPSERT_COLUMNS = ["source_file", "title", "abstract", "body", "categories", "authors", "pages_count", "figures_count"]


def article_upsert(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merges the harvest into the stored article versions and returns the current table.

    The current table has one row per id, its newest version, with deletions
    applied.  ``store`` is a folder that later harvests are merged into by
    further calls; without one the versions go to a new scratch folder.
    Merging a harvest again changes nothing.
    """
    store = store or work_dir(spark, "article-versions")
    store_batch(records(spark, tables_dir), store, UPSERT_COLUMNS)
    return stored_articles(spark, store).select("id", "datestamp", "harvest_day", *UPSERT_COLUMNS)


def duplicate_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of two or more current articles whose body text is exactly the same.

    Bodies are first grouped by a SHA-256 digest, which shuffles only 32-byte
    keys; the few candidate groups are then checked on the full text, so the
    result is exact.
    """
    cur = latest(spark, tables_dir, "id", "body").where(F.col("body").isNotNull() & (F.col("body") != " "))
    keyed = cur.select("id", "body", F.sha2("body", 256).alias("digest"))
    shared = keyed.groupBy("digest").agg(F.count_distinct("id").alias("k")).where(F.col("k") > 1)
    candidates = keyed.join(shared.select("digest"), "digest", "left_semi")
    groups = candidates.groupBy("body").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    return groups.where(F.size("ids") > 1).select(
        "ids", F.size("ids").cast("long").alias("size"), F.length("body").cast("long").alias("length")
    )


def articles_head(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first n article rows in id order (NULL ids last); Spark plans a top-k, not a sort."""
    order = [
        F.col("id").asc_nulls_last(),
        F.col("harvest_day").asc_nulls_last(),
        F.col("source_file").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
    ]
    top = articles(spark, tables_dir).select("id", "harvest_day", "source_file", "title").orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "id", "harvest_day", "source_file", "title"
    )


def null_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of article records missing each main field."""
    return profile.null_ratios(articles(spark, tables_dir))


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, sample standard deviation, minimum and maximum of the numeric article measures."""
    return profile.describe(articles(spark, tables_dir))


def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every Unicode word over all bodies, case kept."""
    return profile.word_frequencies(articles(spark, tables_dir))


def tag_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct local element names of the well-formed records, sorted, with how many records use each."""
    return profile.tag_vocabulary(parsed(spark, tables_dir))


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element and attribute path below record, with records holding it and its largest repeat."""
    return profile.schema_profile(parsed(spark, tables_dir)).drop("first_day")


def harvest_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day directories, record files, other files, record bytes and the first and last day."""
    files = table(spark, tables_dir, "harvest_files")
    day = F.try_to_date(F.nullif(F.regexp_extract("path", r"(?:^|/)" + DAY_DIR_REGEX + "/", 1), F.lit("")), "yyyy-MM-dd")
    is_record = F.col("path").rlike(RECORD_FILE_REGEX)
    return files.agg(
        F.count_distinct(day).alias("days"),
        F.count(F.when(is_record, 1)).alias("record_files"),
        F.count(F.when(~is_record, 1)).alias("other_files"),
        F.coalesce(F.sum(F.when(is_record, F.col("length"))), F.lit(0)).cast("long").alias("bytes"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )


def _hist(spark: SparkSession, tables_dir: str, measure: str) -> DataFrame:
    a = articles(spark, tables_dir)
    return profile.single_histogram(a, profile.measures(a)[measure])


def hist_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin histogram of authors per article record (no author list counts -1)."""
    return _hist(spark, tables_dir, "authors")


def hist_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin histogram of page counts (missing or non-numeric counts -1)."""
    return _hist(spark, tables_dir, "pages")


def hist_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin histogram of figure counts (no figure counts -1)."""
    return _hist(spark, tables_dir, "figures")


def hist_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin histogram of standalone paragraphs per article record."""
    return _hist(spark, tables_dir, "paragraphs")


def hist_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin histogram of top-level sections with paragraphs per article record."""
    return _hist(spark, tables_dir, "sections")


def hist_body_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin histogram of Unicode words per body (NULL body counts 0)."""
    return _hist(spark, tables_dir, "body_words")


def hist_body_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin histogram of body length in characters, over articles that have a body."""
    a = articles(spark, tables_dir).where(F.col("body").isNotNull())
    return profile.single_histogram(a, F.length("body"))


def corpus_statistics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin histograms of authors, pages, figures, paragraphs, sections and body words, in one scan."""
    return profile.statistics_report(articles(spark, tables_dir))


def stats_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per affiliation country of the harvested corpus: articles, mean authors and mean pages."""
    return profile.stats_by_country(latest(spark, tables_dir, "id", "authors", "affiliations", "pages_count"))


def stats_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category (trimmed, lower-cased): articles and mean pages, figures, sections and body words."""
    columns = ["id", "categories", "pages_count", "figures_count", "sections", "body"]
    return profile.stats_by_category(latest(spark, tables_dir, *columns))


def approx_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct author names per harvest month and for the whole corpus."""
    return profile.approx_distinct_authors(articles(spark, tables_dir))


def approx_body_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of body length in characters."""
    return profile.approx_length_quantiles(articles(spark, tables_dir))


# Reference SQL (DuckDB dialect) over harvest_files: the harvest tree summary.
HARVEST_MANIFEST_SQL = r"""
WITH f AS (
  SELECT path, length,
         nullif(regexp_extract(path, '(^|/)(\d{4}-\d{2}-\d{2})_\d{4}-\d{2}-\d{2}/', 2), '') AS day,
         regexp_matches(path, '(^|/)records[^/]*\.xml\.gz$') AS is_record
  FROM harvest_files
)
SELECT count(DISTINCT day) AS days,
       count(*) FILTER (WHERE is_record) AS record_files,
       count(*) FILTER (WHERE NOT is_record) AS other_files,
       coalesce(sum(length) FILTER (WHERE is_record), 0) AS bytes,
       min(CAST(day AS DATE)) AS first_day,
       max(CAST(day AS DATE)) AS last_day
FROM f
"""


def running_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per harvest day with the cumulative count in day order, over the whole harvest.

    The per-day totals are a grouped aggregation (one row per day); only that
    small table is ordered for the running sum.
    """
    daily = records(spark, tables_dir).groupBy(harvest_day(F.col("source_file")).alias("harvest_day")).agg(
        F.count(F.lit(1)).alias("records")
    )
    running = F.sum("records").over(Window.orderBy("harvest_day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("harvest_day", "records", running.alias("running_records"))


def token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens left in each article body after lower-casing, ASCII splitting and stop-word removal."""
    filtered = drop_stop_words(ascii_tokens(F.col("body")))
    return articles(spark, tables_dir).select("id", F.size(filtered).cast("int").alias("tokens"))


# Reference SQL (DuckDB dialect) over harvest_records: records per day and the running total.
RUNNING_RECORD_COUNTS_SQL = r"""
WITH d AS (
  SELECT CAST(nullif(regexp_extract(regexp_extract(source_file, '^(.*)/', 1), '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS harvest_day,
         count(*) AS records
  FROM harvest_records GROUP BY 1
)
SELECT harvest_day, records,
       sum(records) OVER (ORDER BY harvest_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_records
FROM d
"""


def stats_by_institution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per affiliation institution: articles, author links and distinct countries."""
    return profile.stats_by_institution(latest(spark, tables_dir, "id", "affiliations"))


def harvest_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per harvest day: how many days after their datestamp its records arrived."""
    return profile.harvest_latency(parsed(spark, tables_dir))


def experiment_conclusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body sections of every article record, at any depth, whose title speaks of experiments or conclusions."""
    p = parsed(spark, tables_dir).where(is_article())
    experiments, conclusions = profile.titled_sections(F.col("xml"), "experiment", "conclusion")
    return p.select(
        record_id(F.col("rec.header.identifier")).alias("id"),
        experiments.alias("experiments"), conclusions.alias("conclusions"),
    )


def harvest_day_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day of the harvest: record files, empty ones, records, malformed ones, completion and rewrites.

    Days without a directory have a row too, so a gap in the harvest shows.
    ``rewritten`` counts record files modified after the day's completion marker.
    """
    day = F.try_to_date(F.nullif(F.regexp_extract("path", r"(?:^|/)" + DAY_DIR_REGEX + "/", 1), F.lit("")), "yyyy-MM-dd")
    read = parsed(spark, tables_dir).groupBy(F.col("source_file").alias("path")).agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(~is_well_formed(), 1)).alias("malformed")
    )
    listed = table(spark, tables_dir, "harvest_files").groupBy("path").agg(F.max("modified").alias("modified"))
    files = listed.withColumn("listed", F.lit(True)).join(read, "path", "full_outer").withColumn("harvest_day", day)
    is_record = F.col("listed") & F.col("path").rlike(RECORD_FILE_REGEX)
    markers = listed.where(F.col("path").rlike(r"(^|/)__COMPLETED__$")).groupBy(day.alias("harvest_day")).agg(
        F.max("modified").alias("finished"), F.lit(True).alias("completed")
    )
    days = files.join(markers, "harvest_day", "left").groupBy("harvest_day").agg(
        F.count(F.when(is_record, 1)).alias("files"),
        F.count(F.when(is_record & F.col("records").isNull(), 1)).alias("empty_files"),
        F.sum("records").alias("records"),
        F.sum("malformed").alias("malformed"),
        F.max("completed").alias("completed"),
        F.count(F.when(is_record & (F.col("modified") > F.col("finished")), 1)).alias("rewritten"),
    )
    calendar = files.agg(F.min("harvest_day").alias("first"), F.max("harvest_day").alias("last")).where("first IS NOT NULL")
    return calendar.select(F.explode(F.sequence("first", "last")).alias("harvest_day")).join(days, "harvest_day", "left").select(
        "harvest_day",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("files", "empty_files", "records", "malformed")],
        F.coalesce("completed", F.lit(False)).alias("completed"),
        F.coalesce("rewritten", F.lit(0)).alias("rewritten"),
    )
