"""The article table: every field of an article taken from one parsed record.

All extractors are column expressions over the record parsed by
``vellum.sources.harvest.parse_records``; an article is assembled in a single
projection, with no join and no Python evaluation, so Spark runs ingest as one
scan-parse-project stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.xmltext import clean, element_count, non_empty_texts
from vellum.sources.harvest import (
    datestamp,
    is_article,
    is_deletion,
    is_well_formed,
    parse_records,
    record_id,
)

ARTICLE_COLUMNS = [
    "id",
    "harvest_day",
    "source_file",
    "title",
    "abstract",
    "body",
    "paragraphs",
    "sections",
    "categories",
    "authors",
    "affiliations",
    "pages_count",
    "figures_count",
]

CONTRIB_ARRAY = (
    "array<struct<`_contrib-type`:string,name:struct<surname:string,`given-names`:string>,"
    "xref:array<struct<_rid:string>>>>"
)
AFFILIATION_TYPE = "array<array<struct<country:string,institution:string>>>"


def _article(rec: Column) -> Column:
    return rec["metadata"]["article"]


def _meta(rec: Column) -> Column:
    return _article(rec)["front"]["article-meta"]


def paragraphs(container: Column) -> Column:
    """Clean texts of the direct ``p`` children of a body or abstract."""
    return non_empty_texts(container["p"])


def sections(container: Column) -> Column:
    """Per direct ``sec`` child, its non-empty direct paragraphs; empty sections dropped."""
    per_section = F.transform(container["sec"], lambda s: non_empty_texts(s["p"]))
    kept = F.filter(per_section, lambda p: F.size(p) > 0)
    return F.coalesce(kept, F.array().cast("array<array<string>>"))


def assemble_text(container: Column) -> Column:
    """Standalone paragraphs, one space, then section paragraphs, all space-joined.

    The middle space is always present, so an empty element gives ' ';
    a missing element gives NULL.
    """
    # No part is conditional, so Spark shares the lists with the columns that return them.
    space = F.when(container.isNotNull(), F.lit(" "))
    return F.concat(F.array_join(paragraphs(container), " "), space, F.array_join(F.flatten(sections(container)), " "))


def title(rec: Column) -> Column:
    """Text of article-meta/title-group/article-title."""
    return clean(_meta(rec)["title-group"]["article-title"])


def body(rec: Column) -> Column:
    """Assembled text of the article's body element."""
    return assemble_text(_article(rec)["body"])


def abstract(rec: Column) -> Column:
    """Text of the first abstract element; later abstracts are ignored."""
    return assemble_text(F.get(_meta(rec)["abstract"], 0))


def categories(rec: Column) -> Column:
    """All subjects of all top-level subject groups, in order, text kept exactly."""
    groups = _meta(rec)["article-categories"]["subj-group"]
    subjects = F.flatten(F.transform(groups, lambda g: F.coalesce(g["subject"], F.array().cast("array<string>"))))
    cleaned = F.transform(subjects, clean)
    return F.coalesce(F.filter(cleaned, lambda s: s.isNotNull()), F.array().cast("array<string>"))


def primary_category(categories_col: Column) -> Column:
    """First category, NULL when there is none."""
    return F.get(categories_col, 0)


def field_subject(rec: Column) -> Column:
    """First subject of the first subject group of type 'field'."""
    groups = _meta(rec)["article-categories"]["subj-group"]
    fields = F.filter(groups, lambda g: (g["_subj-group-type"] == "field") & (F.size(g["subject"]) > 0))
    return clean(F.get(F.get(fields, 0)["subject"], 0))


def page_count(rec: Column) -> Column:
    """The page-count ``count`` attribute as an int, NULL if absent or not digits."""
    raw = F.coalesce(
        _meta(rec)["counts"]["page-count"]["_count"],
        _article(rec)["counts"]["page-count"]["_count"],
    )
    trimmed = F.regexp_replace(raw, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[0-9]+$"), trimmed.try_cast("int"))


def _contribs(rec: Column) -> Column:
    groups = _meta(rec)["contrib-group"]
    return F.flatten(F.transform(groups, lambda g: F.coalesce(g["contrib"], F.array().cast(CONTRIB_ARRAY))))


def _named_authors(rec: Column) -> Column:
    return F.filter(
        _contribs(rec),
        lambda c: (c["_contrib-type"] == "author") & c["name"].isNotNull(),
    )


def _name_part(part: Column) -> Column:
    return F.nullif(clean(part), F.lit(""))


def authors(rec: Column) -> Column:
    """'given-names surname' of every named author; NULL without a contrib-group."""
    names = F.transform(
        _named_authors(rec),
        lambda c: F.concat_ws(" ", _name_part(c["name"]["given-names"]), _name_part(c["name"]["surname"])),
    )
    return F.when(_meta(rec)["contrib-group"].isNotNull(), names)


def affiliations(rec: Column) -> Column:
    """Per author, (country, institution) of each affiliation its xrefs point to.

    This is a lookup join inside one record: xref ids against the ids of all
    ``aff`` elements of the article's contrib-groups, the last duplicate id
    winning.  It runs as nested higher-order functions, with no shuffle.
    """
    groups = _meta(rec)["contrib-group"]
    affs = F.flatten(
        F.transform(
            groups,
            lambda g: F.coalesce(g["aff"], F.array().cast("array<struct<_id:string,country:string,institution:string>>")),
        )
    )

    def lookup(x: Column) -> Column:
        hit = F.try_element_at(F.filter(affs, lambda a: a["_id"] == x["_rid"]), F.lit(-1))
        return F.struct(clean(hit["country"]).alias("country"), clean(hit["institution"]).alias("institution"))

    def per_author(c: Column) -> Column:
        refs = F.coalesce(c["xref"], F.array().cast("array<struct<_rid:string>>"))
        matched = F.filter(refs, lambda x: F.exists(affs, lambda a: a["_id"] == x["_rid"]))
        return F.transform(matched, lookup)

    return F.when(groups.isNotNull(), F.transform(_named_authors(rec), per_author)).cast(AFFILIATION_TYPE)


def figure_count(xml: Column) -> Column:
    """Number of ``fig`` elements at any depth; none is NULL."""
    return F.nullif(element_count(xml, "fig"), F.lit(0))


def article_columns(names: list[str] | None = None) -> list[Column]:
    """The typed article fields, all or the named ones, of a record parsed into ``rec`` beside its raw ``xml``."""
    rec, xml = F.col("rec"), F.col("xml")
    fields = [
        record_id(rec["header"]["identifier"]).alias("id"),
        F.col("harvest_day"),
        F.col("source_file"),
        title(rec).alias("title"),
        abstract(rec).alias("abstract"),
        body(rec).alias("body"),
        paragraphs(_article(rec)["body"]).alias("paragraphs"),
        sections(_article(rec)["body"]).alias("sections"),
        categories(rec).alias("categories"),
        authors(rec).alias("authors"),
        affiliations(rec).alias("affiliations"),
        page_count(rec).alias("pages_count"),
        figure_count(xml).alias("figures_count"),
    ]
    return [field for name, field in zip(ARTICLE_COLUMNS, fields) if names is None or name in names]


def article_rows(records: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """One typed row per well-formed article record, repeats kept.

    ``records`` holds ``(source_file, xml)``.  Malformed, header-only and
    deletion records give no row.
    """
    parsed = parse_records(records).where(is_article())
    return parsed.select(*article_columns(), *(extra or []))


def versioned_records(
    records: DataFrame, extra: list[Column] | None = None, with_deletions: bool = True,
    columns: list[str] | None = None,
) -> DataFrame:
    """Article records, and deletion records unless left out, with the keys that order their versions.

    Adds ``datestamp`` (NULL when missing or invalid), ``deleted`` and the raw
    ``xml``, which breaks the last ties in code-point order.  Spark cannot
    prune the fields of the struct that versions are compared by, so name the
    article ``columns`` that are needed: the others are never shuffled.
    """
    kept = (is_article() | is_deletion()) if with_deletions else is_article()
    parsed = parse_records(records).where(is_well_formed() & kept)
    rec = F.col("rec")
    return parsed.select(
        *article_columns(columns and ["id", "harvest_day", *columns]),
        datestamp(rec).alias("datestamp"),
        is_deletion().alias("deleted"),
        F.col("xml"),
        *(extra or []),
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """The current version of every article id; ids whose latest record is a deletion vanish.

    The winner per id has the latest datestamp (NULL oldest), then the later
    harvest day, then the greater xml.  It is found with ``max`` over a
    struct whose leading fields are those keys, so Spark aggregates partially
    before the shuffle: a hot id that holds a large share of all rows is
    reduced inside every map task and never lands whole in one task.
    """
    return current_articles(_winners(versions))


def latest_articles(
    records: DataFrame, extra: list[Column] | None = None, apply_deletions: bool = False,
    columns: list[str] | None = None,
) -> DataFrame:
    """One row per article id: its latest well-formed article version.

    By default deletion records are ignored, so every article keeps its
    newest delivered version (the corpus as harvested).  With
    ``apply_deletions`` an id whose latest record is a deletion has no row
    (the current table, as ``article_upsert`` keeps it).  Records without a
    numeric identifier belong to no article and give no row.  With ``columns``
    the result holds these, ``id``, ``harvest_day`` and ``datestamp``.
    """
    return latest_versions(versioned_records(records, extra, with_deletions=apply_deletions, columns=columns))


def merge_batch(state: DataFrame | None, batch_records: DataFrame) -> DataFrame:
    """Merges one harvest batch into the versioned article state.

    The state keeps, per id, the winning record (article or deletion, with its
    ordering keys and raw xml), so a later, older delivery can never bring a
    deleted or superseded article back.  Because the winner is a maximum,
    merging batches in any order, or a batch twice, gives the same state.
    Use ``current_articles`` to read the visible table.
    """
    incoming = versioned_records(batch_records)
    if state is None:
        return _winners(incoming)
    return _winners(state.unionByName(incoming))


def day_winners(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The winning version, article or deletion, of every id in every harvest day."""
    return _winners(versioned_records(records, columns=columns), "id", "harvest_day")


def store_batch(records: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Merges harvest records into the stored versions at ``path``.

    Each harvest day adds its winning version per id to the store, and reading
    takes the winner over all days.  A day costs only its own records, not a
    rewrite of the table, and storing it again changes nothing that
    ``stored_articles`` returns.
    """
    day_winners(records, columns).write.mode("append").parquet(path)


def stored_articles(spark: SparkSession, path: str) -> DataFrame:
    """The current article table of the versions that ``store_batch`` keeps at ``path``."""
    return latest_versions(spark.read.parquet(path))


def _winners(versions: DataFrame, *keys: str) -> DataFrame:
    keys = keys or ("id",)
    value_cols = [c for c in versions.columns if c not in ("id", "datestamp", "harvest_day", "xml")]
    ordered = F.struct(
        F.col("datestamp").alias("datestamp"),
        F.col("harvest_day").alias("harvest_day"),
        F.col("xml").alias("xml"),
        *[F.col(c).alias(c) for c in value_cols],
    )
    best = versions.where(F.col("id").isNotNull()).groupBy(*keys).agg(F.max(ordered).alias("v"))
    return best.select("id", "v.*").select(*versions.columns)


def current_articles(state: DataFrame) -> DataFrame:
    """The visible article table of a merged state: winners that are not deletions."""
    return state.where(~F.col("deleted")).drop("deleted", "xml")
