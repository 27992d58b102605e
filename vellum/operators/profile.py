"""Corpus profiling: counts, distributions and summaries of the article table.

Every profile is a grouped aggregation that Spark combines map-side before
the shuffle, so a hot key (a back-filled day, a dominant category, a common
word) is reduced inside each task rather than sent whole to one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.histogram import histograms
from vellum.functions.text import word_count, words
from vellum.functions.xmltext import PREFIX, element_count
from vellum.sources.harvest import is_article, is_deletion, is_well_formed, record_id

# Comments and CDATA sections hold text that looks like markup.
NON_MARKUP = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>"
# A start or empty-element tag: optional prefix, local name, attributes, optional '/'.
START_TAG = r"<(?:[A-Za-z_][\w.-]*:)?([A-Za-z_][\w.-]*)((?:\s+[^\s=/>]+\s*=\s*(?:\"[^\"]*\"|'[^']*'))*)\s*(/?)>"


def markup(xml: Column) -> Column:
    """The record text without comments and CDATA sections, whose contents are not markup."""
    return F.regexp_replace(xml, NON_MARKUP, "")


def measures(articles: DataFrame) -> dict[str, Column]:
    """The six structural measures of an article row, missing values as -1 where so defined."""
    return {
        "authors": F.when(F.col("authors").isNotNull(), F.size("authors")).otherwise(-1),
        "pages": F.coalesce(F.col("pages_count"), F.lit(-1)),
        "figures": F.coalesce(F.col("figures_count"), F.lit(-1)),
        "paragraphs": F.size("paragraphs"),
        "sections": F.size("sections"),
        "body_words": word_count(F.col("body")),
    }


def statistics_report(articles: DataFrame, bins: int = 10) -> DataFrame:
    """Ten-bin histograms of all six measures in one scan: (measure, bin, lower, upper, n)."""
    return histograms(articles, measures(articles), bins)


def single_histogram(articles: DataFrame, value: Column, bins: int = 10) -> DataFrame:
    """Ten-bin histogram of one measure: (bin, lower, upper, n)."""
    return histograms(articles, {"x": value}, bins).drop("measure")


def record_counts(parsed: DataFrame) -> DataFrame:
    """Records in the harvest, and how many of them are well-formed articles."""
    return parsed.agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(is_article(), 1)).alias("articles"),
    )


def daily_counts(parsed: DataFrame) -> DataFrame:
    """Per harvest day: records, deletions and malformed records."""
    return parsed.groupBy("harvest_day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(is_deletion(), 1)).alias("deleted"),
        F.count(F.when(~is_well_formed(), 1)).alias("malformed"),
    )


def reharvest_report(parsed: DataFrame) -> DataFrame:
    """Ids delivered more than once: deliveries, distinct versions, deletions, first and last day.

    Versions are told apart by a SHA-256 digest of the record text, so the
    aggregation shuffles 32-byte keys instead of whole records.
    """
    rows = parsed.where(is_well_formed() & F.col("rec.header.identifier").isNotNull()).select(
        record_id(F.col("rec.header.identifier")).alias("id"),
        "harvest_day",
        F.when(is_article(), F.sha2(F.col("xml"), 256)).alias("version"),
        is_deletion().alias("deleted"),
    )
    return (
        rows.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("version").alias("versions"),
            F.count(F.when(F.col("deleted"), 1)).alias("deletions"),
            F.min("harvest_day").alias("first_day"),
            F.max("harvest_day").alias("last_day"),
        )
        .where(F.col("deliveries") > 1)
    )


def null_ratios(articles: DataFrame) -> DataFrame:
    """Share of article rows missing each main field."""
    fields = ["title", "abstract", "body", "authors", "pages_count", "figures_count"]
    agg = articles.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(F.when(F.col(f).isNull(), 1)).alias(f) for f in fields],
    )
    stacked = agg.select(
        "n",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("missing")) for f in fields])).alias("s"),
    )
    return stacked.where(F.col("n") > 0).select(
        "s.field", "s.missing", (F.col("s.missing") / F.col("n")).alias("ratio")
    )


def describe(articles: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min and max of the numeric measures, one row per measure."""
    cols = {
        "pages_count": F.col("pages_count"),
        "figures_count": F.col("figures_count"),
        "authors": F.when(F.col("authors").isNotNull(), F.size("authors")),
        "paragraphs": F.size("paragraphs"),
        "sections": F.size("sections"),
    }
    long = articles.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("measure"), v.cast("double").alias("x")) for k, v in cols.items()])).alias("m")
    ).select("m.*")
    return long.groupBy("measure").agg(
        F.count("x").alias("count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("stddev"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )


def word_frequencies(articles: DataFrame) -> DataFrame:
    """Occurrences of every Unicode word over all bodies, case kept."""
    return articles.select(F.explode(words(F.col("body"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )


def tag_vocabulary(parsed: DataFrame) -> DataFrame:
    """Distinct local element names in well-formed records, with how many records use each."""
    names = F.array_distinct(F.regexp_extract_all(markup(F.col("xml")), F.lit(START_TAG), 1))
    return (
        parsed.where(is_well_formed())
        .select(F.explode(names).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy("tag")
    )


def _path_counts(batches):
    """Per batch of records, harvest day and element or attribute path: records holding it and its largest repeat."""
    import xml.etree.ElementTree as ET
    from collections import Counter

    import pandas as pd

    def local(name: str) -> str:
        return name.rsplit("}", 1)[-1].rsplit(":", 1)[-1]

    for pdf in batches:
        records, repeats = Counter(), Counter()
        for day, xml in zip(pdf["harvest_day"], pdf["xml"]):
            root = ET.fromstring(xml)
            seen = Counter()
            stack = [(root, local(root.tag))]
            while stack:
                el, path = stack.pop()
                if el is not root:
                    seen[path] += 1
                for attr in el.attrib:
                    seen[path + "/@" + local(attr)] += 1
                for child in el:
                    if isinstance(child.tag, str):
                        stack.append((child, path + "/" + local(child.tag)))
            for path, count in seen.items():
                records[day, path] += 1
                repeats[day, path] = max(repeats[day, path], count)
        keys = list(records)
        yield pd.DataFrame({
            "harvest_day": [day for day, _ in keys],
            "path": [path for _, path in keys],
            "records": [records[key] for key in keys],
            "max_repeat": [repeats[key] for key in keys],
        })


def schema_profile(parsed: DataFrame) -> DataFrame:
    """Each element and attribute path below record: records holding it, its largest repeat and its first harvest day.

    Each task walks its records' element trees (a small per-record helper on
    Arrow batches) and returns one row per path and day of a batch; Spark then
    aggregates the paths across the corpus.  A record that Spark's parser
    takes and the tree parser refuses fails the job rather than going uncounted.
    """
    per_batch = parsed.where(is_well_formed()).select("harvest_day", "xml").mapInPandas(
        _path_counts, "harvest_day date, path string, records bigint, max_repeat bigint"
    )
    return per_batch.groupBy("path").agg(
        F.sum("records").alias("records"), F.max("max_repeat").alias("max_repeat"), F.min("harvest_day").alias("first_day")
    )


def titled_sections(xml: Column, *words: str) -> list[Column]:
    """For each lower-case word, how many body sections of a well-formed record have it in their title.

    Sections count at any depth, each by the text of its own first title, and
    letter case does not matter.  One XPath expression counts all words, so
    the record is parsed once.
    """
    sections = "/*/*[local-name()='metadata']/*[local-name()='article']/*[local-name()='body']//*[local-name()='sec']"
    counts = []
    for word in words:
        letters = "".join(sorted(set(word)))
        title = f"translate(*[local-name()='title'][1], '{letters.upper()}', '{letters}')"
        counts.append(f"count({sections}[contains({title}, '{word}')])")
    joined = ", ' ', ".join(counts)
    found = F.split(F.xpath_string(xml, F.lit(f"concat({joined}, '')")), " ")
    return [F.get(found, i).cast("int") for i in range(len(words))]


def nested_sections(xml: Column) -> Column:
    """Number of ``sec`` elements that have a ``sec`` ancestor."""
    tags = F.regexp_extract_all(markup(xml), F.lit(r"</?" + PREFIX + r"sec(?:\s[^>]*)?/?>"), 0)
    init = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("nested"))

    def step(acc: Column, tag: Column) -> Column:
        closing = tag.startswith("</")
        empty = tag.endswith("/>")
        nested = acc["nested"] + F.when(~closing & (acc["depth"] > 0), 1).otherwise(0)
        depth = acc["depth"] + F.when(closing, -1).when(empty, 0).otherwise(1)
        return F.struct(depth.alias("depth"), nested.alias("nested"))

    return F.aggregate(tags, init, step)["nested"]


def structure_counts(parsed: DataFrame) -> DataFrame:
    """Formulas, citations, tables, subsections and references of every article record."""
    xml = markup(F.col("xml"))
    bibr = r"<" + PREFIX + r"xref\s[^>]*?\bref-type\s*=\s*[\"']bibr[\"']"
    return parsed.where(is_article()).select(
        record_id(F.col("rec.header.identifier")).alias("id"),
        (element_count(xml, "disp-formula") + element_count(xml, "inline-formula")).alias("formulas"),
        F.regexp_count(xml, F.lit(bibr)).cast("int").alias("citations"),
        element_count(xml, "table-wrap").alias("tables"),
        nested_sections(F.col("xml")).alias("subsections"),
        element_count(xml, "ref").alias("references"),
    )


def paragraph_lengths(articles: DataFrame) -> DataFrame:
    """Paragraph count and mean words per paragraph, standalone and section paragraphs together."""
    all_paragraphs = F.concat(F.col("paragraphs"), F.flatten(F.col("sections")))
    n = F.size(all_paragraphs)
    total = F.aggregate(all_paragraphs, F.lit(0).cast("long"), lambda acc, p: acc + word_count(p))
    return articles.select(
        "id",
        n.alias("paragraphs"),
        F.when(n > 0, total / n).alias("avg_words"),
    )


def stats_by_country(latest: DataFrame) -> DataFrame:
    """Per affiliation country: articles, mean authors and mean pages."""
    countries = F.array_distinct(
        F.filter(F.transform(F.flatten(F.col("affiliations")), lambda a: a["country"]), lambda c: c.isNotNull())
    )
    return (
        latest.select(
            F.explode(countries).alias("country"),
            F.when(F.col("authors").isNotNull(), F.size("authors")).alias("n_authors"),
            "pages_count",
        )
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("articles"),
            F.avg("n_authors").alias("mean_authors"),
            F.avg("pages_count").alias("mean_pages"),
        )
    )


def stats_by_category(latest: DataFrame) -> DataFrame:
    """Per category (trimmed, lower-cased): articles and mean pages, figures, sections, words."""
    folded = F.array_distinct(
        F.transform(F.col("categories"), lambda c: F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")))
    )
    return (
        latest.select(
            F.explode(folded).alias("category"),
            "pages_count",
            "figures_count",
            F.size("sections").alias("n_sections"),
            word_count(F.col("body")).alias("n_words"),
        )
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("articles"),
            F.avg("pages_count").alias("mean_pages"),
            F.avg("figures_count").alias("mean_figures"),
            F.avg("n_sections").alias("mean_sections"),
            F.avg("n_words").alias("mean_words"),
        )
    )


def approx_distinct_authors(articles: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct author names per harvest month, plus the whole corpus (month NULL).

    Each month keeps one HyperLogLog sketch (2^lg_k registers, about 0.4%
    relative error at the default); months are merged sketch by sketch for
    the corpus total, so no name list is ever collected.  Small counts stay in
    the sketch's exact coupon mode.
    """
    names = articles.select(
        F.trunc("harvest_day", "month").alias("month"), F.explode("authors").alias("author")
    )
    per_month = names.groupBy("month").agg(F.hll_sketch_agg("author", lg_k).alias("sketch"))
    total = per_month.agg(F.hll_union_agg("sketch").alias("sketch")).select(F.lit(None).cast("date").alias("month"), "sketch")
    months = articles.select(F.trunc("harvest_day", "month").alias("month")).distinct()
    with_sketch = months.join(per_month, "month", "left")
    return with_sketch.unionByName(total).select(
        "month",
        F.coalesce(F.round(F.hll_sketch_estimate("sketch")), F.lit(0)).cast("long").alias("authors"),
    )


def approx_length_quantiles(articles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of body length in code points, by a quantile sketch."""
    qs = [0.5, 0.9, 0.99]
    lengths = articles.where(F.col("body").isNotNull()).select(F.length("body").alias("n"))
    agg = lengths.agg(F.count(F.lit(1)).alias("rows"), F.percentile_approx("n", qs, accuracy).alias("v"))
    return agg.where(F.col("rows") > 0).select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.value").cast("long").alias("value"))


def stats_by_institution(latest: DataFrame) -> DataFrame:
    """Per affiliation institution: articles, author links and distinct countries.

    An author-affiliation link is one (author, affiliation) entry.  The counts
    are grouped aggregations combined map-side, so an institution that holds a
    large share of all affiliations is reduced inside each task.
    """
    links = latest.select("id", F.explode(F.flatten(F.col("affiliations"))).alias("a")).select(
        "id", F.col("a.institution").alias("institution"), F.col("a.country").alias("country")
    ).where(F.col("institution").isNotNull())
    return links.groupBy("institution").agg(
        F.count_distinct("id").alias("articles"),
        F.count(F.lit(1)).alias("author_links"),
        F.count_distinct("country").alias("countries"),
    )


def harvest_latency(parsed: DataFrame, late_days: int = 30) -> DataFrame:
    """Per harvest day: records with a datestamp, and how long after their datestamp they were harvested.

    Lag is the harvest day minus the header datestamp, in days.  The median
    comes from a quantile sketch; the other figures are exact aggregates.
    """
    from vellum.sources.harvest import datestamp

    rows = parsed.where(is_well_formed()).select(
        "harvest_day", F.datediff("harvest_day", datestamp(F.col("rec"))).alias("lag")
    ).where(F.col("lag").isNotNull())
    return rows.groupBy("harvest_day").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("lag").alias("mean_lag_days"),
        F.percentile_approx("lag", 0.5, 10000).alias("median_lag_days"),
        F.max("lag").alias("max_lag_days"),
        F.count(F.when(F.col("lag") > late_days, 1)).alias("late_records"),
    )
