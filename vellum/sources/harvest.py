"""Harvest records: the raw input of every article job.

A harvest is a tree of day directories ``2016/<day>_<next day>/`` holding
gzipped XML files ``recordsNNNNN.xml.gz``.  Its records arrive either as a
table of ``(source_file, xml)`` rows or as the files themselves; both are
turned into the same ``(source_file, xml)`` DataFrame here and parsed once,
with one fixed schema and no inference pass, by Spark's built-in ``from_xml``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.xmltext import protect_lt

# Name pattern of the files that hold records.
RECORD_FILE_GLOB = "records*.xml.gz"
RECORD_FILE_REGEX = r"(^|/)records[^/]*\.xml\.gz$"
# A day directory such as 2016-01-04_2016-01-05.
DAY_DIR_REGEX = r"(\d{4}-\d{2}-\d{2})_\d{4}-\d{2}-\d{2}"

# The one read schema of a record.  Elements that can repeat are arrays and
# text leaves are strings, so a record never changes shape between batches.
RECORD_SCHEMA = """
header STRUCT<_status: STRING, identifier: STRING, datestamp: STRING>,
metadata STRUCT<article: STRUCT<
  front: STRUCT<`article-meta`: STRUCT<
    `article-categories`: STRUCT<`subj-group`: ARRAY<STRUCT<
        `_subj-group-type`: STRING, subject: ARRAY<STRING>>>>,
    `title-group`: STRUCT<`article-title`: STRING>,
    `contrib-group`: ARRAY<STRUCT<
      contrib: ARRAY<STRUCT<`_contrib-type`: STRING,
                            name: STRUCT<surname: STRING, `given-names`: STRING>,
                            xref: ARRAY<STRUCT<_rid: STRING>>>>,
      aff: ARRAY<STRUCT<_id: STRING, country: STRING, institution: STRING>>>>,
    abstract: ARRAY<STRUCT<p: ARRAY<STRING>, sec: ARRAY<STRUCT<p: ARRAY<STRING>>>>>,
    counts: STRUCT<`page-count`: STRUCT<_count: STRING>>>>,
  counts: STRUCT<`page-count`: STRUCT<_count: STRING>>,
  body: STRUCT<p: ARRAY<STRING>, sec: ARRAY<STRUCT<p: ARRAY<STRING>>>>>>,
_corrupt_record STRING
"""

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "ignoreSurroundingSpaces": "false",
    "ignoreNamespace": "true",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def read_records_table(spark: SparkSession, path: str) -> DataFrame:
    """Harvest records stored as a Parquet table of (source_file, xml)."""
    return spark.read.parquet(path).select("source_file", "xml")


def harvest_day(source_file: Column) -> Column:
    """First date in the directory part of a harvest file path."""
    directory = F.regexp_extract(source_file, r"^(.*)/", 1)
    day = F.regexp_extract(directory, r"(\d{4}-\d{2}-\d{2})", 1)
    return F.try_to_date(F.nullif(day, F.lit("")), "yyyy-MM-dd")


def spread(records: DataFrame) -> DataFrame:
    """Spreads a batch of records over all cores when it arrives in fewer partitions.

    Parsing is the costly step of every job, so a few large input splits (a
    small table, or a handful of unsplittable gzip files) would leave most
    cores idle.  Large inputs already come in many splits and are left as they are.
    """
    if records.isStreaming:
        return records
    target = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() < target:
        return records.repartition(target)
    return records


def parse_records(records: DataFrame) -> DataFrame:
    """Adds ``rec``, the record parsed with the fixed schema, and ``harvest_day``.

    ``rec._corrupt_record`` is set for records that are not well-formed XML;
    an undeclared entity such as ``&nbsp;`` counts as malformed.
    """
    records = spread(records)
    parsed = F.from_xml(protect_lt(F.col("xml")), RECORD_SCHEMA, XML_OPTIONS)
    # The record is produced by a generator over a one-element array.  Filters
    # on its fields then stay above the parse instead of being pushed below it
    # with the parse copied into each predicate, so every record is parsed once.
    return records.select("*", F.explode(F.array(parsed)).alias("rec")).withColumn(
        "harvest_day", harvest_day(F.col("source_file"))
    )


def is_well_formed() -> Column:
    """The record parsed as well-formed XML."""
    return F.col("rec._corrupt_record").isNull()


def is_article() -> Column:
    """A well-formed record holding record/metadata/article."""
    return is_well_formed() & F.col("rec.metadata.article").isNotNull()


def is_deletion() -> Column:
    """A well-formed record whose header status is 'deleted'."""
    return is_well_formed() & F.coalesce(F.col("rec.header._status") == F.lit("deleted"), F.lit(False))


def has_header_identifier() -> Column:
    """A well-formed record with a header identifier."""
    return is_well_formed() & F.col("rec.header.identifier").isNotNull()


def record_id(identifier: Column) -> Column:
    """Stable article id from a header identifier.

    White space is trimmed, the part after the last ':' is kept, and it is
    read as a long when it is all ASCII digits; otherwise the id is NULL.
    The id depends on the identifier only, never on row position.
    """
    trimmed = F.regexp_replace(identifier, r"^\s+|\s+$", "")
    tail = F.regexp_extract(trimmed, r"([^:]*)$", 1)
    return F.when(tail.rlike(r"^[0-9]+$"), tail.try_cast("long"))


def datestamp(rec: Column) -> Column:
    """Header datestamp as a date, NULL when missing or not a date."""
    raw = F.regexp_replace(rec["header"]["datestamp"], r"^\s+|\s+$", "")
    return F.try_to_date(raw, "yyyy-MM-dd")


def relative_path(file_path: Column, root: str) -> Column:
    """Path of a scanned file relative to the root it was scanned from."""
    bare = re.sub(r"^[a-zA-Z][\w+.-]*:(//)?", "/", root).rstrip("/")
    bare = re.sub(r"^/+", "/", bare)
    return F.substring_index(file_path, bare + "/", -1)


def split_records(raw: DataFrame, root: str) -> DataFrame:
    """(source_file, xml) from text chunks cut at ``</record>``; works on batch and streaming input.

    ``raw`` holds ``file_path`` and ``value``.  A chunk can hold a truncated
    record before the next one; it is split at every ``<record`` start tag.
    The last piece of a chunk was closed by the separator, unless the chunk is
    the end of the file; every other piece is a truncated record.
    """
    pieces = raw.select(
        "file_path",
        F.posexplode(F.split(F.col("value"), r"(?=<record[\s>/])")).alias("i", "piece"),
        F.size(F.split(F.col("value"), r"(?=<record[\s>/])")).alias("n"),
        F.col("value").contains("</records>").alias("file_tail"),
    ).where(F.col("piece").rlike(r"^<record[\s>/]"))
    closed = (F.col("i") == F.col("n") - 1) & ~F.col("file_tail")
    xml = F.when(closed, F.concat(F.col("piece"), F.lit("</record>"))).otherwise(
        F.regexp_replace(F.col("piece"), r"\s*(</records>\s*)?$", "")
    )
    return pieces.select(relative_path(F.col("file_path"), root).alias("source_file"), xml.alias("xml"))


def read_harvest_tree(spark: SparkSession, root: str) -> DataFrame:
    """Records of a harvest tree of gzipped XML files, one row per record.

    The whole tree is scanned recursively in one pass; only
    ``records*.xml.gz`` files are read, so day markers and stray files are
    skipped.  The text reader cuts each file at ``</record>``, which keeps
    every record's original text (needed to quarantine malformed records and
    to order versions) and also separates a truncated record from the one
    after it.  Gzip files cannot be split, so each file is one task; the first
    shuffle that follows spreads the rows over the cluster again.
    """
    raw = (
        spark.read.option("lineSep", "</record>")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", RECORD_FILE_GLOB)
        .text(root)
        .select(F.col("_metadata.file_path").alias("file_path"), "value")
    )
    return split_records(raw, root)
