"""Guessing an article's field subject from its structure."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.text import word_count
from vellum.functions.vectors import vector_struct
from vellum.operators import articles as fields
from vellum.functions.xmltext import PREFIX, element_count, without_comments
from vellum.plans.corpus import records
from vellum.session import cut_lineage

FEATURES = [
    "n_authors", "n_pages", "n_figures", "n_paragraphs", "n_sections",
    "n_words", "formulas", "citations", "tables", "references",
]


def structure_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current articles with a field subject, their label and ten structure counts.

    Everything is counted where a record is parsed, so that no text but the record's own is shuffled to find the newest version.
    """
    rec, xml = F.col("rec"), F.col("xml")
    text = rec["metadata"]["article"]["body"]
    names = fields.authors(rec)
    bibr = r"<" + PREFIX + r"xref\s[^>]*?\bref-type\s*=\s*[\"']bibr[\"']"
    counts = {
        "n_authors": F.when(names.isNotNull(), F.size(names)).otherwise(0),
        "n_pages": F.coalesce(fields.page_count(rec), F.lit(-1)),
        "n_figures": F.coalesce(fields.figure_count(xml), F.lit(0)),
        "n_paragraphs": F.size(fields.paragraphs(text)),
        "n_sections": F.size(fields.sections(text)),
        "n_words": word_count(fields.body(rec)),
        "formulas": element_count(xml, "disp-formula") + element_count(xml, "inline-formula"),
        "citations": F.regexp_count(without_comments(xml), F.lit(bibr)),
        "tables": element_count(xml, "table-wrap"),
        "references": element_count(xml, "ref"),
    }
    extra = [fields.field_subject(rec).alias("label"), *(count.cast("double").alias(name) for name, count in counts.items())]
    current = fields.latest_articles(records(spark, tables_dir), extra, apply_deletions=True, columns=["id"])
    return current.where(F.col("label").isNotNull()).select("id", "label", *FEATURES)


def subfield_classifier(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Multinomial logistic regression; ids divisible by 5 are held out and predicted."""
    data = cut_lineage(structure_table(spark, tables_dir))
    train = data.where(F.pmod("id", F.lit(5)) != 0)
    held_out = data.where(F.pmod("id", F.lit(5)) == 0)
    indexer = StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep").fit(train)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="x"),
        LogisticRegression(featuresCol="x", labelCol="y", family="multinomial", maxIter=100, regParam=0.01),
    ])
    model = pipeline.fit(indexer.transform(train))
    predicted = model.transform(held_out)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    probs = vector_struct(F.col("probability"))["values"]
    return to_label.transform(predicted).select(
        "id", "label", "predicted", F.array_max(probs).alias("probability")
    )
