"""The language of web pages, from their text, markup, address and host together.

Bayes' rule combines four pieces of evidence: how likely the page's text is in each language,
the language that its markup declares, the last part of its host name, and which languages its host
otherwise serves.  What a declaration or an ending is worth follows from the pages themselves, by grouped sums of
what their texts alone suggest.  A host's languages are smoothed towards those of its domain, and these towards all pages'.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.language_model import CLASSES, run_counts, runs
from vellum.llm.texts import pieces, stored

ORDER = 3
#: However long a text, it counts as so many independent runs, as neighbouring runs say much the same.
MOST_RUNS = 60
#: A host counts as if so many pages of its domain stood beside its own, and a domain as if so many of all pages did.
PRIOR_PAGES = 5.0
#: Runs, declarations and endings never seen in a language count as seen so often.
UNSEEN = 0.1

HIDDEN = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.DOTALL | re.IGNORECASE)


def visible_text(page: str) -> str:
    """The text of a page without markup, scripts, styles and comments."""
    return unescape(HIDDEN.sub(" ", page))


def host_of(url: str | Column) -> Column:
    """The host of an address in lower case, without user and port; null if there is none."""
    found = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.nullif(found, F.lit(""))


def text_evidence(pages: DataFrame, model: np.ndarray) -> Column:
    """Probability of each language by the visible text alone, all languages being as likely before; even without text."""
    shared = pages.sparkSession.sparkContext.broadcast(model)  # a fixed number of runs for each language

    @F.arrow_udf("array<double>")
    def weigh(column: pa.Array) -> pa.Array:
        out = [np.zeros((0, len(shared.value)))]
        for piece in pieces([pa.RecordBatch.from_arrays([column], ["text"])]):
            text = pa.array([visible_text(page or "") for page in piece.column("text").to_pylist()], pa.string())
            codes, bounds = runs(text, ORDER)
            sums = np.stack([np.concatenate([[0.0], np.cumsum(own[codes], dtype=np.float64)])[bounds] for own in shared.value], axis=1)
            n = np.diff(bounds)[:, None]
            score = np.diff(sums, axis=0) * np.minimum(n, MOST_RUNS) / np.maximum(n, 1)
            chance = np.exp(score - score.max(axis=1, keepdims=True))
            out.append(chance / chance.sum(axis=1, keepdims=True))
        return pa.array(list(np.concatenate(out)), pa.list_(pa.float64()))

    return weigh.asNondeterministic()(pages["html"].cast("string"))


def identified(pages: DataFrame, known: DataFrame) -> DataFrame:
    """The language of every page: ``page_id``, ``lang``, ``probability``, ``text_lang``, ``declared`` and ``host``.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``known`` has texts with their ``lang`` (null ones are left
    out), of which there are few.  ``text_lang`` is the choice by text alone.  Evidence that a page lacks says
    nothing about it; pages without a host count as one host.  Equal chances go to the
    first language in order.  Repeated rows and null ids stay, and an empty table gives no rows.
    Without any known text the language is null.
    """
    counts = run_counts(known.where("lang IS NOT NULL"), "lang", ORDER).toArrow()
    names = sorted(set(counts.column("group").to_pylist()))
    seen = np.full((max(len(names), 1), CLASSES**ORDER), UNSEEN)
    seen[np.searchsorted(names, counts.column("group").to_pylist()).astype(int), counts.column("run").to_numpy()] += counts.column("n").to_numpy()
    model = np.log(seen / seen.sum(axis=1, keepdims=True)).astype(np.float32)
    languages = range(len(seen))

    host = host_of("url")
    told = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]+)", 1))
    rows = stored(
        pages.select(
            "page_id",
            host.alias("host"),
            F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
            F.regexp_extract(host, r"\.([^.]+)$", 1).alias("ending"),
            F.nullif(told, F.lit("")).alias("declared"),
            text_evidence(pages, model).alias("text"),
        ),
        "page-evidence",
    )

    def sums(by: str) -> DataFrame:
        """For each value of a column, the pages of each language as their texts suggest."""
        return rows.groupBy(F.col(by).alias(f"{by}_")).agg(F.array(*[F.sum(F.col("text")[k]) for k in languages]).alias(f"by_{by}"))

    total = rows.agg(F.array(*[F.sum(F.col("text")[k]) for k in languages])).first()[0]
    total = [x or 0.0 for x in total]
    pages_in_all = max(sum(total), 1e-9)
    joined = rows
    for by in ("host", "domain", "ending", "declared"):
        joined = joined.join(sums(by), F.col(by).eqNullSafe(F.col(f"{by}_")), "left")

    def others(by: str, k: int) -> Column:
        """Pages of a language with the same value, without the page itself."""
        return F.greatest(F.col(f"by_{by}")[k] - F.col("text")[k], F.lit(0.0))

    def everyone(by: str) -> Column:
        return sum((others(by, k) for k in languages), F.lit(0.0))

    scores = []
    for k in languages:
        share = total[k] / pages_in_all
        domain = (others("domain", k) + PRIOR_PAGES * share) / (everyone("domain") + PRIOR_PAGES)
        prior = (others("host", k) + PRIOR_PAGES * domain) / (everyone("host") + PRIOR_PAGES)
        given = [F.when(F.col(by).isNull(), 0.0).otherwise(F.log((others(by, k) + UNSEEN) / (total[k] + 1))) for by in ("declared", "ending")]
        scores.append(F.log(F.greatest(F.col("text")[k], F.lit(1e-30))) + F.log(F.greatest(prior, F.lit(1e-30))) + given[0] + given[1])
    scored = joined.select("page_id", "declared", "host", "text", F.array(*scores).alias("scores")).withColumn("top", F.array_max("scores"))
    labels = F.array(*[F.lit(name) for name in names or [None]]).cast("array<string>")

    def name_at(values: str) -> Column:
        return F.element_at(labels, F.array_position(values, F.array_max(values)).cast("int"))

    chance = 1 / F.aggregate("scores", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    return scored.select("page_id", name_at("scores").alias("lang"), chance.alias("probability"), name_at("text").alias("text_lang"), "declared", "host")
