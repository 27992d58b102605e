"""Column expressions that turn XML text into clean, plain text.

Spark's XML parser returns an element that holds child elements as a string
of markup with entities already decoded.  A decoded ``&lt;`` can then not be
told apart from the start of a tag, so before parsing every escaped ``<`` is
replaced by a private-use character.  After parsing, ``clean`` deletes the
tags and turns the placeholder back into ``<``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for an escaped '<' while a record passes through the XML parser.
LT_MARK = "\ue000"
# An escaped '<': the named entity and its decimal and hexadecimal references.
ESCAPED_LT = r"&(lt|#0*60|#[xX]0*3[cC]);"
# A tag left in the markup string of a parsed element.
TAG = r"<[^>]*>"
# Optional namespace prefix in front of an element name.
PREFIX = r"(?:[A-Za-z_][\w.-]*:)?"


def protect_lt(xml: Column) -> Column:
    """Replace every escaped '<' in raw XML by the placeholder character."""
    escaped = F.contains(xml, F.lit("&lt;")) | F.contains(xml, F.lit("&#"))
    return F.when(escaped, F.regexp_replace(xml, ESCAPED_LT, LT_MARK)).otherwise(xml)


def clean(text: Column) -> Column:
    """All text of a parsed element: tags removed, escaped '<' restored."""
    # Most texts hold neither, and a search costs far less than a replacement.
    marked = F.contains(text, F.lit("<")) | F.contains(text, F.lit(LT_MARK))
    return F.when(marked, F.translate(F.regexp_replace(text, TAG, ""), LT_MARK, "<")).otherwise(text)


def restore_lt(text: Column) -> Column:
    """Undo ``protect_lt`` on a value that holds no markup (attributes)."""
    return F.translate(text, LT_MARK, "<")


def non_empty_texts(elements: Column) -> Column:
    """Clean texts of an array of elements, dropping those with no text."""
    cleaned = F.transform(elements, clean)
    kept = F.filter(cleaned, lambda s: F.coalesce(F.length(s) > 0, F.lit(False)))
    return F.coalesce(kept, F.array().cast("array<string>"))


def without_comments(xml: Column) -> Column:
    """The XML without comments and CDATA sections, whose content may look like tags."""
    plain = F.regexp_replace(xml, r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>", "")
    return F.when(F.contains(xml, F.lit("<!")), plain).otherwise(xml)


def element_count(xml: Column, name: str) -> Column:
    """Number of start (or empty-element) tags of a local element name."""
    return F.regexp_count(without_comments(xml), F.lit("<" + PREFIX + name + r"[\s/>]")).cast("int")


def has_element(xml: Column, name: str) -> Column:
    """The XML holds a start or empty-element tag of this local name."""
    return F.regexp_like(xml, F.lit("<" + PREFIX + name + r"[\s/>]"))
