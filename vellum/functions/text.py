"""Text column functions: normalising, counting words and tokenising.

Three word rules are in use, each kept exactly:

* Unicode words, maximal runs of letters, digits and '_' (word counts);
* ASCII tokens, lower-cased text split at every character outside a-z, 0-9
  and '_' (similarity features);
* white-space tokens, lower-cased text split at each white-space character,
  punctuation kept (clustering features).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Unicode word: a maximal run of letters, digits and '_'.
UNICODE_WORD = r"[\p{L}\p{N}_]+"
# Everything that is neither a Unicode word character nor white space.
PUNCTUATION = r"[^\p{L}\p{N}_\s]"
# Separator of ASCII tokens.
NON_ASCII_WORD = r"[^a-z0-9_]+"
# One white-space character: space, tab, newline, carriage return, form feed, vertical tab.
WHITE_SPACE = r"[ \t\n\r\f\x0B]"

EMPTY_STRINGS = "array<string>"


def normalize(text: Column) -> Column:
    """Lower-case, then replace every punctuation character by one space."""
    return F.regexp_replace(F.lower(text), PUNCTUATION, " ")


def word_count(text: Column) -> Column:
    """Number of Unicode words; NULL text counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(UNICODE_WORD)), F.lit(0)).cast("long")


def words(text: Column) -> Column:
    """The Unicode words of a text, case kept, in order."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(UNICODE_WORD), 0), F.array().cast(EMPTY_STRINGS))


def ascii_tokens(text: Column) -> Column:
    """Lower-cased ASCII tokens; other letters separate tokens ('Café' gives 'caf')."""
    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), NON_ASCII_WORD)
    return F.filter(pieces, lambda t: t != "")


def whitespace_tokens(text: Column) -> Column:
    """Lower-cased text split at each white-space character.

    Empty tokens from leading or repeated white space are kept and trailing
    empty tokens are dropped, so ' a  b. ' gives ['', 'a', '', 'b.'] and '' gives [].
    """
    lowered = F.lower(F.coalesce(text, F.lit("")))
    stripped = F.regexp_replace(lowered, WHITE_SPACE + "+$", "")
    return (
        F.when(stripped == "", F.array().cast(EMPTY_STRINGS))
        .otherwise(F.split(stripped, WHITE_SPACE))
    )


def english_stop_words() -> list[str]:
    """The standard English stop-word list that ships with Spark ML (181 words)."""
    from pyspark.ml.feature import StopWordsRemover

    return StopWordsRemover.loadDefaultStopWords("english")


def remove_stop_words(tokens: Column, stop_words: list[str] | None = None) -> Column:
    """Drop stop words, compared without regard to case; order and repeats kept."""
    stop = [w.lower() for w in (stop_words or english_stop_words())]
    return F.filter(tokens, lambda t: ~F.lower(t).isin(stop))


def full_text(abstract: Column, body: Column, title: Column) -> Column:
    """Abstract, body and title joined by single spaces, NULL parts skipped."""
    return F.concat_ws(" ", abstract, body, title)
