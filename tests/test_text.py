import re

import pytest
from pyspark.sql import functions as F

from vellum.functions import text


SAMPLES = [
    " a  b. ",
    "Café α-zelquiine p < 0.05",
    "",
    "   ",
    "line\tone\nTwo\r\nthree\x0bfour\x0cfive",
    "UPPER lower_snake 42x",
    None,
]


@pytest.fixture()
def df(spark):
    return spark.createDataFrame([(i, s) for i, s in enumerate(SAMPLES)], "i int, t string")


def _split_without_trailing_empties(s):
    parts = re.split(r"[ \t\n\r\f\x0b]", s.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_whitespace_tokens(df):
    got = {r.i: r.w for r in df.select("i", text.whitespace_tokens(F.col("t")).alias("w")).collect()}
    assert got[0] == ["", "a", "", "b."]
    for i, s in enumerate(SAMPLES):
        assert got[i] == _split_without_trailing_empties(s or ""), (i, s)


def test_ascii_tokens(df):
    got = {r.i: r.w for r in df.select("i", text.ascii_tokens(F.col("t")).alias("w")).collect()}
    for i, s in enumerate(SAMPLES):
        want = [t for t in re.split(r"[^a-z0-9_]", (s or "").lower()) if t]
        assert got[i] == want
    assert got[1][0] == "caf"


def test_word_count_and_normalize(df):
    rows = df.select("i", text.word_count(F.col("t")).alias("n"), text.normalize(F.col("t")).alias("z")).collect()
    for r in rows:
        s = SAMPLES[r.i]
        assert r.n == (len(re.findall(r"[^\W]+", s)) if s else 0)
        if s is None:
            assert r.z is None
        else:
            assert len(r.z) == len(s)
            assert r.z == re.sub(r"[^\w\s]", " ", s.lower())
    assert {r.i: r.n for r in rows}[1] == 6


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(["the", "gene", "The", "gene", "about", "x"],)], "w array<string>")
    got = df.select(text.remove_stop_words(F.col("w")).alias("f")).first().f
    assert got == ["gene", "gene", "x"]
    assert len(text.english_stop_words()) == 181
