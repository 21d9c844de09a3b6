"""Cleaning and tokenising rules, checked on hand-derived examples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from textmood.functions.numbers import percent_text
from textmood.functions.text import clean_text, content_tokens, terms, word_tokens

CLEANING = [
    ("RT @bob_1: I love #Spark 3!", "I love Spark"),
    ('don\'t say "no"', "dont say no"),
    ("good/bad", "good bad"),
    ("a/b/c/d", "a b c d"),
    ("a1/2b", "a b"),
    ("snake_case", "snake _ case"),
    ("see https://example.com now", "see now"),
    ("see https://t.co/abc now", "see abc now"),
    ("SMART phone", "SMAphone"),
    ("me@mail.com", "mecom"),
    ("well-known", "wellknown"),
    ("a\tb", "ab"),
    ("a\t\tb", "a b"),
    ("one\ntwo", "one two"),
    ("a\rb", "a\rb"),
    ("café ½", "café ½"),
    ("café", "cafe"),
    (" hi ", "hi"),
    (":) great", "great"),
    ("123 !!!", ""),
    ("RT @x: Tea\r\n time  　ok", "Tea time ok"),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(CLEANING)], "i int, s string")
    got = {r.i: r.c for r in df.select("i", clean_text(F.col("s")).alias("c")).collect()}
    for i, (raw, want) in enumerate(CLEANING):
        assert got[i] == want, (raw, got[i], want)


def test_clean_text_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "s string")
    assert df.select(clean_text(F.col("s"))).first()[0] is None


@pytest.mark.parametrize(
    "cleaned,tokens",
    [
        ("I love Spark", ["love", "spark"]),
        ("snake _ case", ["snake", "case"]),
        ("not good good", ["good", "good"]),
        ("dont say no", ["dont", "say"]),
        ("The", []),
        ("", []),
    ],
)
def test_content_tokens(spark, cleaned, tokens):
    stop = ["i", "the", "not", "no", "a", "very"]
    df = spark.createDataFrame([(cleaned,)], "s string")
    assert df.select(content_tokens(F.col("s"), stop)).first()[0] == tokens


def test_terms(spark):
    df = spark.createDataFrame([("Good good_1 a Über x2 é",)], "s string")
    assert df.select(terms(F.col("s"))).first()[0] == ["good", "good_1", "über", "x2"]


def test_percent_text_rounds_half_even_on_exact_fraction(spark):
    rows = [(1, 16), (3, 16), (1, 3), (1, 1), (0, 0), (0, 5), (1, 8)]
    df = spark.createDataFrame(rows, "k long, n long")
    got = [r[0] for r in df.select(percent_text("k", "n", 1)).collect()]
    assert got == ["6.2%", "18.8%", "33.3%", "100.0%", None, "0.0%", "12.5%"]
    got2 = [r[0] for r in df.select(percent_text("k", "n", 2)).collect()]
    assert got2[0] == "6.25%" and got2[2] == "33.33%" and got2[6] == "12.50%"


def test_lower_case_goes_character_by_character(spark):
    row = spark.createDataFrame([("İZMİR ΟΔΟΣ",)], "t string").select(word_tokens(F.col("t")).alias("w")).first()
    assert row.w == ["izmir", "οδοσ"]
