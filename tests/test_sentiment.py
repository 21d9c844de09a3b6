"""Lexicon scoring and lexicon validation."""

from __future__ import annotations

import pytest

from textmood.operators.sentiment import Lexicon, LexiconError, add_scores, validate_lexicon

LEXICON = [
    ("good", 0.6, 0.5, 1.0, "word"),
    ("best", 1.0, 0.4, 1.0, "word"),
    ("bad", -0.6, 0.7, 1.0, "word"),
    ("very", 0.2, 0.3, 1.5, "modifier"),
    ("not", 0.0, 0.0, 1.0, "negator"),
    ("no", 0.0, 0.0, 1.0, "negator"),
]
SCHEMA = "word string, polarity double, subjectivity double, intensity double, kind string"

CASES = [
    ("good", 0.6, 0.5, "Positive"),
    ("bad", -0.6, 0.7, "Negative"),
    ("very good", 0.9, 0.75, "Positive"),
    ("very very good", 0.9, 0.75, "Positive"),
    ("very best", 1.0, 0.6, "Positive"),
    ("very", 0.2, 0.3, "Positive"),
    ("not good", -0.3, 0.5, "Negative"),
    ("not very good", -0.2, 0.333333, "Negative"),
    ("not a good", 0.6, 0.5, "Positive"),
    ("good bad", 0.0, 0.6, "Neutral"),
    ("table chair", 0.0, 0.0, "Neutral"),
    ("", 0.0, 0.0, "Neutral"),
    ("GOOD Bad good", 0.2, 0.566667, "Positive"),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon.from_table(spark.createDataFrame(LEXICON, SCHEMA))


def test_scoring_examples(spark, lexicon):
    df = spark.createDataFrame([(i, t) for i, (t, *_rest) in enumerate(CASES)], "i int, t string")
    got = {r.i: r for r in add_scores(df, "t", lexicon).collect()}
    for i, (text, pol, subj, label) in enumerate(CASES):
        r = got[i]
        assert r.polarity == pytest.approx(pol, abs=1e-6), text
        assert r.subjectivity == pytest.approx(subj, abs=1e-6), text
        assert r.label == label, text


def test_heads_are_reported(spark, lexicon):
    df = spark.createDataFrame([("not very good no bad very",)], "t string")
    heads = add_scores(df, "t", lexicon, keep_heads=True).first().heads
    assert [(h.word, h.kind, h.negated) for h in heads] == [
        ("good", "word", True),
        ("bad", "word", True),
        ("very", "modifier", False),
    ]


def test_null_text_scores_null_label(spark, lexicon):
    df = spark.createDataFrame([(None,)], "t string")
    assert add_scores(df, "t", lexicon).first().label is None


def test_validation_lists_every_problem(spark):
    rows = [
        ("good", 0.5, 0.5, 1.0, "word"),
        ("Good ", 0.5, 0.5, 1.0, "word"),
        ("", 0.1, 0.1, 1.0, "word"),
        (None, 0.1, 0.1, 1.0, "word"),
        ("odd", 1.5, -0.1, 0.0, "adverb"),
        ("fine", None, None, None, None),
    ]
    def key(pair):
        return (pair[0] is None, pair[0] or "", pair[1])

    got = sorted(
        ((r.word, r.problem) for r in validate_lexicon(spark.createDataFrame(rows, SCHEMA)).collect()),
        key=key,
    )
    assert got == sorted(
        [
            ("Good ", "bad_word"),
            ("Good ", "duplicate"),
            ("good", "duplicate"),
            ("", "bad_word"),
            (None, "bad_word"),
            ("odd", "bad_polarity"),
            ("odd", "bad_subjectivity"),
            ("odd", "bad_intensity"),
            ("odd", "bad_kind"),
            ("fine", "bad_polarity"),
            ("fine", "bad_subjectivity"),
            ("fine", "bad_intensity"),
            ("fine", "bad_kind"),
        ],
        key=key,
    )
    with pytest.raises(LexiconError):
        Lexicon.from_table(spark.createDataFrame(rows, SCHEMA))


def test_many_problems_are_still_reported_as_problems(spark):
    rows = [(f"word{i}", 5.0, 0.5, 1.0, "word") for i in range(21)]
    with pytest.raises(LexiconError, match="and more"):
        Lexicon.from_table(spark.createDataFrame(rows, "word string, polarity double, subjectivity double, intensity double, kind string"))


def test_clean_lexicon_has_no_problems(spark):
    assert validate_lexicon(spark.createDataFrame(LEXICON, SCHEMA)).count() == 0


def test_join_path_for_large_lexicons_agrees(spark, lexicon):
    table = spark.createDataFrame(LEXICON, SCHEMA)
    joined = Lexicon.from_table(table, max_entries=2)
    assert not joined.inline and lexicon.inline
    texts = [t for t, *_ in CASES] + ["very very", "not very", "no good no bad very", "good good good", "good"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    a = {r.i: (r.polarity, r.subjectivity, r.label, r.n_heads, r.heads) for r in add_scores(df, "t", lexicon, keep_heads=True).collect()}
    b = {r.i: (r.polarity, r.subjectivity, r.label, r.n_heads, r.heads) for r in add_scores(df, "t", joined, keep_heads=True).collect()}
    assert a == b


def test_large_lexicon_scores_like_a_small_one(spark):
    words = [(f"w{i}", (i % 21 - 10) / 10, 0.5, 1.0, "word") for i in range(5_000)]
    lexicon = Lexicon.from_table(spark.createDataFrame(words, SCHEMA))
    texts = spark.createDataFrame([("w0 w20",), ("w4999",), ("w5000",)], "text string")
    got = {r.text: r.polarity for r in add_scores(texts, "text", lexicon).collect()}
    assert got == {"w0 w20": 0.0, "w4999": -0.9, "w5000": 0.0}


def test_heads_are_built_only_when_kept(spark, lexicon):
    df = spark.createDataFrame([("not very good",)], "t string")
    plans = [add_scores(df, "t", lexicon, keep_heads=keep)._jdf.queryExecution().analyzed().toString() for keep in (False, True)]
    assert "_heads:array" not in plans[0].replace("_n_heads", "") and "_heads:array" in plans[1]
