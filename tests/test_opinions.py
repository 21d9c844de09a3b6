"""Aspects and reposts against plain loops over made-up and sample posts."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from test_bruteforce import RULES, WS
from textmood.operators import aspects, posts, sentiment, words
from textmood.plans import runs
from textmood.plans.analysis import Analysis

LEXICON = [("great", 0.8, 0.5, 1.0, "word"), ("terrible", -1.0, 1.0, 1.0, "word"), ("very", 0.0, 0.3, 1.5, "modifier"), ("not", 0.0, 0.0, 1.0, "negator")]


def nearest_aspects(rows: list, known: set, nouns: set, forms: dict) -> dict:
    found = defaultdict(lambda: [0, set(), 0, 0, 0])
    for post, topic, cleaned, heads in rows:
        places = []
        for i, token in enumerate(regex.findall(f"[^{WS}]+", cleaned.lower())):
            candidates = [token] + (forms.get(token) or [token[: len(token) - len(end)] + new for end, new in RULES if token.endswith(end)])
            kept = [c for c in candidates if c in nouns]
            if token not in known and kept:
                places.append((i, min(kept, key=lambda c: (len(c), c))))
        for head in heads if places else []:
            lemma = min(places, key=lambda place: (abs(place[0] - head.pos), place[0]))[1]
            entry = found[topic, lemma]
            entry[0] += 1
            entry[1].add(post)
            entry[2] += head.pol_m > 0
            entry[3] += head.pol_m < 0
            entry[4] += head.pol_m
    return {key: (n, len(ids), up, down, pytest.approx(total / n / 1e6, abs=1e-12)) for key, (n, ids, up, down, total) in found.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_aspects_of_sample_posts(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    a = Analysis(spark, path)
    scored = posts.score_posts(a.valid_current_posts, a.lexicon, keep_heads=True).select("post_id", "topic", "cleaned_text", "heads").collect()
    forms = defaultdict(list)
    for row in a.tables.noun_exceptions.collect():
        forms[row.form].append(row.lemma)
    want = nearest_aspects(scored, {*a.stopwords, *a.lexicon.words}, {row.lemma for row in a.tables.nouns.collect()}, forms)
    assert {(r.topic, r.lemma): tuple(r)[2:] for r in runs.aspect_sentiment(spark, path).collect()} == want


@pytest.mark.parametrize("most", [50_000, 2])
def test_opinions_go_to_the_nearest_noun(spark, most):
    lexicon = sentiment.Lexicon.from_table(spark.createDataFrame(LEXICON, "word string, polarity double, subjectivity double, intensity double, kind string"), most)
    nouns = spark.createDataFrame([("camera",), ("battery",), ("lens",)], "lemma string")
    lemmatizer = words.Lemmatizer(nouns, spark.createDataFrame([], "form string, lemma string"), most)
    texts = ["great camera but terrible battery", "cameras great batteries", "not great", "a lens is not very great", None]
    rows = spark.createDataFrame([(i, "t", text) for i, text in enumerate(texts)], "post_id long, topic string, body string")
    found = aspects.aspect_sentiment(posts.score_posts(rows, lexicon, keep_heads=True), lexicon, lemmatizer, ["a", "is"])
    assert sorted(map(tuple, found.collect())) == [("t", "battery", 1, 1, 0, 1, -1.0), ("t", "camera", 2, 2, 2, 0, 0.8), ("t", "lens", 1, 1, 0, 1, pytest.approx(-0.266667))]


def test_reposts_meet_their_originals(spark):
    rows = [
        (1, "great day at the sea", None, "Positive"),
        (2, "RT @a_b1: great day at", 1, "Positive"),
        (3, "RT @a_b1: great day at", 1, "Neutral"),
        (4, "great day", 1, "Positive"),
        (5, "RT @a: ", 1, "Neutral"),
        (6, "RT @x: RT @a_b1: great", 2, "Negative"),
        (7, "RT @x: lost", 99, "Negative"),
        (8, "what a Great day", 1, "Positive"),
        (9, "RT @q: RT @a_b1: great day at", 2, "Positive"),
    ]
    scored = spark.createDataFrame(rows, "post_id long, body string, retweet_of long, label string")
    want = {}
    for original in (1, 2, 99):
        text, label = next(((r[1], r[3]) for r in rows if r[0] == original), (None, None))
        own = [r for r in rows if r[2] == original]
        stripped = [re.sub(r"\ART @[A-Za-z0-9_]+: ", "", r[1]) for r in own]
        copies = sum(bool(text and s and text.startswith(s)) for s in stripped)
        want[original] = (label, len(own), copies, *(sum(r[3] == x for r in own) for x in ("Positive", "Neutral", "Negative")))
    assert {r.original_id: tuple(r)[1:] for r in posts.repost_amplification(scored).collect()} == want
    assert want[1][2] == 3 and want[2][2] == 2


def test_phrases_clean_and_score_the_corpus_once(spark, data_dir):
    found = runs.label_collocations(spark, os.path.join(data_dir, "sf0.001"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan and "parquet" not in plan
    assert found.select(F.count("*")).first()[0] >= 0
