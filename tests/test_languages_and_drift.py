"""Language tags, author shares and model drift on words put together for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from test_crossvalidation import refitted

from textmood.operators import languages, posts
from textmood.plans.analysis import Analysis
from textmood.plans.incremental import weekly_agreement

# Letters of four made-up languages.
LETTERS = {"en": "theowa", "es": "losdec", "fr": "eauxqi", "de": "schnuz"}


def test_missing_tags_are_filled_by_the_letters(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        lang = rng.choice(list(LETTERS))
        text = " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(3, 7))) for _ in range(8))
        rows.append((i, rng.choice([lang, lang, None, "und"]), text, lang, i % 5 == 0))
    rows += [(1000, None, rows[0][2], rows[0][3], True), (1001, "xx", "", "en", False), (1002, "en", None, "en", True)]
    frame = spark.createDataFrame(rows, "post_id long, lang string, cleaned_text string, truth string, part boolean")
    found = {r.post_id: r for r in languages.fill_languages(frame, F.col("part")).collect()}
    expected = {i: (lang, lang in LETTERS and part) for i, lang, _, _, part in rows if lang not in LETTERS or part}
    assert {i: (r.lang, r.held_out) for i, r in found.items()} == expected
    hits = [found[i].predicted == truth for i, _, text, truth, _ in rows if i in found and text]
    assert sum(hits) >= 0.98 * len(hits) and {r.predicted for r in found.values()} <= set(LETTERS)
    assert 0 not in found or found[0].predicted == found[1000].predicted


def test_languages_without_tagged_texts_are_possible(spark):
    tagged = spark.createDataFrame([("the wheat", "de"), ("the heat", "de")], "cleaned_text string, lang string")
    for rows in (tagged, tagged.limit(0)):
        model = languages.learn_languages(rows)
        assert model.add_language(tagged).where("predicted IS NULL").isEmpty()
    assert {r.predicted for r in languages.learn_languages(tagged).add_language(tagged).collect()} == {"de"}


def test_authors_share_a_topic(spark):
    rows = [("a", "t", 1.0), ("a", "t", 0.0), (None, "t", 1.0), ("b", "t", -1.0), ("a", "T", 0.5)]
    found = posts.author_topic_matrix(spark.createDataFrame(rows, "author string, topic string, polarity double")).collect()
    assert sorted(map(tuple, found)) == [("a", "T", 1, 0.5, 1.0), ("a", "t", 2, 0.5, 0.5), ("b", "t", 1, -1.0, 0.25)]


def test_weekly_agreement_equals_a_refitted_model(spark):
    """Only rows from before the cutoff train, and texts that trained aren't judged."""
    rng = random.Random(5)
    cutoff = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    opinions = {"good": 1, "bad": 0}
    rows = []
    for i in range(260):
        opinion = rng.choice(list(opinions))
        theme = rng.choices([f"w{chr(97 + j)}" for j in range(opinions[opinion] * 6, opinions[opinion] * 6 + 12)], k=4)
        when = cutoff + dt.timedelta(days=rng.randrange(-20, 20), hours=rng.randrange(24))
        rows.append((i, 1 + (i % 4 == 0), " ".join([opinion, *theme]), "x", "t", "en", when, when, None))
    rows += [(500, 2, rows[1][2], "x", "t", "en", cutoff, cutoff + dt.timedelta(days=3), None)]
    frame = spark.createDataFrame(rows, "post_id long, dataset_id long, body string, author string, topic string, lang string, posted_at timestamp, received_at timestamp, retweet_of long")
    lexicon = [("good", 0.5, 0.5, 1.0, "word"), ("bad", -0.5, 0.5, 1.0, "word")]
    tables = SimpleNamespace(
        posts=frame,
        datasets=spark.createDataFrame([(1, "text"), (2, "text")], "dataset_id long, header string"),
        lexicon=spark.createDataFrame(lexicon, "word string, polarity double, subjectivity double, intensity double, kind string"),
    )
    analysis = Analysis(spark, tables=tables, min_rows=10)
    train = {(r.dataset_id, r.source_text) for r in analysis.train_rows.collect()}
    first = defaultdict(lambda: dt.datetime.max.replace(tzinfo=dt.timezone.utc))
    for _, batch, body, *_, received, _ in rows:
        first[batch, body] = min(first[batch, body], received)
    fitted = {body for (batch, body), at in first.items() if batch == 1 and at < cutoff and (batch, body) in train}

    def entry(body: str, fold: int) -> tuple:
        return 1, body.lower(), opinions[body.split()[0]], fold

    want = []
    for week in range(3):
        start = cutoff + dt.timedelta(days=7 * week)
        judged = [r[2] for r in rows if start <= r[6] < start + dt.timedelta(days=7) and r[2] not in fitted]
        if judged:
            n, hits = refitted([*(entry(body, 1) for body in fitted), *(entry(body, 0) for body in judged)], 0, 500)
            want.append((start.date(), n, hits, pytest.approx(hits / n)))
    found = weekly_agreement(analysis, "2026-04-01 00:00:00").orderBy("week_start").collect()
    assert [tuple(r) for r in found] == want
    assert weekly_agreement(analysis, "2026-01-01 00:00:00").isEmpty()
