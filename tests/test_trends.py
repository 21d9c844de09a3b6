"""Reports over time, author influence and learned opinion words, on posts made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from types import SimpleNamespace

import numpy as np
import pytest

from textmood.operators import influence, trends
from textmood.operators.sentiment import Lexicon
from textmood.plans import jobs, withdrawal
from textmood.plans.analysis import Analysis
from textmood.sources.results import Run, published_tables, read_published
from textmood.streaming.scoring import POSTS_SCHEMA

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
OPINIONS = [("good", 0.5, 0.5, 1.0, "word"), ("bad", -0.5, 0.5, 1.0, "word")]


def post(post_id, body, posted=0.0, received=None, topic="t", author="a", retweet_of=None):
    """A posts row; times are days after ``START``."""
    when = [START + dt.timedelta(days=days) for days in (posted, posted if received is None else received)]
    return post_id, 1, body, author, topic, "en", *when, retweet_of


def analysis_of(spark, rows):
    return Analysis(spark, tables=SimpleNamespace(
        posts=spark.createDataFrame(rows, POSTS_SCHEMA),
        datasets=spark.createDataFrame([(1, "text")], "dataset_id long, header string"),
        lexicon=spark.createDataFrame(OPINIONS, "word string, polarity double, subjectivity double, intensity double, kind string"),
        stopwords=spark.createDataFrame([("the",)], "word string"),
        nouns=spark.createDataFrame([("phone",), ("camera",)], "lemma string"),
        noun_exceptions=spark.createDataFrame([], "form string, lemma string"),
    ))


def test_late_posts_and_edits_revise_a_day(spark):
    rows = [
        post(1, "good"),
        post(2, "bad", 0.5, 2.5),  # arrives two days later
        post(3, "good", 0.2), post(3, "bad", 0.2, 1.1), post(3, "text", 0.2, 3.0),  # edited, then invalid
        post(4, "good", 0.1, 9.0),  # too late for any revision
        post(5, "good", 0.1, 0.2), post(5, "bad", 0.1, 0.3),  # edited on the same day
    ]
    a = analysis_of(spark, rows)
    found = trends.daily_sentiment_revisions(a.posts, a.datasets, a.lexicon).orderBy("revision").collect()
    want = [(2, 1), (1, 2), (1, 3), *[(1, 2)] * 5]
    assert [(r.revision, r.n_positive, r.n_negative) for r in found] == [(i, *counts) for i, counts in enumerate(want)]
    assert {r.day for r in found} == {START.date()} and all(r.posts == r.n_positive + r.n_negative for r in found)


def test_rising_words_count_posts_once(spark):
    first = [post(i, "camera good") for i in range(10)]
    second = [post(100 + i, "phones phone the camera bad" if i < 6 else "camera", 7) for i in range(10)]
    a = analysis_of(spark, first + second)
    weekly = trends.weekly_word_posts(a.scored_posts, a.lemmatizer, a.stopwords).checkpoint()
    found = [tuple(r)[1:8] for r in trends.emerging_words(weekly).collect()]
    week = START.date() + dt.timedelta(days=7)
    assert found == [(week, 1, "bad", 6, 0, 0, 6), (week, 2, "phone", 6, 0, 0, 6)]
    joined = trends.weekly_word_posts(a.scored_posts, type(a.lemmatizer)(a.tables.nouns, a.tables.noun_exceptions, 1), a.stopwords)
    assert sorted(map(str, joined.collect())) == sorted(map(str, weekly.collect()))


@pytest.mark.parametrize("links", [0, 60])
def test_influence_solves_its_equation(spark, links):
    rng = random.Random(links)
    authors = [f"u{i}" for i in range(25)]
    rows = [post(i, "x", author=author) for i, author in enumerate(authors)] + [post(900, "x", author=None)]
    # Among them are circles, reposts of own posts and of posts that aren't there.
    rows += [post(1000 + i, "x", author=rng.choice(authors[:12]), retweet_of=rng.choice([*range(15), 900, 5000])) for i in range(links)]
    found = {r.author: r for r in influence.author_influence(spark.createDataFrame(rows, POSTS_SCHEMA)).collect()}
    matrix = np.zeros((25, 25))
    for row in rows:
        if row[8] is not None and row[8] < 25 and authors[row[8]] != row[3]:
            matrix[row[8], authors.index(row[3])] += 1
    leaving = matrix.sum(axis=0)
    steps = np.where(leaving > 0, matrix / np.maximum(leaving, 1), 1 / 25)
    exact = np.linalg.solve(np.eye(25) - 0.85 * steps, np.full(25, 0.15))
    assert [found[a].influence for a in authors] == pytest.approx(exact, rel=1e-4) and len(found) == 25
    assert [found[a].reposts for a in authors] == matrix.sum(axis=1).tolist()


def test_a_withdrawn_batch_leaves_no_trace(spark, scratch):
    rows = [(i, 1 + i % 3, "good phone" if i % 2 else "bad phone", "a", "tu"[i % 2], "en", START, START, None) for i in range(60)]
    later = START + dt.timedelta(days=1)
    rows += [(i, 3, "bad camera", "a", "v", "en", START, later, None) for i in (0, 1)]  # batch 3 replaced posts of 1 and 2
    a = analysis_of(spark, rows)
    a.tables.datasets = spark.createDataFrame([(i, "text", later) for i in (1, 2, 3)], "dataset_id long, header string, uploaded_at timestamp")
    found = {r.topic: tuple(r)[1:] for r in withdrawal.batch_withdrawal_job(a, scratch).collect()}
    assert found == {"t": (29, 20, 1.0, 1.0), "u": (29, 20, 0.0, 0.0), "v": (2, 0, 1.0, None)}
    rest = analysis_of(spark, [row for row in rows if row[1] != 3])
    for _ in range(2):
        stored = read_published(spark, scratch, "post_versions")
        assert sorted(map(str, stored.collect())) == sorted(map(str, rest.current_posts.select(*stored.columns).collect()))
        for name in published_tables(spark, scratch):
            table = read_published(spark, scratch, name)
            assert "dataset_id" not in table.columns or table.where("dataset_id = 3").isEmpty()
        counts = read_published(spark, scratch, "sentiment_counts")
        assert {r.dataset_id for r in counts.collect()} == {1, 2}
        withdrawal.withdraw_batch(a, scratch, 3)


def test_learned_words_give_neutral_posts_a_label(spark, scratch):
    rows = [post(i, f"good {'shiny' if i < 40 else 'plain'} w{chr(97 + i % 26)}{chr(97 + i // 26)}") for i in range(50)]
    rows += [post(100 + i, f"bad {'broken' if i < 40 else 'plain'} w{chr(97 + i % 26)}{chr(97 + i // 26)}") for i in range(50)]
    rows += [post(200, "shiny thing"), post(201, "broken thing"), post(202, "plain thing"), post(203, "plain thing")]
    a = analysis_of(spark, rows)
    with Run(spark, scratch) as results:
        rated = {r.word: r for r in jobs.lexicon_expansion_job(a, results).collect()}
    assert {word for word, r in rated.items() if r.adopted} == {"shiny", "broken"} and "good" not in rated
    assert (rated["shiny"].texts, rated["shiny"].polarity, rated["plain"].texts, rated["plain"].polarity) == (40, 0.5, 20, 0.0)
    lexicon = read_published(spark, scratch, "lexicon")
    assert lexicon.count() == 4 and Lexicon.from_table(lexicon).inline
    changes = {(r.before, r.after): r.posts for r in read_published(spark, scratch, "label_changes").collect()}
    assert changes == {("Positive", "Positive"): 50, ("Negative", "Negative"): 50, ("Neutral", "Positive"): 1, ("Neutral", "Negative"): 1, ("Neutral", "Neutral"): 2}
    labels = {r.post_id: r.label for r in read_published(spark, scratch, "scored_posts").collect()}
    assert (labels[200], labels[201], labels[202]) == ("Positive", "Negative", "Neutral")
