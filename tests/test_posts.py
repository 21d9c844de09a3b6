"""Corpus preparation, current post versions, upserts and post reports."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from textmood.operators import corpus, posts, reports
from textmood.operators.sentiment import Lexicon
from textmood.plans.incremental import CountStore, ScoredPostStore

SCHEMA = (
    "post_id bigint, dataset_id bigint, body string, author string, topic string, lang string, "
    "posted_at timestamp, received_at timestamp, retweet_of bigint"
)
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


# made-up posts for the test: copies, a redelivered edit, header repeats, junk
ROWS = [
    (1, 10, "good day", "ann", "spring_sale", "en", ts(0), ts(1), None),
    (1, 10, "good day", "ann", "spring_sale", "en", ts(0), ts(1), None),
    (2, 10, "bad day", "bob", "SPRING_SALE", "en", ts(5), ts(6), None),
    (2, 10, "not bad day", "bob", "SPRING_SALE", "en", ts(5), ts(300), None),
    (3, 10, "text", None, "food_fest", None, ts(7), ts(8), None),
    (4, 10, None, "cy", "food_fest", "de", ts(9), ts(10), None),
    (5, 10, "", "cy", "food_fest", "de", ts(11), ts(12), None),
    (6, 10, "!!! :)", "cy", "food_fest", "fr", ts(13), ts(14), None),
    (7, 10, " \t", "cy", "food_fest", "fr", ts(15), ts(16), None),
    (8, 99, "good", "dee", "food_fest", "en", ts(17), ts(18), None),
    (9, 20, "good day", "eve", "spring_sale", "es", ts(19), ts(3000), 1),
    (10, 20, "Good day", "eve", "spring_sale", "es", ts(19), ts(20), None),
]
DATASETS = [(10, "a", "text", ts(-10), "x", "p"), (20, "b", "tweet", ts(-10), None, "q"), (30, "c", "body", ts(-10), "y", "r")]
LEXICON = [("good", 0.6, 0.5, 1.0, "word"), ("bad", -0.6, 0.7, 1.0, "word"), ("not", 0.0, 0.0, 1.0, "negator")]


@pytest.fixture(scope="module")
def data(spark):
    p = spark.createDataFrame(ROWS, SCHEMA)
    d = spark.createDataFrame(DATASETS, "dataset_id bigint, name string, header string, uploaded_at timestamp, owner string, source_path string")
    lex = Lexicon.from_table(spark.createDataFrame(LEXICON, "word string, polarity double, subjectivity double, intensity double, kind string"))
    return p, d, lex


def test_prepare_corpus(data):
    p, d, _ = data
    got = sorted(tuple(r) for r in corpus.prepare_corpus(p, d).collect())
    assert got == [
        (10, 1, "good day"),
        (10, 2, "bad day"),
        (10, 2, "not bad day"),
        (10, 6, "!!! :)"),
        (10, 7, " \t"),
        (20, 9, "good day"),
        (20, 10, "Good day"),
    ]


def test_ingest_stats(data):
    p, d, _ = data
    got = {r.dataset_id: tuple(r)[3:] for r in corpus.dataset_ingest_stats(p, d).collect()}
    assert got[10] == (9, 1, 1, 1, 5, 7)
    assert got[20] == (2, 0, 0, 0, 2, 2)
    assert got[30] == (0, 0, 0, 0, 0, 0)


def test_quarantine_first_reason(data):
    p, d, _ = data
    got = {r.post_id: r.reason for r in corpus.quarantine_invalid_posts(p, d).collect()}
    assert got == {3: "header_repeat", 4: "null_body", 5: "blank_body", 6: "no_words", 7: "blank_body", 8: "unknown_dataset"}


def test_latest_versions_newest_arrival_wins(data):
    p, _, _ = data
    cur = {r.post_id: r for r in posts.latest_post_versions(p).collect()}
    assert len(cur) == 10
    assert cur[2].body == "not bad day"


def test_merge_in_batches_equals_one_load(data):
    p, _, _ = data
    whole = posts.latest_post_versions(p)
    parts = [p.where(F.col("received_at") < ts(10)), p.where(F.col("received_at").between(ts(10), ts(299))), p.where(F.col("received_at") >= ts(300))]
    cur = parts[0].limit(0)
    for part in reversed(parts):
        cur = posts.merge_post_versions(cur, part)
    assert sorted(map(tuple, cur.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
    again = posts.merge_post_versions(cur, p)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


def test_scored_post_store_upserts_and_deletes(spark, data, scratch):
    p, d, lex = data
    store = ScoredPostStore(os.path.join(scratch, "scored"), d, lex)
    for cut in [(ts(0), ts(9)), (ts(10), ts(299)), (ts(300), ts(10000))]:
        store.merge(p.where(F.col("received_at").between(*cut)))
    got = {r.post_id: r.label for r in store.scored().collect()}
    direct = posts.score_posts(posts.valid_posts(posts.latest_post_versions(p), d), lex)
    assert got == {r.post_id: r.label for r in direct.collect()}
    assert got[2] == "Positive"  # the edit "not bad day" replaced "bad day"
    store.merge(p)
    assert {r.post_id: r.label for r in store.scored().collect()} == got
    reopened = ScoredPostStore(os.path.join(scratch, "scored"), d, lex)
    assert reopened.scored().count() == len(got)


def test_count_store_merge_is_idempotent(spark, scratch):
    from textmood.operators import classifier, features

    rows = spark.createDataFrame([(1, "aa bb", 1), (1, "bb cc", 0), (1, "aa", 1)], "dataset_id long, text string, target int")
    rows = features.add_term_counts(rows, "text")
    store = CountStore(spark, os.path.join(scratch, "counts"))
    assert store.merge(rows.where("text = 'aa bb'"), "first")
    assert store.merge(rows.where("text <> 'aa bb'"), "second")
    assert not store.merge(rows.where("text <> 'aa bb'"), "second")
    full = classifier.fit_naive_bayes(rows, features.fit_vocabulary(rows, None))
    assert sorted(map(tuple, store.model().collect())) == sorted(map(tuple, full.collect()))


def test_reports_on_scored_rows(spark):
    scored = spark.createDataFrame(
        [(1, "Positive", 0.5, 0.5)] * 1 + [(1, "Negative", -0.5, 0.2)] * 15 + [(2, "Neutral", 0.0, 0.0)],
        "dataset_id long, label string, polarity double, subjectivity double",
    )
    counts = {(r.dataset_id, r.label): (r.n, r.rank) for r in reports.sentiment_counts(scored).collect()}
    assert counts[(1, "Negative")] == (15, 1) and counts[(1, "Positive")] == (1, 2) and counts[(1, "Neutral")] == (0, 3)
    ds = spark.createDataFrame([(1,), (2,), (3,)], "dataset_id long")
    shares = {r.dataset_id: r for r in reports.sentiment_shares(scored, ds).collect()}
    assert shares[1].positive_share == "6.2%" and shares[1].negative_share == "93.8%"
    assert shares[3].total == 0 and shares[3].positive_pct is None and shares[3].positive_share is None
    bins = {(r.polarity_bin, r.subjectivity_bin): r.n for r in reports.score_point_bins(
        spark.createDataFrame([(1, 1.0, 1.0), (1, -1.0, 0.0), (1, 0.05, 0.99)], "dataset_id long, polarity double, subjectivity double")
    ).collect()}
    assert bins == {(9, 9): 1, (-10, 0): 1, (0, 9): 1}


def test_spike_alerts_exact_threshold(spark):
    rows = [("t", ts(0), "Negative")] * 10 + [("t", ts(0), "Positive")] * 10
    rows += [("t", ts(60 * 24 * d), "Positive") for d in range(1, 4) for _ in range(20)]
    scored = spark.createDataFrame(rows, "topic string, posted_at timestamp, label string")
    got = [tuple(r) for r in posts.negative_spike_alerts(scored).collect()]
    assert got == [("t", dt.date(2026, 3, 1), 20, 10, 0.5, 0.125)]


def test_late_arrival_report(data):
    p, _, _ = data
    got = {r.day: tuple(r) for r in posts.late_arrival_report(p).collect()}
    day = got[dt.date(2026, 3, 1)]
    assert day[1] == 12 and day[2] == 2 and day[3] == (3000 - 19) * 60


def test_reupload_drift(spark):
    ds = spark.createDataFrame(
        [(1, "a", ts(0)), (2, "b", ts(1)), (3, "a", ts(2)), (4, "a", ts(3))], "dataset_id long, name string, uploaded_at timestamp"
    )
    scored = spark.createDataFrame(
        [(1, "Positive")] * 3 + [(1, "Negative")] + [(3, "Negative")] * 2 + [(2, "Neutral")],
        "dataset_id long, label string",
    )
    got = {r.dataset_id: r for r in reports.reupload_sentiment_drift(reports.sentiment_shares(scored, ds), ds).collect()}
    assert got[1].previous_dataset_id is None and got[1].positive_change is None
    assert got[3].previous_dataset_id == 1
    assert got[3].positive_change == pytest.approx(-0.75) and got[3].negative_change == pytest.approx(0.75)
    assert got[4].previous_dataset_id == 3 and got[4].total == 0 and got[4].positive_change is None
    assert got[2].previous_dataset_id is None
