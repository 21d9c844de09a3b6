"""Approximate reports against exact counts on real data."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from textmood.plans import runs
from textmood.plans.analysis import Analysis
from textmood.operators import words
from textmood.functions.text import clean_text


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_heavy_hitters_within_bound(spark, folder):
    a = Analysis(spark, folder)
    toks = words.with_tokens(
        a.valid_current_posts.withColumn("cleaned_text", clean_text(F.col("body"))), a.stopwords
    ).select("tokens")
    lem = words.lemmatize(toks.withColumn("k", F.lit(0)), a.lemmatizer, ["k"])
    exact = Counter({r.lemma: r.n for r in words.lemma_counts(lem, ["k"]).collect()})
    total = sum(exact.values())
    got = runs.heavy_hitter_words(spark, folder).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 21))
    for r in got:
        assert abs(r.n_estimate - exact[r.lemma]) <= 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[19]
    must = {w for w, c in exact.items() if c > twentieth + 0.002 * total}
    assert must <= {r.lemma for r in got}


def test_distinct_authors_within_five_percent(spark, folder):
    cur = Analysis(spark, folder).current_posts.where(F.col("author").isNotNull())
    exact = {r.topic: (r.p, r.a) for r in cur.groupBy("topic").agg(F.count(F.lit(1)).alias("p"), F.countDistinct("author").alias("a")).collect()}
    for r in runs.approx_distinct_authors(spark, folder).collect():
        posts, authors = exact[r.topic]
        assert r.posts == posts
        assert abs(r.authors - authors) <= 0.05 * authors


def test_polarity_quantiles_rank_error(spark, folder):
    scored = Analysis(spark, folder).scored_posts
    values: dict[str, list[float]] = {}
    for r in scored.select("topic", "polarity").collect():
        values.setdefault(r.topic, []).append(r.polarity)
    for r in runs.approx_polarity_quantiles(spark, folder).collect():
        vals = sorted(values[r.topic])
        n = len(vals)
        assert r.posts == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            lo = vals.index(est) + 1
            hi = n - vals[::-1].index(est)
            assert min(abs(rank - target) for rank in (lo, hi, min(max(target, lo), hi))) <= 0.01 * n


def test_sample_is_stable_and_near_fraction(spark, folder):
    a = runs.sampled_sentiment_shares(spark, folder)
    b = runs.sampled_sentiment_shares(spark, folder)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    for r in a.groupBy("topic").agg(F.sum("share").alias("s")).collect():
        assert r.s == pytest.approx(1.0)


def test_heavy_hitters_with_a_joined_dictionary(spark, folder):
    """Few counters, so that counts are estimates; both ways of finding lemmas keep the bound."""
    a = Analysis(spark, folder)
    rows = spark.createDataFrame([(["phones"] * 30 + [f"rare{i % 97}x{j}" for j in range(5)] + ["phone"],) for i in range(100)], "tokens array<string>")
    joined = words.Lemmatizer(a.tables.nouns, a.tables.noun_exceptions, max_inline=1)
    assert joined.dictionary is None
    for lemmatizer in (a.lemmatizer, joined):
        top = words.heavy_hitter_lemmas(rows, lemmatizer, k=1, counters=50).first()
        assert top.lemma == "phone" and 3100 - 3600 / 51 <= top.n_estimate <= 3100
