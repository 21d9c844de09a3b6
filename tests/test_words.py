"""Lemmas, word counts, cloud weights, phrases and heavy hitters."""

from __future__ import annotations

from collections import Counter

import pytest

from textmood.operators import words

NOUNS = ["cat", "box", "city", "wolf", "mouse", "glass", "glasses", "the", "are", "axe", "axis"]
EXCEPTIONS = [("mice", "mouse"), ("axes", "axe"), ("axes", "axis")]


@pytest.fixture(scope="module")
def tables(spark):
    nouns = spark.createDataFrame([(n,) for n in NOUNS], "lemma string")
    exc = spark.createDataFrame(EXCEPTIONS, "form string, lemma string")
    return nouns, exc


CASES = {
    "cats": "cat",
    "boxes": "box",
    "cities": "city",
    "wolves": "wolf",
    "mice": "mouse",
    "glasses": "glass",
    "glass": "glass",
    "running": "running",
    "thes": "the",
    "axes": "axe",
    "s": "s",
}


@pytest.mark.parametrize("max_inline", [100, 0])
def test_lemmas_inline_and_by_join_agree(spark, tables, max_inline):
    nouns, exc = tables
    lem = words.Lemmatizer(nouns, exc, max_inline=max_inline)
    df = spark.createDataFrame([(t,) for t in CASES], "token string")
    got = {r.token: r.lemma for r in lem.add_lemma(df).collect()}
    assert got == CASES


def test_lemmatize_counts_repeats(spark, tables):
    nouns, exc = tables
    rows = spark.createDataFrame([(1, ["cats", "cat", "cats"]), (1, []), (2, ["mice"])], "dataset_id long, tokens array<string>")
    lem = words.lemmatize(rows, words.Lemmatizer(nouns, exc), ["dataset_id"])
    got = sorted(tuple(r) for r in lem.collect())
    assert got == [(1, "cat", "cat", 1), (1, "cats", "cat", 2), (2, "mice", "mouse", 1)]
    freq = sorted(tuple(r) for r in words.lemma_counts(lem, ["dataset_id"]).collect())
    assert freq == [(1, "cat", 3), (2, "mouse", 1)]


def test_top_lemmas_ties_by_lemma(spark):
    counts = spark.createDataFrame(
        [(1, "b", 5), (1, "a", 5), (1, "c", 9), (1, "d", 1), (2, "z", 1)], "dataset_id long, lemma string, n long"
    )
    got = [tuple(r) for r in words.top_lemmas(counts, ["dataset_id"], 3).orderBy("dataset_id", "rank").collect()]
    assert got == [(1, 1, "c", 9), (1, 2, "a", 5), (1, 3, "b", 5), (2, 1, "z", 1)]


def test_label_term_weights_folds_plurals_under_same_label(spark):
    rows = spark.createDataFrame(
        [
            (1, "Positive", ["cats", "cat", "glass", "glass", "dogs"]),
            (1, "Negative", ["cats"]),
            (1, "Negative", ["class", "clas"]),
        ],
        "dataset_id long, label string, tokens array<string>",
    )
    got = {(r.label, r.term): (r.n, r.weight, r.rank) for r in words.label_term_weights(rows).collect()}
    assert got[("Positive", "cat")] == (2, 1.0, 1)
    assert got[("Positive", "glass")] == (2, 1.0, 2)
    assert got[("Positive", "dogs")] == (1, 0.5, 3)
    assert got[("Negative", "cats")][0] == 1
    assert got[("Negative", "class")][0] == 1 and got[("Negative", "clas")][0] == 1


def _g2(c12, c1, c2, n):
    import math

    def ll(k, m, x):
        return k * math.log(max(x, 1e-10)) + (m - k) * math.log(max(1 - x, 1e-10))

    if n in (c1, c2):
        return 0.0
    p, p1, p2 = c2 / n, c12 / c1, (c2 - c12) / (n - c1)
    return 2 * (ll(c12, c1, p1) + ll(c2 - c12, n - c1, p2) - ll(c12, c1, p) - ll(c2 - c12, n - c1, p))


def test_collocations_match_brute_force(spark):
    # made-up texts for the test; pairs must not span texts or stopwords
    texts = ["new york is big", "new york new york", "the new york", "big apple"] * 20 + ["york new"]
    stop = ["is", "the"]
    rows = spark.createDataFrame([(1, "Positive", t) for t in texts], "dataset_id long, label string, cleaned_text string")
    got = {(r.word1, r.word2): (r.n, r.g2) for r in words.label_collocations(words.pair_counts(rows, stop), min_g2=0.0).collect()}
    toks = [t.split() for t in texts]
    uni = Counter(w for t in toks for w in t if w not in stop)
    pairs = Counter((a, b) for t in toks for a, b in zip(t, t[1:]) if a not in stop and b not in stop)
    n = sum(uni.values())
    want = {p: (c, _g2(c, uni[p[0]], uni[p[1]], n)) for p, c in pairs.items()}
    want = {p: v for p, v in want.items() if v[1] > 0.0}
    assert set(got) == set(want)
    for p, (c, g) in want.items():
        assert got[p][0] == c and got[p][1] == pytest.approx(g, rel=1e-9, abs=1e-9)


def test_misra_gries_error_bound(spark):
    values = ["a"] * 500 + ["b"] * 300 + [f"x{i}" for i in range(700)] + ["c"] * 200
    df = spark.createDataFrame([(v,) for v in values], "lemma string").repartition(4)
    est = {r.value: r.n_estimate for r in words.misra_gries_counts(df, "lemma", 20).collect()}
    true = Counter(values)
    bound = len(values) / 21
    for v, c in true.items():
        assert c - bound <= est.get(v, 0) <= c


def test_label_term_weights_count_tokens_once(spark):
    rows = [(1, "Positive", ["cat", "cats", "dogs", "glass", "cats", "s"])]
    found = words.label_term_weights(spark.createDataFrame(rows, "dataset_id long, label string, tokens array<string>"))
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert [(r.term, r.n) for r in found.orderBy("rank").collect()] == [("cat", 3), ("dogs", 1), ("glass", 1), ("s", 1)]
