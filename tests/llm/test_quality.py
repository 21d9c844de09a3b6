"""The quality model on labelled texts that are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from textmood.llm import quality


def texts(good: bool, n: int, seed: int) -> list[str]:
    """Sentences of many words, or a few words shouted again and again."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(2000)]
    plain = [" ".join(rng.choices(words, k=rng.randint(30, 300))).capitalize() + "." for _ in range(n)]
    return plain if good else [" ".join(f"{word.upper()}!!" for word in text.split()[:9] * 20) for text in plain]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, text, label, "x", 0.5) for label in (0, 1) for i, text in enumerate(texts(bool(label), 150, label), 1000 * label)]
    docs = spark.createDataFrame([(i, text, extra, at) for i, text, _, extra, at in rows] + [(5000, None, "x", None), (None, "no key", "x", 1.0)], "doc_id long, text string, _key string, at double")
    labels = spark.createDataFrame([(i, label) for i, _, label, *_ in rows] + [(5000, 1), (None, 0), (0, None), (1, 0)], "doc_id long, quality int")
    return docs, labels


def test_held_out_texts_are_told_apart(spark, labelled):
    model = quality.learn(*labelled)
    unseen = [(text, label) for label in (0, 1) for text in texts(bool(label), 100, 10 + label)]
    found = spark.createDataFrame(unseen, "text string, label int").select("label", quality.quality(F.col("text"), model).alias("score")).collect()
    assert sum((row.score >= 0.5) == row.label for row in found) >= 0.98 * len(found)


def test_scores_are_sums_of_table_entries(labelled):
    model = quality.learn(*labelled)
    values = np.array([quality.measures(text) for text in texts(True, 20, 3) + texts(False, 20, 4) + ["", "one"]])
    want = []
    for row in values:
        at = [int(sum(row[i] >= edge for edge in edges)) for i, edges in enumerate(model.edges)]
        want.append(model.intercept + sum(table[i] for table, i in zip(model.single, at)) + sum(table[at[a], at[b]] for (a, b), table in model.pairs.items()))
    assert np.allclose(model.log_odds(values), want)
    assert len(model.pairs) == quality.PAIRS


def test_a_tree_is_the_best_of_all_pairs_of_cuts():
    rng = np.random.default_rng(7)
    slope, curve = rng.normal(size=(5, 4)), rng.random((5, 4))
    gain, values = quality._tree(slope, curve)
    best = 0.0
    for row in range(1, 6):
        for column in range(1, 5):
            quarters = [np.s_[:row, :column], np.s_[:row, column:], np.s_[row:, :column], np.s_[row:, column:]]
            best = max(best, sum(slope[q].sum() ** 2 / (curve[q].sum() + quality.CAUTION) for q in quarters))
    assert gain == pytest.approx(best)
    assert (slope * values).sum() > 0 and len(np.unique(values)) <= 4


def test_interactions_are_learned():
    """Labels that depend on two measures together, but on neither alone."""
    rng = np.random.default_rng(1)
    values = rng.random((2000, len(quality.MEASURES)))
    good = ((values[:, 2] > 0.5) ^ (values[:, 6] > 0.5)).astype(float)
    model = quality.fit(values, good)
    assert (2, 6) in model.pairs
    assert ((model.log_odds(values) > 0) == good).mean() > 0.97


def test_measures_read_the_whole_text():
    long_text = "word " * 200_000 + "LAST"
    found = dict(zip(quality.MEASURES, quality.measures(long_text)))
    assert found["capitals"] == pytest.approx(4 / len(long_text))
    assert found["distinct_words"] == pytest.approx(2 / 200_001)
    assert all(np.isfinite(quality.measures(text)).all() for text in ("", " \n ", "é", "a\n\nb"))


def test_null_and_empty_texts_score_alike_and_few_labels_are_enough(spark, labelled):
    docs, labels = labelled
    odd = spark.createDataFrame([(None,), ("",), ("x" * 100_000,)], "text string")
    for chosen in (labels, labels.where("quality = 1"), labels.limit(0)):
        model = quality.learn(docs, chosen)
        scores = [row[0] for row in odd.select(quality.quality(F.col("text"), model)).collect()]
        assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)
    assert scores == [0.5] * 3
    assert odd.limit(0).select(quality.quality(F.col("text"), model)).collect() == []
