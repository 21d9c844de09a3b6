"""Fold models made by subtraction against models fitted anew, on words put together for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from textmood.operators import crossvalidation, features
from textmood.plans import runs


def refitted(rows: list[tuple], fold: int, cap: int) -> tuple[int, int]:
    """Fit on the other folds, predict this one: rows and hits."""
    train, test = [r for r in rows if r[3] != fold], [r for r in rows if r[3] == fold]
    counts = Counter(term for _, text, *_ in train for term in text.split())
    vocabulary = set(sorted(counts, key=lambda term: (-counts[term], term))[:cap])
    hits = 0
    for _, text, target, _ in test:
        scores = {}
        for c in {r[2] for r in train}:
            own = [set(r[1].split()) for r in train if r[2] == c]
            score = math.log(len(own) / len(train))
            for term in vocabulary:
                theta = (sum(term in terms for terms in own) + 1) / (len(own) + 2)
                score += math.log(theta if term in text.split() else 1 - theta)
            scores[c] = score
        hits += max(sorted(scores), key=scores.get) == target
    return len(test), hits


@pytest.mark.parametrize("cap", [500, 25])
def test_subtracted_models_equal_refitted_ones(spark, cap):
    rng = random.Random(cap)
    words = [f"w{i:02d}" for i in range(40)]
    rows = []
    for batch, n in ((1, 90), (2, 30), (3, 12)):
        for i in range(n):
            target = rng.randrange(2)
            text = " ".join(rng.choices(words[target * 12 :], k=6)) + f" only{i}"
            rows.append((batch, text, 0 if batch == 3 and i % 4 else target, i % (4 if batch < 3 else 2)))
    frame = spark.createDataFrame(rows, "dataset_id long, text string, target int, fold int")
    frame = features.add_term_counts(features.with_row_key(frame, "text"))
    batches = spark.createDataFrame([(1,), (2,), (3,), (4,)], "dataset_id long")
    found = {(r.dataset_id, r.fold): r for r in crossvalidation.fold_accuracy(frame, batches, folds=4, max_terms=cap).collect()}
    assert len(found) == 16
    for (batch, fold), row in found.items():
        test_rows, correct = refitted([r for r in rows if r[0] == batch], fold, cap)
        assert (row.test_rows, row.correct) == (test_rows, correct)
        assert row.accuracy == (correct / test_rows if test_rows else None)


def test_the_first_fold_is_the_test_part(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    folds = runs.cross_validation_job(spark, folder).collect()
    first = sorted((r.dataset_id, r.test_rows, r.correct) for r in folds if r.fold == 0)
    hit = F.count_if(F.col("actual") == F.col("predicted"))
    assert first == sorted(map(tuple, runs.nb_predict(spark, folder).groupBy("dataset_id").agg(F.count("*"), hit).collect()))
    sizes = {r.dataset_id: r.non_neutral for r in runs.training_gate(spark, folder).where("passes").collect()}
    assert sizes == {d: sum(r.test_rows for r in folds if r.dataset_id == d) for d in sizes}


def test_ties_at_the_cut_are_taken_in_order(spark):
    """Many terms with one count, some sharing a long beginning."""
    rng = random.Random(3)
    rows = [(d, rng.choice(["common-start-", "é", "zz", ""]) + f"{rng.randrange(10**6)}", rng.choice([1, 1, 1, 1, 2])) for d in (1, 2) for _ in range(400)]
    rows = list({r[:2]: r for r in rows}.values())
    stats = spark.createDataFrame(rows, "dataset_id long, term string, n long")
    for cap in (1, 100, 250, 399, 1000):
        found = features.cap_terms(stats, cap).collect()
        want = [r for d in (1, 2) for r in sorted((r for r in rows if r[0] == d), key=lambda r: (-r[2], r[1].encode()))[:cap]]
        assert sorted(map(tuple, found)) == sorted(want)


def test_terms_that_the_left_out_fold_has_are_marked(spark):
    counts = spark.createDataFrame([("aa", 0, 2), ("aa", 2, 3), ("bb", 1, 1)], "term string, fold int, n long")
    found = crossvalidation.other_folds(counts, ["term"], ["n"], folds=3).collect()
    assert {(r.term, r.fold): (r.n, r.held) for r in found} == {
        ("aa", 0): (3, True), ("aa", 1): (5, False), ("aa", 2): (2, True),
        ("bb", 0): (1, False), ("bb", 1): (0, True), ("bb", 2): (1, False),
    }
