"""Ranking quality and thresholds against comparing all pairs, on scores made up for the test."""

from __future__ import annotations

import random
from math import inf

import pytest

from textmood.operators import metrics


def balanced(rows: list[tuple], called) -> float:
    good, bad = ([called(gap) for _, target, gap in rows if target == c] for c in (1, 0))
    return (sum(good) / len(good) + sum(not x for x in bad) / len(bad)) / 2


def test_thresholds_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    rows = [(batch, rng.randrange(2), rng.choice([rng.gauss(0, 30), round(rng.gauss(0, 2)), 0.0, 0.001234])) for batch in (1, 2) for _ in range(250)]
    rows += [(1, 1, inf), (1, 0, -inf), (1, 1, -inf), (3, 1, 0.5), (3, 1, 1.5)]
    rows = [(batch, target, float(gap + 3 * target)) for batch, target, gap in rows]
    scored = spark.createDataFrame(rows, "dataset_id long, target int, gap double")
    found = {r.dataset_id: r for r in metrics.decision_thresholds(metrics.score_points(scored)).collect()}
    for batch in (1, 2):
        own = [(b, target, round(gap, 6)) for b, target, gap in rows if b == batch]
        pairs = [(a > b) + (a == b) / 2 for _, x, a in own if x for _, y, b in own if not y]
        row = found[batch]
        assert row.rows == len(own) and row.auc == pytest.approx(sum(pairs) / len(pairs))
        best = max(balanced(own, lambda gap, at=at: gap >= at) for _, _, at in own)
        assert row.best_accuracy == pytest.approx(best) == pytest.approx(balanced(own, lambda gap: gap >= row.threshold))
        assert row.default_accuracy == pytest.approx(balanced(own, lambda gap: gap > 0))
    assert tuple(found[3]) == (3, 2, None, None, None, None)
