"""TF-IDF, naive Bayes and evaluation on a hand-computed example."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from textmood.operators import classifier, features, metrics

TRAIN = [("good fun", 1), ("good day", 1), ("good good film", 1), ("bad day", 0)]


@pytest.fixture(scope="module")
def fitted(spark):
    rows = spark.createDataFrame([(1, t, t, s, "train") for t, s in TRAIN], "dataset_id long, source_text string, text string, target int, split string")
    rows = features.add_term_counts(rows, "text")
    vocab = features.fit_vocabulary(rows, None)
    model = classifier.fit_naive_bayes(rows, vocab)
    return rows, vocab, model


def test_term_counts_sorted_runs(spark):
    df = spark.createDataFrame([("b a b c a b",), ("",), ("x",)], "t string")
    got = [[(e.term, e.tf) for e in r.tf] for r in features.add_term_counts(df, "t").collect()]
    assert got == [[], [], []]  # single letters are not terms
    df = spark.createDataFrame([("bb aa bb cc aa bb",)], "t string")
    assert [(e.term, e.tf) for e in features.add_term_counts(df, "t").first().tf] == [("aa", 2), ("bb", 3), ("cc", 1)]


def test_vocabulary_and_idf(fitted):
    _, vocab, _ = fitted
    got = {r.term: (r.df, r.idf) for r in vocab.collect()}
    assert got["good"][0] == 3 and got["good"][1] == pytest.approx(1.223144, abs=1e-6)
    assert got["day"][1] == pytest.approx(1.510826, abs=1e-6)
    assert got["bad"][1] == pytest.approx(1.916291, abs=1e-6)


def test_vocabulary_cap(fitted, spark):
    rows, _, _ = fitted
    capped = features.fit_vocabulary(rows, 2)
    assert sorted(r.term for r in capped.collect()) == ["day", "good"]


def test_tfidf_weights(fitted):
    rows, vocab, _ = fitted
    w = features.tfidf_weights(rows, vocab, ["dataset_id", "source_text"])
    got = {r.term: r.weight for r in w.where(F.col("source_text") == "good good film").collect()}
    assert got["good"] == pytest.approx(0.787223, abs=1e-6)
    assert got["film"] == pytest.approx(0.616668, abs=1e-6)
    for r in w.groupBy("source_text").agg(F.sum(F.col("weight") ** 2).alias("s")).collect():
        assert r.s == pytest.approx(1.0)


def test_tfidf_weights_shuffle_no_row_per_term(fitted):
    rows, vocab, _ = fitted
    keys = ["dataset_id", "source_text"]
    sent, joined = features.tfidf_weights(rows, vocab, keys), features.tfidf_weights(rows, vocab, keys, max_broadcast=0)
    plan = sent._jdf.queryExecution().executedPlan().toString()
    # The plan is printed from the result down: terms are exploded after the last exchange of rows.
    assert "Exchange hashpartitioning" not in plan[: plan.index("Generate explode")].split("BroadcastExchange")[0]
    ordered = [sorted((r.source_text, r.term, round(r.weight, 12)) for r in df.collect()) for df in (sent, joined)]
    assert ordered[0] == ordered[1] != []


def test_model_probabilities(fitted):
    _, _, model = fitted
    got = {(r["class"], r.term): (r.theta, r.prior) for r in model.collect()}
    assert got[(0, "bad")][0] == pytest.approx(2 / 3)
    assert got[(1, "bad")][0] == pytest.approx(1 / 5)
    assert got[(1, "good")] == (pytest.approx(4 / 5), pytest.approx(3 / 4))
    assert got[(0, "fun")][0] == pytest.approx(1 / 3)


def test_predictions(fitted, spark):
    _, _, model = fitted
    test = spark.createDataFrame([(1, "good"), (1, "bad day"), (1, "unseen")], "dataset_id long, source_text string")
    test = features.add_term_counts(test.withColumn("text", F.col("source_text")), "text")
    got = {r.source_text: (r.predicted, r.p_positive) for r in classifier.predict(test, model, ["dataset_id", "source_text"]).collect()}
    assert got["good"][0] == 1 and got["good"][1] == pytest.approx(0.9618, abs=1e-4)
    assert got["bad day"][0] == 0 and got["bad day"][1] == pytest.approx(0.1160, abs=1e-4)
    assert got["unseen"][0] == 1 and got["unseen"][1] == pytest.approx(0.7590, abs=1e-4)


def test_each_row_is_grouped_once_for_both_classes(fitted):
    rows, _, model = fitted
    plan = classifier.predict(rows, model, ["dataset_id", "source_text"])._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(dataset_id#\d+L?, source_text#\d+, class", plan)


def test_single_class_model_gives_certain_probability(spark):
    rows = spark.createDataFrame([(1, "aa bb", "aa bb", 1)], "dataset_id long, source_text string, text string, target int")
    rows = features.add_term_counts(rows, "text")
    model = classifier.fit_naive_bayes(rows, features.fit_vocabulary(rows, None))
    r = classifier.predict(rows, model, ["dataset_id", "source_text"]).first()
    assert r.predicted == 1 and r.p_positive == 1.0


def test_confusion_roc_and_auc(spark):
    cells = [(0, 0)] * 3 + [(0, 1)] * 2 + [(1, 0)] * 1 + [(1, 1)] * 4
    preds = spark.createDataFrame([(1, a, p) for a, p in cells], "dataset_id long, actual int, predicted int")
    batches = spark.createDataFrame([(1,), (2,)], "dataset_id long")
    counts = metrics.confusion_counts(preds, batches)
    cm = {(r.dataset_id, r.cell): (r.n, r.share, r.share_text) for r in metrics.confusion_matrix(counts).collect()}
    assert cm[(1, "TN")] == (3, 0.3, "30.00%") and cm[(1, "TP")] == (4, 0.4, "40.00%")
    assert cm[(2, "FP")] == (0, None, None)
    curve = metrics.roc_curve(preds, batches)
    pts = [(r.point, r.fpr, r.tpr) for r in curve.where("dataset_id = 1").orderBy("point").collect()]
    assert pts == [(0, 0.0, 0.0), (1, pytest.approx(0.4), pytest.approx(0.8)), (2, 1.0, 1.0)]
    auc = {r.dataset_id: r.auc for r in metrics.roc_auc(curve).collect()}
    assert auc[1] == pytest.approx(0.7) and auc[2] is None
    m = metrics.classification_metrics(counts).where("dataset_id = 1").first()
    assert m.accuracy == pytest.approx(0.7) and m.precision == pytest.approx(4 / 6)
    assert m.recall == pytest.approx(0.8) and m.f1 == pytest.approx(2 * (4 / 6) * 0.8 / (4 / 6 + 0.8))


def test_split_is_seeded_by_text_only(spark):
    rows = spark.createDataFrame([(1, f"text {i}", f"text {i}", 1) for i in range(400)], "dataset_id long, source_text string, text string, target int")
    a = {r.source_text: r.split for r in features.train_test_split(rows).collect()}
    b = {r.source_text: r.split for r in features.train_test_split(rows.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b and set(a.values()) == {"train", "test"}
    import hashlib

    for text, side in a.items():
        h = int(hashlib.md5(f"26105111:{text}".encode()).hexdigest()[:8], 16)
        assert side == ("test" if h < 0.05 * 2**32 else "train")


def test_gate_is_strict(spark):
    train = spark.createDataFrame([(1,)] * 200 + [(2,)] * 201, "dataset_id long")
    ds = spark.createDataFrame([(1,), (2,), (3,)], "dataset_id long")
    got = {r.dataset_id: (r.non_neutral, r.passes) for r in features.training_gate(train, ds).collect()}
    assert got == {1: (200, False), 2: (201, True), 3: (0, False)}


def test_log_odds_order(fitted):
    _, _, model = fitted
    got = classifier.discriminative_terms(model, 2).orderBy("class", "rank").collect()
    assert [(r["class"], r.term) for r in got] == [(0, "bad"), (0, "day"), (1, "good"), (1, "film")]
    assert got[0].log_odds == pytest.approx(math.log((2 / 3) / (1 / 5)))


def test_cap_terms_matches_sorting(spark):
    import random

    rng = random.Random(7)
    rows = [(d, f"t{i:04d}", rng.choice([1, 1, 1, 2, 2, 3, 5, 8])) for d in (1, 2) for i in range(300)]
    rows += [(3, "only", 4)]
    stats = spark.createDataFrame(rows, "dataset_id long, term string, n long").withColumn("df", F.lit(1))
    for cap in (1, 50, 137, 299, 300, 1000):
        got = {(r.dataset_id, r.term) for r in features.cap_terms(stats, cap).collect()}
        want = set()
        for d in (1, 2, 3):
            mine = sorted((r for r in rows if r[0] == d), key=lambda r: (-r[2], r[1]))[:cap]
            want |= {(r[0], r[1]) for r in mine}
        assert got == want, cap
