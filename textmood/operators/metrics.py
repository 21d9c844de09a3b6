"""Held-out evaluation: confusion matrix, ROC curve, AUC and rates.

All metrics start from per-batch counts, so only a few rows per batch
ever leave the aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmood.functions.numbers import percent_text, ratio

CELLS = (("TN", 0, 0), ("FP", 0, 1), ("FN", 1, 0), ("TP", 1, 1))


def confusion_counts(predictions: DataFrame, batches: DataFrame) -> DataFrame:
    """``tn, fp, fn, tp`` per batch of ``batches`` (zeros without test rows).

    ``predictions`` has ``dataset_id, actual, predicted``.
    """
    a, p = F.col("actual"), F.col("predicted")
    counts = predictions.groupBy("dataset_id").agg(
        *[F.count_if((a == x) & (p == y)).alias(name.lower()) for name, x, y in CELLS]
    )
    zero = F.lit(0).cast("bigint")
    return batches.select("dataset_id").join(counts, "dataset_id", "left").select(
        "dataset_id", *[F.coalesce(F.col(n.lower()), zero).alias(n.lower()) for n, _, _ in CELLS]
    )


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Four cells per batch: count, share of test rows and a two-decimal percent."""
    cells = F.array(
        *[
            F.struct(
                F.lit(name).alias("cell"),
                F.lit(x).cast("int").alias("actual"),
                F.lit(y).cast("int").alias("predicted"),
                F.col(name.lower()).alias("n"),
            )
            for name, x, y in CELLS
        ]
    )
    total = sum(F.col(n.lower()) for n, _, _ in CELLS)
    return (
        counts.select("dataset_id", total.alias("_total"), F.explode(cells).alias("c"))
        .select("dataset_id", "c.*", "_total")
        .select(
            "dataset_id",
            "cell",
            "actual",
            "predicted",
            "n",
            ratio(F.col("n"), F.col("_total")).alias("share"),
            percent_text("n", "_total", 2).alias("share_text"),
        )
    )


def classification_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 of the positive class; null on 0/0."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    return counts.select(
        "dataset_id",
        (tn + fp + fn + tp).alias("test_rows"),
        ratio(tn + tp, tn + fp + fn + tp).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.try_divide(2 * precision * recall, precision + recall).alias("f1"),
    )


def roc_curve(predictions: DataFrame, batches: DataFrame, score_col: str = "predicted") -> DataFrame:
    """ROC points per batch: the origin, then one point per distinct score.

    Scores are taken in descending order; ``tpr``/``fpr`` are the shares of
    actual-1 / actual-0 rows scoring at least the threshold (null when the
    batch has no such rows). Batches without test rows give the origin only.
    """
    a = F.col("actual")
    per_score = predictions.groupBy("dataset_id", F.col(score_col).cast("double").alias("threshold")).agg(
        F.count_if(a == 1).alias("pos"), F.count_if(a == 0).alias("neg")
    )
    totals = predictions.groupBy("dataset_id").agg(
        F.count_if(a == 1).alias("P"), F.count_if(a == 0).alias("Q")
    )
    w = Window.partitionBy("dataset_id").orderBy(F.col("threshold").desc())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    points = (
        per_score.join(totals, "dataset_id")
        .select(
            "dataset_id",
            F.row_number().over(w).cast("int").alias("point"),
            "threshold",
            ratio(F.sum("neg").over(running), F.col("Q")).alias("fpr"),
            ratio(F.sum("pos").over(running), F.col("P")).alias("tpr"),
        )
    )
    origin = batches.select(
        "dataset_id",
        F.lit(0).cast("int").alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(points)


def score_points(scored: DataFrame, score: str = "gap", decimals: int = 6) -> DataFrame:
    """ROC points of scores with many distinct values: one per batch and score, rounded to ``decimals``.

    ``positives`` and ``negatives`` have that very score, ``positives_from`` and
    ``negatives_from`` at least that score. Running sums are taken within spans
    of scores, and then over the spans, so no task sorts a whole batch: a span
    holds no more different scores than its width allows.
    """
    counts = (
        scored.where(F.col(score).isNotNull())
        .groupBy("dataset_id", F.round(score, decimals).alias("score"))
        .agg(F.count_if(F.col("target") == 1).alias("positives"), F.count_if(F.col("target") == 0).alias("negatives"))
        .withColumn("span", F.floor(F.greatest(F.least("score", F.lit(1e9)), F.lit(-1e9)) * 10 ** (decimals // 3)))
    )
    higher = Window.partitionBy("dataset_id").orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("dataset_id", "span").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    names = ("positives", "negatives")
    spans = counts.groupBy("dataset_id", "span").agg(*[F.sum(name).alias(name) for name in names])
    spans = spans.select("dataset_id", "span", *[F.coalesce(F.sum(name).over(higher), F.lit(0)).alias(f"{name}_above") for name in names])
    return counts.join(spans, ["dataset_id", "span"]).select(
        "dataset_id", "score", *names, *[(F.col(f"{name}_above") + F.sum(name).over(inside)).alias(f"{name}_from") for name in names]
    )


def decision_thresholds(points: DataFrame) -> DataFrame:
    """Per batch: how well scores rank texts, and from which score a text is best called positive.

    ``auc`` is the chance that a positive text scores above a negative one, equal
    scores counting half. ``threshold`` has the greatest balanced accuracy, the
    mean of both classes' shares that are called right; ``default_accuracy`` is
    that for scores above 0. They are null where a class is absent.
    """
    positives, negatives = F.sum("positives"), F.sum("negatives")
    totals = points.groupBy("dataset_id").agg(positives.alias("all_positives"), negatives.alias("all_negatives"))
    p, n = F.col("all_positives"), F.col("all_negatives")
    accuracy = (ratio(F.col("positives_from"), p) + ratio(n - F.col("negatives_from"), n)) / 2
    above = F.col("score") > 0
    called = (
        ratio(F.sum(F.when(above, F.col("positives")).otherwise(0)), F.first(p))
        + ratio(F.sum(F.when(above, 0).otherwise(F.col("negatives"))), F.first(n))
    ) / 2
    below = F.sum(F.col("negatives").cast("double") * (F.col("positives_from") - F.col("positives") / 2))
    best = F.max(F.when(accuracy.isNotNull(), F.struct(accuracy.alias("accuracy"), "score")))
    return (
        points.join(totals, "dataset_id")
        .groupBy("dataset_id")
        .agg((positives + negatives).alias("rows"), F.try_divide(below, F.first(p).cast("double") * F.first(n)).alias("auc"), best.alias("best"), called.alias("default_accuracy"))
        .select("dataset_id", "rows", "auc", F.col("best.score").alias("threshold"), F.col("best.accuracy").alias("best_accuracy"), "default_accuracy")
    )


def roc_auc(curve: DataFrame) -> DataFrame:
    """Trapezoid area under each batch's ROC points; null when undefined.

    Undefined means the test rows lack either class (a null rate) or there
    are none (the origin alone).
    """
    w = Window.partitionBy("dataset_id").orderBy("point")
    step = (F.col("fpr") - F.lag("fpr").over(w)) * (F.col("tpr") + F.lag("tpr").over(w)) / 2
    parts = curve.select("dataset_id", "point", "fpr", "tpr", step.alias("area"))
    return parts.groupBy("dataset_id").agg(
        F.when(
            (F.count(F.lit(1)) > 1) & (F.count_if(F.col("fpr").isNull() | F.col("tpr").isNull()) == 0),
            F.sum("area"),
        ).alias("auc")
    )
