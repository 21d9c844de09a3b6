"""Bernoulli naive Bayes over term presence, as DataFrame aggregates.

The model is two tables per batch: class counts (``n_class``, ``prior``)
and, for every vocabulary term and class, ``df`` (train rows of the class
containing the term) and ``theta = (df + 1) / (n_class + 2)``.

Scoring never builds the dense rows x terms matrix. For class ``c``::

    score(d, c) = ln prior(c) + SUM_t ln(1 - theta(c, t))
                  + SUM_{t in d} ln(theta(c, t) / (1 - theta(c, t)))

The first two terms are one constant per class; only the terms present in
a row are joined to the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmood.functions.lookup import is_within
from textmood.operators.words import top_k

# One batch's model has at most 2 classes x 500,000 capped terms.
MAX_BROADCAST_MODEL_ROWS = 1_000_000
# Targets of the training rows: negative and positive.
CLASSES = (0, 1)


def class_counts(train_rows: DataFrame) -> DataFrame:
    """Per (batch, class): train row count."""
    return train_rows.groupBy("dataset_id", F.col("target").alias("class")).agg(
        F.count(F.lit(1)).alias("n_class")
    )


def term_class_counts(train_rows: DataFrame) -> DataFrame:
    """Per (batch, class, term): train rows of the class containing the term.

    ``train_rows`` carry ``tf`` (distinct terms per row).
    """
    return (
        train_rows.select("dataset_id", F.col("target").alias("class"), F.explode("tf.term").alias("term"))
        .groupBy("dataset_id", "class", "term")
        .agg(F.count(F.lit(1)).alias("df"))
    )


def model_from_counts(classes: DataFrame, term_counts: DataFrame, terms: DataFrame) -> DataFrame:
    """Model rows for every (class, term) of a batch, unseen pairs with df 0.

    ``classes``: dataset_id, class, n_class. ``term_counts``: dataset_id,
    class, term, df. ``terms``: dataset_id, term (the vocabulary).
    """
    totals = classes.groupBy("dataset_id").agg(F.sum("n_class").alias("_n"))
    cls = classes.join(totals, "dataset_id").withColumn("prior", F.col("n_class") / F.col("_n")).drop("_n")
    grid = terms.select("dataset_id", "term").join(cls, "dataset_id")
    return (
        grid.join(term_counts, ["dataset_id", "class", "term"], "left")
        .withColumn("df", F.coalesce("df", F.lit(0)).cast("bigint"))
        .select(
            "dataset_id",
            F.col("class").cast("int").alias("class"),
            "term",
            "df",
            F.col("n_class").cast("bigint").alias("n_class"),
            ((F.col("df") + 1) / (F.col("n_class") + 2)).alias("theta"),
            "prior",
        )
    )


def fit_naive_bayes(train_rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Fit the model on ``train_rows`` (with ``tf``) over ``vocabulary``."""
    vocab_terms = vocabulary.select("dataset_id", "term")
    counts = term_class_counts(train_rows).join(vocab_terms, ["dataset_id", "term"], "left_semi")
    return model_from_counts(class_counts(train_rows), counts, vocab_terms)


def class_scores(
    rows: DataFrame, model: DataFrame, row_keys: list[str], broadcast_model: bool = False
) -> DataFrame:
    """Log scores ``score0`` and ``score1`` of every row; null for a class that its batch's model lacks.

    ``rows`` carry ``tf``; presence counts once however often a term
    occurs, unknown terms are ignored, and rows with no known term still
    get a score from the class constant. Both classes are summed side by
    side, so each term of a row is joined and each row is grouped once.
    """
    const = model.groupBy("dataset_id", "class").agg(
        (F.log(F.first("prior")) + F.sum(F.log1p(-F.col("theta")))).alias("const")
    )
    const = const.groupBy("dataset_id").agg(*[F.max(F.when(F.col("class") == c, F.col("const"))).alias(f"const{c}") for c in CLASSES])
    weight = F.log("theta") - F.log1p(-F.col("theta"))
    weights = model.groupBy("dataset_id", "term").agg(*[F.max(F.when(F.col("class") == c, weight)).alias(f"w{c}") for c in CLASSES])
    if broadcast_model and is_within(model, MAX_BROADCAST_MODEL_ROWS):
        weights = F.broadcast(weights)
    sums = (
        rows.select(*row_keys, F.explode("tf.term").alias("term"))
        .join(weights, ["dataset_id", "term"])
        .groupBy(*row_keys)
        .agg(*[F.sum(f"w{c}").alias(f"s{c}") for c in CLASSES])
    )
    scores = [(F.col(f"const{c}") + F.coalesce(f"s{c}", F.lit(0.0))).alias(f"score{c}") for c in CLASSES]
    # One row per batch is sent to every task, so rows stay where their keys put them.
    return rows.select(*row_keys).distinct().join(sums, row_keys, "left").join(F.broadcast(const), "dataset_id").select(*row_keys, *scores)


def predict(
    rows: DataFrame, model: DataFrame, row_keys: list[str], broadcast_model: bool = False
) -> DataFrame:
    """``predicted`` class (highest score, ties to the lower class) and ``p_positive``.

    ``p_positive`` is ``exp(score_1) / SUM_c exp(score_c)`` over the
    classes of the model: 0 when class 1 is absent, 1 when it is the only
    class. With ``broadcast_model`` a model of at most
    ``MAX_BROADCAST_MODEL_ROWS`` rows (one batch's capped model) is sent to
    every task instead of shuffling the rows to score.
    """
    zero, one = F.col("score0"), F.col("score1")
    top = F.greatest(zero, one)
    odds = [F.coalesce(F.exp(score - top), F.lit(0.0)) for score in (zero, one)]
    return class_scores(rows, model, row_keys, broadcast_model).select(
        *row_keys,
        F.coalesce(one > zero, one.isNotNull()).cast("int").alias("predicted"),
        (odds[1] / (odds[0] + odds[1])).alias("p_positive"),
    )


def discriminative_terms(model: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` terms per (batch, class) by ``ln(theta_c / theta_other)``.

    Only batches whose model has both classes give rows.
    """
    zero = model.where(F.col("class") == 0).select("dataset_id", "term", F.col("theta").alias("t0"))
    one = model.where(F.col("class") == 1).select("dataset_id", "term", F.col("theta").alias("t1"))
    both = zero.join(one, ["dataset_id", "term"])
    odds = both.select(
        "dataset_id",
        "term",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("class"), F.log(F.col("t0") / F.col("t1")).alias("log_odds")),
                F.struct(F.lit(1).alias("class"), F.log(F.col("t1") / F.col("t0")).alias("log_odds")),
            )
        ).alias("e"),
    ).select("dataset_id", "term", "e.class", "e.log_odds")
    ranked = top_k(odds, ["dataset_id", "class"], [F.col("log_odds").desc(), F.col("term").asc()], k)
    return ranked.select("dataset_id", F.col("class").cast("int").alias("class"), "rank", "term", "log_odds")


def merge_counts(old: DataFrame, new: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Add two count tables keyed by ``keys``."""
    return (
        old.select(*keys, value)
        .unionByName(new.select(*keys, value))
        .groupBy(*keys)
        .agg(F.sum(value).cast("bigint").alias(value))
    )
