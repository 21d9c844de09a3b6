"""Cross-validation of each batch's classifier without refitting it.

A naive Bayes model is a set of counts, and counts can be subtracted: terms
are counted once per fold, and the model for a fold is the total minus the
fold's own counts. Every training row is judged once, by a model that
hasn't seen it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmood.functions.numbers import ratio
from textmood.operators.features import MAX_TERMS, ROW_KEY, SEED, cap_terms, text_hash

FOLDS = 20
FOLD = ["dataset_id", "fold"]


def fold_column(text: Column, folds: int = FOLDS, seed: str = SEED) -> Column:
    """A text's fold, from the hash that also splits train and test rows; with 20 folds, fold 0 is the test part."""
    return F.floor(text_hash(text, seed) * folds / F.lit(2**32)).cast("int")


def other_folds(counts: DataFrame, keys: list[str], values: list[str], folds: int = FOLDS) -> DataFrame:
    """Sums of ``values`` over all folds but one, for each of the ``keys`` and each fold left out.

    ``counts`` has at most one row per key and fold. ``held`` tells whether the fold left out has the key too.
    """
    own = F.collect_list(F.struct("fold", *values))
    totals = counts.groupBy(*keys).agg(own.alias("_own"), *[F.sum(value).alias(f"_{value}") for value in values])
    spread = totals.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    held = F.get(F.filter("_own", lambda own: own["fold"] == F.col("fold")), 0)
    return spread.select(*keys, "fold", *[(F.col(f"_{value}") - F.coalesce(held[value], F.lit(0))).alias(value) for value in values], held.isNotNull().alias("held"))


def fold_scores(rows: DataFrame, folds: int = FOLDS, max_terms: int | None = MAX_TERMS) -> DataFrame:
    """Every training row's ``gap``: its score for class 1 minus that for class 0, by the model of the other folds.

    ``rows`` have ``fold``, ``target``, ``tf`` and the row key. The gap is infinite
    if that model knows one class only, and null if there is no model.
    """
    is_class = [(F.col("target") == c).cast("int") for c in (0, 1)]
    class_rows = rows.groupBy(*FOLD).agg(*[F.sum(one).alias(f"rows{c}") for c, one in enumerate(is_class)])
    classes = other_folds(class_rows, ["dataset_id"], ["rows0", "rows1"], folds).drop("held")
    occurrences = rows.select(*FOLD, "target", F.explode("tf").alias("e")).select(*FOLD, "target", "e.term", "e.tf")
    term_rows = occurrences.groupBy(*FOLD, "term").agg(
        F.sum("tf").alias("n"), *[F.sum(one).alias(f"df{c}") for c, one in enumerate(is_class)]
    )
    vocabulary = other_folds(term_rows, ["dataset_id", "term"], ["n", "df0", "df1"], folds).where("n > 0")
    kept = vocabulary if max_terms is None else cap_terms(vocabulary, max_terms, FOLD)
    model = kept.join(classes, FOLD)

    def present(c: int) -> Column:
        return (F.col(f"df{c}") + 1) / (F.col(f"rows{c}") + 2)

    absent = model.groupBy(*FOLD).agg(*[F.sum(F.log1p(-present(c))).alias(f"absent{c}") for c in (0, 1)])
    # A fold's rows meet only the terms that they hold, a small part of the model of the other folds.
    weights = model.where("held").select(*FOLD, "term", *[(F.log(present(c)) - F.log1p(-present(c))).alias(f"w{c}") for c in (0, 1)])
    row = [*ROW_KEY, "fold"]
    found = (
        rows.select(*row, F.explode("tf.term").alias("term"))
        .join(weights, [*FOLD, "term"])
        .groupBy(*row)
        .agg(*[F.sum(f"w{c}").alias(f"w{c}") for c in (0, 1)])
    )
    constants = classes.join(absent, FOLD, "left")
    scores = [F.log(ratio(F.col(f"rows{c}"), F.col("rows0") + F.col("rows1"))) + F.coalesce(f"absent{c}", F.lit(0.0)) + F.coalesce(f"w{c}", F.lit(0.0)) for c in (0, 1)]
    # The score of a class that the other folds lack is null: the logarithm of no rows.
    gap = F.coalesce(scores[1] - scores[0], F.when(scores[1].isNotNull(), float("inf")).when(scores[0].isNotNull(), float("-inf")))
    return rows.select(*row, "target").join(found, row, "left").join(constants, FOLD).select(*row, "target", gap.alias("gap"))


def fold_accuracy(rows: DataFrame, batches: DataFrame, folds: int = FOLDS, max_terms: int | None = MAX_TERMS) -> DataFrame:
    """Per batch and fold: its rows, how many of them a model of the other folds gets right, and their share.

    ``rows`` are those of ``fold_scores``; ``batches`` (``dataset_id``) get a row for
    every fold, empty ones included.
    """
    hit = (F.col("gap") > 0).cast("int") == F.col("target")
    counted = fold_scores(rows, folds, max_terms).groupBy(*FOLD).agg(F.count("*").alias("test_rows"), F.count_if(hit).alias("correct"))
    every = batches.select("dataset_id", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("fold"))
    return every.join(counted, FOLD, "left").select(
        *FOLD,
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("test_rows", "correct")],
        ratio(F.col("correct"), F.col("test_rows")).alias("accuracy"),
    )
