"""The three flows as jobs that store their result tables.

* ``sentiment_batch_job``: CSV batches -> corpus -> scores; stores scored
  rows, label counts, distribution and score points.
* ``word_report_job``: scored rows -> lemma counts, top words, per-label
  word weights and phrases.
* ``classifier_job``: scored rows -> gate, split, vocabulary, model,
  predictions, confusion matrix and ROC.
* ``full_analysis_job`` runs all three and stores one summary row per batch.

``single_csv_job`` does the same for one CSV file, from its path alone.

A job's tables belong to a ``Run`` and are published together at its end. A
job that is stopped leaves the last complete run in place, and starting it
again gives the same tables as one uninterrupted run. The scored corpus is
written once and read back, so later stages neither recompute nor
re-shuffle the scoring.
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmood.functions.text import clean_text
from textmood.operators import expansion, features, linear, metrics, posts, reports, sentiment, themes
from textmood.plans.analysis import ROW_KEYS, Analysis
from textmood.session import fresh_folder
from textmood.sources import english
from textmood.sources.csv_text import csv_records, read_text_csv, unusable_records
from textmood.sources.models import load_or_train
from textmood.sources.results import Run

SCORED_TABLE = "scored"


def corpus_from_records(records: DataFrame) -> DataFrame:
    """Distinct texts per batch from CSV records ``dataset_id, text``.

    CSV records carry no post id, so ``doc_id`` is a stable 64-bit hash of
    the text within its batch.
    """
    distinct = records.select("dataset_id", "text").distinct()
    return distinct.select("dataset_id", F.xxhash64("dataset_id", "text").alias("doc_id"), "text")


def sentiment_batch_job(corpus: DataFrame, lexicon: sentiment.Lexicon, results: Run) -> DataFrame:
    """Score a corpus, store the first-flow tables, return label totals.

    Returns one row per batch with a corpus: ``total, positive, neutral,
    negative``. The returned rows are computed from the stored scored
    table.
    """
    stored = results.store(SCORED_TABLE, sentiment.score_sentiment(corpus, lexicon).select(*sentiment.SCORED_COLUMNS))
    results.store("sentiment_counts", reports.sentiment_counts(stored))
    results.store("sentiment_distribution", reports.sentiment_distribution(stored))
    results.store("score_points", reports.score_points(stored))
    return reports.label_totals(stored).select("dataset_id", "total", "positive", "neutral", "negative")


def word_report_job(analysis: Analysis, results: Run) -> DataFrame:
    """Store lemma counts, top words, cloud weights and phrases; return top words."""
    results.store("word_frequencies", analysis.word_frequencies)
    top = results.store("top_words", analysis.top_words)
    results.store("label_term_weights", analysis.label_term_weights)
    results.store("label_collocations", analysis.label_collocations)
    return top


def classifier_job(analysis: Analysis, results: Run, reuse_model: bool = False) -> DataFrame:
    """Gate, split, fit (or reuse) the model, evaluate and store the results.

    Batches failing the gate give no row and store no model. Returns per
    passing batch: split sizes, vocabulary size, confusion counts and AUC.
    """

    def train():
        return analysis.vocabulary, analysis.model

    vocabulary, model, _ = load_or_train(results, train, reuse=reuse_model)
    preds = results.store("predictions", analysis.predictions(model=model).select(*ROW_KEYS, "actual", "predicted", "p_positive"))
    cm = results.store("confusion_matrix", metrics.confusion_matrix(metrics.confusion_counts(preds, analysis.passing)))
    curve = results.store("roc_curve", metrics.roc_curve(preds, analysis.passing))
    cells = cm.groupBy("dataset_id").pivot("cell", ["TN", "FP", "FN", "TP"]).agg(F.first("n"))
    sizes = analysis.split.groupBy("dataset_id").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    )
    vocab = vocabulary.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("vocabulary"))
    summary = (
        analysis.passing.join(sizes, "dataset_id", "left")
        .join(vocab, "dataset_id", "left")
        .join(cells, "dataset_id", "left")
        .join(metrics.roc_auc(curve), "dataset_id", "left")
        .select(
            "dataset_id",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("train_rows", "test_rows", "vocabulary")],
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c.lower()) for c in ("TN", "FP", "FN", "TP")],
            "auc",
        )
    )
    return results.store("classifier_summary", summary)


def analyse_records(analysis: Analysis, records: DataFrame, results: Run, reuse_model: bool = False) -> DataFrame:
    """Run all three flows over CSV ``records`` and store every table; return one summary row per batch."""
    sentiment_batch_job(corpus_from_records(records), analysis.lexicon, results)
    analysis.use_scored(results.read(SCORED_TABLE))
    word_report_job(analysis, results)
    trained = classifier_job(analysis, results, reuse_model)
    sizes = trained.select("dataset_id", F.col("vocabulary").alias("trained_words"))
    return results.store("run_summary", reports.run_summary(analysis.scored, analysis.datasets, sizes))


def full_analysis_job(spark: SparkSession, folder: str, records: DataFrame, out: str, reuse_model: bool = False, **params) -> DataFrame:
    """Run all three flows over CSV ``records`` of many batches and publish every table in ``out``.

    ``folder`` supplies ``datasets`` and the word tables. Returns one
    ``run_summary`` row per ``datasets`` row.
    """
    with Run(spark, out) as results:
        return analyse_records(Analysis(spark, folder, **params), records, results, reuse_model)


def upload_error_job(spark: SparkSession, uploads: str, results: Run) -> DataFrame:
    """Store for each upload which records of its file are unusable, why, and on which line they start.

    Uploads are headed CSV files ``uploads/dataset_id=<id>/<file>``; records and
    lines come from the files alone.
    """
    found = unusable_records(csv_records(spark, uploads, with_headers=True)).withColumn("dataset_id", F.col("dataset_id").cast("long"))
    return results.store("upload_errors", found).select("dataset_id", "record", "line", "reason")


def linear_classifier_job(analysis: Analysis, results: Run) -> DataFrame:
    """Fit a logistic regression on each batch's TF-IDF weights and compare it with naive Bayes on the test rows.

    Only batches that pass the training gate and whose train rows hold both targets are
    fitted. Stores ``linear_weights``, ``linear_models`` (intercept and loss) and ``linear_predictions``
    of the test rows.
    """
    keys = features.ROW_KEY
    results.store("split", analysis.split.select(*keys, "text", "target", "split"))
    vocabulary = results.store("vocabulary", analysis.vocabulary)
    is_train = F.col("split") == "train"
    sizes = analysis.split.groupBy("dataset_id").agg(
        F.count_if(is_train).alias("train_rows"),
        F.count_if(~is_train).alias("test_rows"),
        F.count_if(is_train & (F.col("target") == 1)).alias("positive"),
    ).where("positive > 0 AND positive < train_rows")

    rows = analysis.split.select(*keys, "tf", "target", "split").join(F.broadcast(sizes.select("dataset_id")), "dataset_id", "left_semi")
    stored = {name: results.store(name, table) for name, table in linear.fit(rows, vocabulary).items()}
    models, predicted = stored["linear_models"], stored["linear_predictions"]
    right = predicted.groupBy("dataset_id").agg(F.count_if(F.col("target") == F.col("predicted")).alias("lr_correct"))
    bayes = analysis.predictions().groupBy("dataset_id").agg(F.count_if(F.col("actual") == F.col("predicted")).alias("nb_correct"))
    compared = sizes.join(models, "dataset_id").join(right, "dataset_id", "left").join(bayes, "dataset_id", "left")
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("lr_correct", "nb_correct")]
    return results.store("linear_summary", compared.select("dataset_id", "train_rows", "test_rows", "loss", *counts))


def opinion_themes_job(analysis: Analysis, results: Run, count: int = themes.THEMES) -> DataFrame:
    """Group each batch's texts into at most ``count`` themes and describe these by typical words and sentiment.

    Opinion words are left out, so themes are about things, not about praise or
    complaint. Stores ``theme_texts`` (each text's theme) and returns ``themes``. Texts without
    a word that others share have the theme null.
    """
    known = [*analysis.stopwords, *(analysis.lexicon.words if analysis.lexicon.inline else ())]
    rows = results.store("theme_words", themes.text_words(analysis.scored, known, analysis.lemmatizer))
    vocabulary = results.store("theme_vocabulary", themes.shared_words(rows))
    grouped = results.store("theme_texts", themes.group_texts(rows, vocabulary, count))
    return results.store("themes", themes.describe_themes(grouped))


def lexicon_expansion_job(analysis: Analysis, results: Run) -> DataFrame:
    """Learn opinion words from the current posts and score these with the enlarged lexicon.

    Stores ``opinion_words`` (returned), the enlarged ``lexicon``, the current posts as
    ``scored_posts``, and ``label_changes``: how many posts had which label before
    and after. Equal cleaned texts are learned from once.
    """
    cleaned = analysis.valid_current_posts.select(clean_text(F.col("body")).alias("cleaned_text"))
    distinct = cleaned.groupBy("cleaned_text").agg(F.count("*").alias("posts"))
    texts = sentiment.add_scores(distinct, "cleaned_text", analysis.lexicon).select("cleaned_text", "posts", "label").checkpoint()
    counted = expansion.word_counts(texts, analysis.stopwords).checkpoint()
    rated = results.store("opinion_words", expansion.opinion_words(counted, analysis.tables.lexicon))
    enlarged = sentiment.Lexicon.from_table(results.store("lexicon", expansion.enlarged_lexicon(analysis.tables.lexicon, rated)))
    results.store("scored_posts", posts.score_posts(analysis.valid_current_posts, enlarged).select(*posts.SCORED_POST_COLUMNS))
    again = sentiment.add_scores(texts.withColumnRenamed("label", "before"), "cleaned_text", enlarged)
    results.store("label_changes", again.groupBy("before", F.col("label").alias("after")).agg(F.sum("posts").alias("posts")))
    return rated.select("word", "texts", "n_positive", "polarity", "g2", "adopted")


def single_csv_job(spark: SparkSession, path: str, out: str | None = None, words: dict[str, DataFrame] | None = None, **params) -> DataFrame:
    """Run the whole analysis on one headed CSV file (or folder of parts) whose first column is the text.

    Tables are published in ``out``, by default a new folder. ``words`` may
    replace any of the built-in English word tables ``lexicon``, ``stopwords``,
    ``nouns`` and ``noun_exceptions``. Returns one row: the run summary and
    ``top_words``, the ten most frequent lemmas.
    """
    text, header = read_text_csv(spark, path)
    one = F.lit(1).cast("long").alias("dataset_id")
    datasets = spark.range(1).select(one, F.lit(header).alias("header"))
    tables = SimpleNamespace(**{**english.word_tables(spark), **(words or {}), "datasets": datasets})
    with Run(spark, out or fresh_folder(spark, "csv-analysis")) as results:
        summary = analyse_records(Analysis(spark, tables=tables, **params), text.select(one, "text"), results)
        ranked = results.read("top_words").groupBy("dataset_id").agg(F.array_sort(F.collect_list(F.struct("rank", "lemma"))).alias("top"))
        top = F.coalesce("top.lemma", F.array().cast("array<string>"))
        return summary.join(ranked, "dataset_id", "left").select(*summary.drop("dataset_id").columns, top.alias("top_words"))
