"""Ready-made reports over a folder of input tables.

Each function takes ``(spark, folder)`` (plus optional parameters) and
returns one result table with a fixed set of columns. ``folder`` holds
``posts``, ``datasets``, ``lexicon``, ``stopwords``, ``nouns`` and
``noun_exceptions`` as ``<name>.parquet``; the shared-text reports read
``documents`` and ``conversations``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmood.functions.numbers import ratio
from textmood.functions.text import clean_text as clean_expr
from textmood.operators import aspects, classifier, corpus, crossvalidation, features, influence, languages, metrics, posts, reports, sentiment, trends, words
from textmood.plans.analysis import ROW_KEYS, Analysis

SCORED = sentiment.SCORED_COLUMNS


# ---- corpus -----------------------------------------------------------------
def prepare_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct usable texts of each batch with their smallest post id."""
    return Analysis(spark, folder).corpus


def dataset_ingest_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered, rejected and corpus row counts per batch."""
    t = Analysis(spark, folder)
    return corpus.dataset_ingest_stats(t.posts, t.datasets)


def quarantine_invalid_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts rows that cannot be analysed, with the first failing reason.

    Writes the passing rows to a clean table and the failing rows to a
    quarantine table, and returns the quarantine table.
    """
    from textmood.session import fresh_folder

    t = Analysis(spark, folder)
    out = fresh_folder(spark, "checked-posts")
    corpus.write_checked_posts(t.posts, t.datasets, f"{out}/clean", f"{out}/quarantine")
    schema = "post_id bigint, dataset_id bigint, received_at timestamp, reason string"
    return spark.read.schema(schema).parquet(f"{out}/quarantine")


def preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """First corpus rows of each batch with their cleaned text."""
    return corpus.preview(Analysis(spark, folder).corpus, n)


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every corpus text with its cleaned form."""
    c = Analysis(spark, folder).corpus
    return c.select("dataset_id", "text", clean_expr(F.col("text")).alias("cleaned_text"))


def format_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every corpus text as lower-case content tokens."""
    a = Analysis(spark, folder)
    return words.format_text(a.corpus, a.stopwords)


def cleaned_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw texts of a batch that clean to the same text."""
    return corpus.cleaned_collisions(Analysis(spark, folder).corpus)


def latest_post_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every post, upserted into a stored table."""
    from textmood.plans.incremental import PostVersionStore
    from textmood.session import fresh_folder

    store = PostVersionStore(spark, fresh_folder(spark, "post-versions"))
    store.merge(Analysis(spark, folder).posts)
    return store.versions()


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delays per posting day, to choose stream lateness bounds."""
    return posts.late_arrival_report(Analysis(spark, folder).posts)


# ---- scores and label reports ----------------------------------------------
def lexicon_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon entries that would make scores wrong or ambiguous."""
    return sentiment.validate_lexicon(Analysis(spark, folder).tables.lexicon)


def score_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Polarity, subjectivity and label of every corpus text."""
    return Analysis(spark, folder).scored.select(*SCORED)


def sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus rows per label and batch, ranked by count."""
    return reports.sentiment_counts(Analysis(spark, folder).scored)


def sentiment_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative shares of each batch's corpus."""
    a = Analysis(spark, folder)
    return reports.sentiment_shares(a.scored, a.datasets)


def sentiment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each label's share of its batch's corpus."""
    return reports.sentiment_distribution(Analysis(spark, folder).scored)


def texts_by_label(spark: SparkSession, folder: str, label: str = "Negative") -> DataFrame:
    """Cleaned texts of one label."""
    return reports.texts_by_label(Analysis(spark, folder).scored, label)


def score_points(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (polarity, subjectivity) pairs per batch with counts."""
    return reports.score_points(Analysis(spark, folder).scored)


def score_point_bins(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """(polarity, subjectivity) counts on a bounded grid per batch."""
    return reports.score_point_bins(Analysis(spark, folder).scored, bins)


def lexicon_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How often each lexicon word acts as a head, and negated, per batch."""
    return reports.lexicon_hits(Analysis(spark, folder).scored_with_heads)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per batch, published in a result folder and read back."""
    from textmood.session import fresh_folder
    from textmood.sources.results import Run

    with Run(spark, fresh_folder(spark, "summary")) as results:
        return results.store("run_summary", Analysis(spark, folder).run_summary)


# ---- words ------------------------------------------------------------------
def lemmatize(spark: SparkSession, folder: str) -> DataFrame:
    """Lemma and count of every distinct content token per batch."""
    return Analysis(spark, folder).lemmatized


def word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Lemma occurrences per batch."""
    return Analysis(spark, folder).word_frequencies


def top_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The most frequent lemmas of each batch."""
    return words.top_lemmas(Analysis(spark, folder).word_frequencies, ["dataset_id"], k)


def top_words_by_label(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The most frequent lemmas of each label in each batch."""
    a = Analysis(spark, folder)
    lem = words.lemmatize(a.labelled_tokens, a.lemmatizer, ["dataset_id", "label"])
    return words.top_lemmas(words.lemma_counts(lem, ["dataset_id", "label"]), ["dataset_id", "label"], k)


def label_term_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Word-cloud weights of positive and negative texts per batch."""
    return Analysis(spark, folder).label_term_weights


def label_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Significant two-word phrases of positive and negative texts per batch."""
    return Analysis(spark, folder).label_collocations


def unknown_frequent_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Frequent content words missing from the lexicon, per batch."""
    a = Analysis(spark, folder)
    return words.unknown_frequent_words(a.corpus_tokens, a.tables.lexicon.select("word"), k)


def document_keywords(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The highest TF-IDF terms of every corpus text."""
    return features.document_keywords(Analysis(spark, folder).text_terms, k)


# ---- classifier ---------------------------------------------------------------
def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Non-neutral texts with a binary target."""
    return Analysis(spark, folder).training


def training_gate(spark: SparkSession, folder: str, min_rows: int = features.MIN_TRAIN_ROWS) -> DataFrame:
    """Whether each batch has enough non-neutral rows to train."""
    return Analysis(spark, folder, min_rows=min_rows).gate


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 95/5 split of every training row, also of batches too small to train on."""
    return Analysis(spark, folder).all_split.select("dataset_id", "source_text", "split")


def tfidf_vocabulary(spark: SparkSession, folder: str, max_terms: int = features.MAX_TERMS) -> DataFrame:
    """Vocabulary and IDF fitted on each passing batch's train rows."""
    return Analysis(spark, folder, max_terms=max_terms).vocabulary


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """L2-normalised TF-IDF weights of every train and test row."""
    a = Analysis(spark, folder)
    keys = features.ROW_KEY
    weights = features.tfidf_weights(a.split.select(*keys, "tf"), a.vocabulary, keys)
    return weights.join(a.split.select(*keys, "source_text", "split"), keys).select(
        "dataset_id", "source_text", "split", "term", "weight"
    )


def label_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Class codes of the training targets, fitted on train rows."""
    return features.label_encoding(Analysis(spark, folder).split)


def nb_model(spark: SparkSession, folder: str) -> DataFrame:
    """Bernoulli naive Bayes term probabilities per batch and class, as the stored model has them."""
    from textmood.session import fresh_folder
    from textmood.sources.models import save_model
    from textmood.sources.results import Run

    a = Analysis(spark, folder)
    with Run(spark, fresh_folder(spark, "model")) as results:
        _, stored = save_model(results, a.vocabulary, a.model)
    return stored.select(*a.model.columns)


def nb_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class of every held-out row."""
    return Analysis(spark, folder).predictions().select(*ROW_KEYS, "actual", "predicted")


def nb_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of the positive class for every held-out row."""
    return Analysis(spark, folder).predictions().select(*ROW_KEYS, "p_positive")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Four confusion cells per passing batch."""
    return metrics.confusion_matrix(Analysis(spark, folder).confusion_counts)


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy, precision, recall and F1 per passing batch."""
    return metrics.classification_metrics(Analysis(spark, folder).confusion_counts)


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points of each passing batch's hard predictions."""
    return Analysis(spark, folder).roc_curve


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under each passing batch's ROC curve."""
    a = Analysis(spark, folder)
    return a.passing.join(metrics.roc_auc(a.roc_curve), "dataset_id", "left").select("dataset_id", "auc")


def discriminative_terms(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Terms whose presence most favours each class, per batch."""
    return classifier.discriminative_terms(Analysis(spark, folder).model, k)


def model_lexicon_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test rows where the classifier disagrees with the lexicon."""
    a = Analysis(spark, folder)
    wrong = a.predictions(rows=a.split, keep=("split",)).where(F.col("predicted") != F.col("actual"))
    return wrong.select(*ROW_KEYS, "split", F.col("actual").alias("target"), "predicted")


def cross_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of each passing batch's classifier on all its training rows, in twenty folds."""
    a = Analysis(spark, folder)
    return crossvalidation.fold_accuracy(a.folds, a.passing, max_terms=a.max_terms)


def decision_threshold_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """From which model score a text is best called positive, per passing batch.

    Publishes the thresholds with the batches' models and ROC points in
    ``out``, by default a new folder.
    """
    from textmood.session import fresh_folder
    from textmood.sources.models import save_model
    from textmood.sources.results import Run

    a = Analysis(spark, folder)
    with Run(spark, out or fresh_folder(spark, "thresholds")) as results:
        save_model(results, a.vocabulary, a.model)
        points = results.store("score_points", metrics.score_points(crossvalidation.fold_scores(a.folds, max_terms=a.max_terms)))
        return results.store("thresholds", metrics.decision_thresholds(points))


def linear_classifier_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Logistic regression on each batch's TF-IDF weights against naive Bayes, on the same test rows.

    Publishes weights, intercepts and predictions in ``out``, by default a new folder.
    """
    from textmood.plans import jobs
    from textmood.session import fresh_folder
    from textmood.sources.results import Run

    with Run(spark, out or fresh_folder(spark, "linear-models")) as results:
        return jobs.linear_classifier_job(Analysis(spark, folder), results)


def opinion_themes_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """What the texts of each batch are about: themes with their typical words and sentiment.

    Publishes every text's theme in ``out``, by default a new folder.
    """
    from textmood.plans import jobs
    from textmood.session import fresh_folder
    from textmood.sources.results import Run

    with Run(spark, out or fresh_folder(spark, "themes")) as results:
        return jobs.opinion_themes_job(Analysis(spark, folder), results)


# ---- current posts --------------------------------------------------------------
def topic_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment per collection topic over current posts."""
    return posts.topic_sentiment(Analysis(spark, folder).scored_posts)


def daily_sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment per UTC posting day over current posts."""
    return posts.daily_sentiment_trend(Analysis(spark, folder).scored_posts)


def author_sentiment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment profile of each author's current posts."""
    return posts.author_sentiment_profile(Analysis(spark, folder).scored_posts)


def language_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment per source language tag, with the lexicon's reach."""
    return posts.language_sentiment(Analysis(spark, folder).scored_posts)


def aspect_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Which things the posts of each topic praise or complain about."""
    a = Analysis(spark, folder)
    scored = posts.score_posts(a.valid_current_posts, a.lexicon, keep_heads=True)
    return aspects.aspect_sentiment(scored, a.lexicon, a.lemmatizer, a.stopwords)


def repost_amplification(spark: SparkSession, folder: str) -> DataFrame:
    """How far each post was repeated, and with which opinions."""
    return posts.repost_amplification(Analysis(spark, folder).scored_posts)


def author_topic_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and mean polarity of every author in every topic."""
    return posts.author_topic_matrix(Analysis(spark, folder).scored_posts)


def language_backfill_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fill in missing language tags by a model of tagged posts; publish them in ``out``, by default a new folder."""
    from textmood.session import fresh_folder
    from textmood.sources.results import Run

    a = Analysis(spark, folder)
    rows = a.valid_current_posts.select("post_id", "lang", clean_expr(F.col("body")).alias("cleaned_text"))
    held_out = features.split_column("cleaned_text", a.seed, a.test_fraction) == "test"
    with Run(spark, out or fresh_folder(spark, "languages")) as results:
        return results.store("languages", languages.fill_languages(rows, held_out))


def model_drift_by_week(
    spark: SparkSession, folder: str, cutoff: str = "2026-04-01 00:00:00", model_dataset: int | None = None
) -> DataFrame:
    """Weekly agreement between the lexicon and a model that was trained before ``cutoff``."""
    from textmood.plans import incremental

    return incremental.weekly_agreement(Analysis(spark, folder), cutoff, model_dataset)


def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct authors per topic."""
    return posts.approx_distinct_authors(Analysis(spark, folder).current_posts)


def approx_polarity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile polarity per topic."""
    return posts.approx_polarity_quantiles(Analysis(spark, folder).scored_posts)


def sampled_sentiment_shares(
    spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 26105111
) -> DataFrame:
    """Label shares per topic estimated from a seeded sample of current posts."""
    a = Analysis(spark, folder)
    sample = posts.sample_posts(a.valid_current_posts, fraction, seed)
    return posts.sampled_sentiment_shares(posts.score_posts(sample, a.lexicon))


def negative_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Topic-days with an unusually high negative share."""
    return posts.negative_spike_alerts(Analysis(spark, folder).scored_posts)


def top_words_by_topic(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The most frequent lemmas of each topic over current posts."""
    a = Analysis(spark, folder)
    toks = words.with_tokens(
        a.valid_current_posts.withColumn("cleaned_text", clean_expr(F.col("body"))), a.stopwords
    ).select("topic", "tokens")
    lem = words.lemmatize(toks, a.lemmatizer, ["topic"])
    return words.top_lemmas(words.lemma_counts(lem, ["topic"]), ["topic"], k)


# ---- shared text tables -------------------------------------------------------------
def documents_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Label shares of the distinct texts of the shared documents table."""
    a = Analysis(spark, folder)
    docs = a.tables.documents.where(F.col("text").isNotNull()).select("text").distinct()
    scored = sentiment.add_scores(docs.withColumn("cleaned_text", clean_expr(F.col("text"))), "cleaned_text", a.lexicon)
    label = F.col("label")
    totals = scored.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(label == lab).alias(lab) for lab in reports.LABELS],
    )
    rows = F.array(*[F.struct(F.lit(lab).alias("label"), F.col(lab).alias("n")) for lab in reports.LABELS])
    return totals.select("total", F.explode(rows).alias("r")).select(
        "r.label", "r.n", ratio(F.col("r.n"), F.col("total")).alias("share")
    )


def conversations_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment of conversation turns by speaker role."""
    a = Analysis(spark, folder)
    turns = a.tables.conversations.where(F.col("text").isNotNull()).select("role", "text")
    scored = sentiment.add_scores(turns.withColumn("cleaned_text", clean_expr(F.col("text"))), "cleaned_text", a.lexicon)
    label = F.col("label")
    return scored.groupBy("role").agg(
        F.count(F.lit(1)).alias("turns"),
        F.count_if(label == "Positive").alias("n_positive"),
        F.count_if(label == "Neutral").alias("n_neutral"),
        F.count_if(label == "Negative").alias("n_negative"),
        F.avg("polarity").alias("avg_polarity"),
    )


# ---- jobs that store tables ---------------------------------------------------------
def word_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store each batch's word statistics; return its top words."""
    from textmood.plans import jobs
    from textmood.session import fresh_folder
    from textmood.sources.results import Run

    a = Analysis(spark, folder)
    a.persist_core()
    try:
        with Run(spark, fresh_folder(spark, "word-report")) as results:
            return jobs.word_report_job(a, results)
    finally:
        a.release()


def classifier_job(
    spark: SparkSession, folder: str, reuse_model: bool = False, out: str | None = None
) -> DataFrame:
    """Train, evaluate and store a classifier per passing batch.

    Results go to ``out``, by default a new folder. With ``reuse_model`` a
    model that an earlier run left in ``out`` is used instead of training.
    """
    from textmood.plans import jobs
    from textmood.session import fresh_folder
    from textmood.sources.results import Run

    with Run(spark, out or fresh_folder(spark, "classifier")) as results:
        return jobs.classifier_job(Analysis(spark, folder), results, reuse_model)


def report_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the summary, counts and distribution tables; read the summary back."""
    from textmood.session import fresh_folder
    from textmood.sources.results import Run, read_published

    a = Analysis(spark, folder)
    a.persist_core()
    out = fresh_folder(spark, "reports")
    try:
        with Run(spark, out) as results:
            results.store("sentiment_counts", reports.sentiment_counts(a.scored))
            results.store("sentiment_distribution", reports.sentiment_distribution(a.scored))
            results.store("run_summary", a.run_summary)
    finally:
        a.release()
    return read_published(spark, out, "run_summary")


def model_roundtrip(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Predict held-out rows with the model stored in ``model_path``, training one when there is none."""
    from textmood.session import fresh_folder
    from textmood.sources.models import load_model, model_exists, save_model
    from textmood.sources.results import Run

    a = Analysis(spark, folder)
    path = model_path or fresh_folder(spark, "model")
    if not model_exists(spark, path):
        with Run(spark, path) as results:
            save_model(results, a.vocabulary, a.model)
    _, model = load_model(spark, path)
    return a.predictions(model=model).select(*ROW_KEYS, "actual", "predicted")


def largest_model(model: DataFrame) -> int | None:
    """The batch whose model was trained on the most rows, ties to the smaller id."""
    rows = model.select("dataset_id", "class", "n_class").distinct().groupBy("dataset_id").agg(F.sum("n_class").alias("n"))
    best = rows.orderBy(F.desc("n"), "dataset_id").first()
    return best and best.dataset_id


def score_posts_with_model(
    spark: SparkSession, folder: str, model_dataset: int | None = None, model_path: str | None = None
) -> DataFrame:
    """Bulk inference: apply one batch's stored model to every current post.

    The model is taken from ``model_path``, where ``classifier_job`` or an
    earlier call left it; only if there is none is it trained and stored.
    By default the batch with the most train rows supplies the model.
    """
    from textmood.session import fresh_folder
    from textmood.sources.models import load_model, model_exists, save_model
    from textmood.sources.results import Run

    a = Analysis(spark, folder)
    path = model_path or fresh_folder(spark, "model")
    if not model_exists(spark, path):
        with Run(spark, path) as results:
            save_model(results, a.vocabulary, a.model)
    _, model = load_model(spark, path)
    chosen = model_dataset if model_dataset is not None else largest_model(model)
    one = F.lit(chosen).cast("bigint")
    rows = features.add_term_counts(
        a.valid_current_posts.where(one.isNotNull()).select("post_id", one.alias("dataset_id"), clean_expr(F.col("body")).alias("text")), "text"
    )
    scores = classifier.predict(rows, model.where(F.col("dataset_id") == one), ["dataset_id", "post_id"], broadcast_model=True)
    with Run(spark, fresh_folder(spark, "bulk-scores")) as results:
        return results.store("predictions", scores.select("post_id", "predicted", "p_positive"))


def incremental_model_update(spark: SparkSession, folder: str, cutoff: str = "2026-04-01 00:00:00") -> DataFrame:
    """Merge the counts of newly arrived train rows into a stored model."""
    from textmood.plans import incremental
    from textmood.session import fresh_folder

    a = Analysis(spark, folder)
    return incremental.update_from_cutoff(a, fresh_folder(spark, "nb-counts"), cutoff)


def scored_posts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """A stored table of every current post with its sentiment, merged by post id."""
    from textmood.plans import incremental
    from textmood.session import fresh_folder

    a = Analysis(spark, folder)
    store_ = incremental.ScoredPostStore(fresh_folder(spark, "scored-posts"), a.datasets, a.lexicon)
    store_.merge(a.posts)
    return store_.scored()


def heavy_hitter_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The most frequent lemmas over all current posts, in one bounded-memory pass."""
    a = Analysis(spark, folder)
    toks = words.with_tokens(
        a.valid_current_posts.withColumn("cleaned_text", clean_expr(F.col("body"))), a.stopwords
    ).select("tokens")
    return words.heavy_hitter_lemmas(toks, a.lemmatizer, k)


def reupload_sentiment_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Label shares of each batch against the previous upload of the same name."""
    a = Analysis(spark, folder)
    return reports.reupload_sentiment_drift(reports.sentiment_shares(a.scored, a.datasets), a.datasets)


def daily_sentiment_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each day's report still moved as late posts and edits arrived."""
    a = Analysis(spark, folder)
    return trends.daily_sentiment_revisions(a.posts, a.datasets, a.lexicon)


def emerging_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Words that newly rise in each topic, week by week, and whether their posts are favourable."""
    a = Analysis(spark, folder)
    return trends.emerging_words(trends.weekly_word_posts(a.scored_posts, a.lemmatizer, a.stopwords).checkpoint(), k)


def author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Authors by how far others spread their posts, directly and through further authors."""
    return influence.author_influence(Analysis(spark, folder).current_posts)


def lexicon_expansion_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Learn opinion words that the lexicon lacks, store the enlarged lexicon and score all posts with it."""
    from textmood.plans import jobs
    from textmood.session import fresh_folder
    from textmood.sources.results import Run

    with Run(spark, out or fresh_folder(spark, "lexicon-expansion")) as results:
        return jobs.lexicon_expansion_job(Analysis(spark, folder), results)


def batch_withdrawal_job(spark: SparkSession, folder: str, withdrawn: int | None = None) -> DataFrame:
    """Take a faulty upload, by default the newest, out of all stored results, and show what that changes per topic."""
    from textmood.plans import withdrawal
    from textmood.session import fresh_folder

    return withdrawal.batch_withdrawal_job(Analysis(spark, folder), fresh_folder(spark, "withdrawal"), withdrawn)


def _shared_text_sql(source: str, keys: str) -> str:
    from textmood.functions.text import clean_text_sql
    from textmood.operators.sentiment import scores_sql

    return scores_sql(f"SELECT *, {clean_text_sql('text')} AS cleaned_text FROM ({source})", keys.split(","))


# Reference SQL (DuckDB) for the shared-text reports.
DOCUMENTS_ENTRY_SQL = f"""
WITH s AS ({_shared_text_sql("SELECT DISTINCT text FROM documents WHERE text IS NOT NULL", "text")}),
t AS (SELECT count(*) AS total FROM s)
SELECT l.label, CAST(count(s.label) AS BIGINT) AS n,
  CASE WHEN any_value(t.total) > 0 THEN count(s.label) / any_value(t.total) END AS share
FROM (VALUES ('Positive'), ('Neutral'), ('Negative')) l(label)
CROSS JOIN t
LEFT JOIN s ON s.label = l.label
GROUP BY l.label
"""

CONVERSATIONS_SENTIMENT_SQL = f"""
WITH s AS ({_shared_text_sql(
    "SELECT row_number() OVER () AS rid, role, text FROM conversations WHERE text IS NOT NULL", "rid")})
SELECT role, CAST(count(*) AS BIGINT) AS turns,
  CAST(count(*) FILTER (WHERE label = 'Positive') AS BIGINT) AS n_positive,
  CAST(count(*) FILTER (WHERE label = 'Neutral') AS BIGINT) AS n_neutral,
  CAST(count(*) FILTER (WHERE label = 'Negative') AS BIGINT) AS n_negative,
  avg(polarity) AS avg_polarity
FROM s GROUP BY role
"""
