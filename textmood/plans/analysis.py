"""One analysis over a folder of input tables, built lazily stage by stage.

``Analysis`` names each stage of the three flows once (corpus, scores,
word statistics, training rows, split, vocabulary, model, predictions) so
that every report and job reads the same definitions. Stages are lazy
DataFrames, except that the training rows, the split and the vocabulary are
stored (as Parquet below ``spark.checkpoint.dir``) and read back: the
model and every evaluation read them, so the scoring is not recomputed
per branch, and a lost executor does not send the model stages back to
the raw posts. Jobs call
``persist_core`` to keep the scored corpus across their several writes.
"""

from __future__ import annotations

from functools import cached_property
from types import SimpleNamespace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmood.functions.lookup import word_list
from textmood.functions.text import clean_text
from textmood.operators import classifier, corpus, crossvalidation, features, metrics, posts, reports, sentiment, words
from textmood.session import NoSharedFolder, fresh_folder
from textmood.sources.tables import Tables

MAX_STOPWORDS = 100_000
ROW_KEYS = ["dataset_id", "source_text"]


class Analysis:
    """Lazily built stages of the analysis of one input folder, or of ``tables`` given as attributes."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str = "",
        min_rows: int = features.MIN_TRAIN_ROWS,
        max_terms: int | None = features.MAX_TERMS,
        seed: str = features.SEED,
        test_fraction: float = features.TEST_FRACTION,
        tables: Tables | SimpleNamespace | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.tables = tables or Tables(spark, folder)
        self.min_rows = min_rows
        self.max_terms = max_terms
        self.seed = seed
        self.test_fraction = test_fraction
        self._persisted: list[DataFrame] = []

    # ---- word resources -------------------------------------------------
    @cached_property
    def lexicon(self) -> sentiment.Lexicon:
        return sentiment.Lexicon.from_table(self.tables.lexicon)

    @cached_property
    def stopwords(self) -> list[str]:
        return word_list(self.tables.stopwords, "word", MAX_STOPWORDS, "stopwords")

    @cached_property
    def lemmatizer(self) -> words.Lemmatizer:
        return words.Lemmatizer(self.tables.nouns, self.tables.noun_exceptions)

    # ---- first flow: corpus and scores ---------------------------------
    @cached_property
    def datasets(self) -> DataFrame:
        return self.tables.datasets

    @cached_property
    def posts(self) -> DataFrame:
        return self.tables.posts

    @cached_property
    def corpus(self) -> DataFrame:
        return corpus.prepare_corpus(self.posts, self.datasets)

    @cached_property
    def scored_with_heads(self) -> DataFrame:
        return sentiment.score_sentiment(self.corpus, self.lexicon, keep_heads=True)

    @cached_property
    def scored(self) -> DataFrame:
        return sentiment.score_sentiment(self.corpus, self.lexicon)

    def _cut(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` to the shared folder; persist it when the session has none."""
        if self.spark.sparkContext.getCheckpointDir():
            return df.checkpoint(eager=True)
        return self._persist(df)

    def _persist(self, df: DataFrame) -> DataFrame:
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(kept)
        return kept

    def store(self, df: DataFrame) -> DataFrame:
        """Store ``df`` in the shared folder and read it back; persist it when the session has none.

        Parquet takes a fraction of the space of a checkpoint, which keeps every row as it is in memory.
        """
        try:
            path = fresh_folder(self.spark, "stage")
        except NoSharedFolder:
            return self._persist(df)
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def use_scored(self, scored: DataFrame) -> None:
        """Start the later stages, word tables included, from an already scored (e.g. stored) corpus."""
        self.__dict__["scored"] = self.__dict__["cleaned"] = scored

    def persist_core(self) -> None:
        """Keep the scored corpus for the several reports a job writes."""
        self.use_scored(self.store(self.scored.select(*sentiment.SCORED_COLUMNS)))

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    # ---- second flow: words ---------------------------------------------
    @cached_property
    def cleaned(self) -> DataFrame:
        """Corpus rows with ``cleaned_text`` (no scores)."""
        return self.corpus.withColumn("cleaned_text", clean_text(F.col("text")))

    @cached_property
    def corpus_tokens(self) -> DataFrame:
        """``dataset_id, tokens`` of every corpus row (scores are not computed)."""
        return words.with_tokens(self.cleaned, self.stopwords).select("dataset_id", "tokens")

    @cached_property
    def labelled_tokens(self) -> DataFrame:
        """``dataset_id, label, tokens`` of every scored corpus row."""
        return words.with_tokens(self.scored, self.stopwords).select("dataset_id", "label", "tokens")

    @cached_property
    def lemmatized(self) -> DataFrame:
        return words.lemmatize(self.corpus_tokens, self.lemmatizer, ["dataset_id"])

    @cached_property
    def word_frequencies(self) -> DataFrame:
        return words.lemma_counts(self.lemmatized, ["dataset_id"])

    @cached_property
    def top_words(self) -> DataFrame:
        return words.top_lemmas(self.word_frequencies, ["dataset_id"], 10)

    @cached_property
    def text_terms(self) -> DataFrame:
        """Corpus rows with their term counts, stored: keywords read them several times."""
        return self.store(features.text_terms(self.cleaned))

    @cached_property
    def polar_rows(self) -> DataFrame:
        return self.scored.where(F.col("label").isin("Positive", "Negative"))

    @cached_property
    def label_term_weights(self) -> DataFrame:
        toks = words.with_tokens(self.polar_rows, self.stopwords).select("dataset_id", "label", "tokens")
        return words.label_term_weights(toks)

    @cached_property
    def label_collocations(self) -> DataFrame:
        counted = words.pair_counts(self.polar_rows.select("dataset_id", "label", "cleaned_text"), self.stopwords)
        return words.label_collocations(self._cut(counted))

    # ---- third flow: classifier -------------------------------------------
    @cached_property
    def training(self) -> DataFrame:
        """Training rows, stored: every model stage reads them several times."""
        return self.store(features.training_set(self.scored))

    @cached_property
    def gate(self) -> DataFrame:
        return features.training_gate(self.training, self.datasets, self.min_rows)

    @cached_property
    def all_split(self) -> DataFrame:
        """Every training row with its ``split``; the gate applies to the model stages only."""
        return features.train_test_split(self.training, None, self.seed, self.test_fraction)

    @cached_property
    def split(self) -> DataFrame:
        """Rows of passing batches with ``split`` and per-row term counts ``tf``."""
        rows = features.train_test_split(self.training, self.gate, self.seed, self.test_fraction)
        rows = features.with_row_key(rows, "source_text")
        return self.store(features.add_term_counts(rows, "text"))

    @cached_property
    def train_rows(self) -> DataFrame:
        return self.split.where(F.col("split") == "train")

    @cached_property
    def test_rows(self) -> DataFrame:
        return self.split.where(F.col("split") == "test")

    @cached_property
    def folds(self) -> DataFrame:
        """Rows of passing batches with their ``fold`` for cross-validation."""
        return self.split.withColumn("fold", crossvalidation.fold_column(F.col("text"), seed=self.seed))

    @cached_property
    def vocabulary(self) -> DataFrame:
        return self.store(features.fit_vocabulary(self.train_rows, self.max_terms))

    @cached_property
    def model(self) -> DataFrame:
        return classifier.fit_naive_bayes(self.train_rows, self.vocabulary)

    def predictions(self, model: DataFrame | None = None, rows: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
        """``dataset_id, source_text, actual, predicted, p_positive`` and the columns ``keep`` for ``rows``.

        Scoring is keyed by the compact row key; the text is joined back once.
        """
        rows = self.test_rows if rows is None else rows
        keys = features.ROW_KEY
        pred = classifier.predict(rows.select(*keys, "tf"), self.model if model is None else model, keys)
        return (
            rows.select(*keys, "source_text", F.col("target").alias("actual"), *keep)
            .join(pred, keys)
            .select(*ROW_KEYS, "actual", "predicted", "p_positive", *keep)
        )

    @cached_property
    def passing(self) -> DataFrame:
        return features.passing(self.gate)

    @cached_property
    def confusion_counts(self) -> DataFrame:
        return metrics.confusion_counts(self.predictions(), self.passing)

    @cached_property
    def roc_curve(self) -> DataFrame:
        return metrics.roc_curve(self.predictions(), self.passing)

    @cached_property
    def vocabulary_sizes(self) -> DataFrame:
        return self.vocabulary.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("trained_words"))

    @cached_property
    def run_summary(self) -> DataFrame:
        return reports.run_summary(self.scored, self.datasets, self.vocabulary_sizes)

    # ---- current posts ----------------------------------------------------
    @cached_property
    def current_posts(self) -> DataFrame:
        return posts.latest_post_versions(self.posts)

    @cached_property
    def valid_current_posts(self) -> DataFrame:
        return posts.valid_posts(self.current_posts, self.datasets)

    @cached_property
    def scored_posts(self) -> DataFrame:
        return posts.score_posts(self.valid_current_posts, self.lexicon)
