"""Stored tables that are updated by merging new rows.

``ScoredPostStore`` keeps every current post with its sentiment: merging a
load of posts upserts by ``post_id`` (the newest ``received_at`` wins),
rescores only the posts the load touches and drops posts whose current
version is invalid.

``CountStore`` keeps naive Bayes counts (class counts and per class-term
document counts). New train rows are merged by adding their counts, so a
model is updated without retraining from scratch; re-merging a batch that
was already merged changes nothing.

Both write each new state as a new ``version=N`` partition of their
tables (copy-on-write) and read the highest version, so a merge that fails
half way leaves the previous state readable. Re-running a merge rewrites
the same version partition.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmood.operators import classifier, features, posts
from textmood.operators.sentiment import Lexicon
from textmood.plans.analysis import Analysis
from textmood.sources.tables import POSTS_COLUMNS

SCORED_POST_SCHEMA = (
    "post_id bigint, dataset_id bigint, topic string, posted_at timestamp, received_at timestamp, "
    "polarity double, subjectivity double, label string"
)
VERSION_SCHEMA = (
    "post_id bigint, dataset_id bigint, body string, author string, topic string, lang string, "
    "posted_at timestamp, received_at timestamp, retweet_of bigint"
)


class _Versioned:
    """Tables under ``folder`` written as ``version=N`` partitions."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.version = self._latest_version()

    def _latest_version(self) -> int:
        try:
            row = self.spark.read.parquet(f"{self.folder}/_versions").agg(F.max("v")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0
        return int(row[0] or 0)

    def _read(self, name: str, schema: str) -> DataFrame:
        if self.version == 0:
            return self.spark.createDataFrame([], schema)
        return (
            self.spark.read.schema(f"{schema}, version int")
            .parquet(f"{self.folder}/{name}")
            .where(F.col("version") == self.version)
            .drop("version")
        )

    def _write(self, name: str, df: DataFrame, version: int) -> None:
        (
            df.withColumn("version", F.lit(version))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("version")
            .parquet(f"{self.folder}/{name}")
        )

    def _commit(self, version: int) -> None:
        """Publish ``version`` after all its tables are written."""
        self._write("_versions", self.spark.range(1).select(F.lit(version).alias("v")), version)
        self.version = version


class PostVersionStore(_Versioned):
    """The current version of every post, upserted by ``post_id``."""

    def versions(self) -> DataFrame:
        return self._read("versions", VERSION_SCHEMA)

    def merge(self, incoming: DataFrame) -> None:
        """Upsert a load of posts rows; the newest ``received_at`` wins."""
        merged = posts.merge_post_versions(self.versions(), incoming.select(*POSTS_COLUMNS))
        version = self.version + 1
        self._write("versions", merged, version)
        self._commit(version)


class ScoredPostStore(_Versioned):
    """Current posts with their sentiment, upserted by ``post_id``."""

    def __init__(self, folder: str, datasets: DataFrame, lexicon: Lexicon):
        super().__init__(datasets.sparkSession, folder)
        self.datasets = datasets
        self.lexicon = lexicon

    def versions(self) -> DataFrame:
        return self._read("versions", VERSION_SCHEMA)

    def scored(self) -> DataFrame:
        return self._read("scored", SCORED_POST_SCHEMA)

    def merge(self, incoming: DataFrame) -> None:
        """Upsert a load of posts rows and rescore the posts it touches."""
        incoming = incoming.select(*POSTS_COLUMNS)
        merged = posts.merge_post_versions(self.versions(), incoming)
        touched = incoming.select("post_id").distinct()
        rescored = posts.score_posts(
            posts.valid_posts(merged.join(touched, "post_id", "left_semi"), self.datasets), self.lexicon
        ).select(*posts.SCORED_POST_COLUMNS)
        kept = self.scored().join(touched, "post_id", "left_anti")
        version = self.version + 1
        self._write("versions", merged, version)
        self._write("scored", kept.unionByName(rescored), version)
        self._commit(version)


CLASS_SCHEMA = "dataset_id bigint, class int, n_class bigint"
TERM_SCHEMA = "dataset_id bigint, class int, term string, df bigint"
MERGED_SCHEMA = "batch string"


class CountStore(_Versioned):
    """Naive Bayes counts updated by merging the counts of new train rows."""

    def classes(self) -> DataFrame:
        return self._read("classes", CLASS_SCHEMA)

    def terms(self) -> DataFrame:
        return self._read("terms", TERM_SCHEMA)

    def has_merged(self, batch: str) -> bool:
        return not self._read("merged", MERGED_SCHEMA).where(F.col("batch") == batch).isEmpty()

    def merge(self, train_rows: DataFrame, batch: str) -> bool:
        """Add the counts of ``train_rows`` (with ``tf``); False if ``batch`` was merged before."""
        if self.has_merged(batch):
            return False
        new_classes = classifier.class_counts(train_rows)
        new_terms = classifier.term_class_counts(train_rows)
        classes = classifier.merge_counts(self.classes(), new_classes, ["dataset_id", "class"], "n_class")
        terms = classifier.merge_counts(self.terms(), new_terms, ["dataset_id", "class", "term"], "df")
        merged = self._read("merged", MERGED_SCHEMA).unionByName(
            self.spark.createDataFrame([(batch,)], MERGED_SCHEMA)
        )
        version = self.version + 1
        self._write("classes", classes.select("dataset_id", F.col("class").cast("int"), "n_class"), version)
        self._write("terms", terms.select("dataset_id", F.col("class").cast("int"), "term", "df"), version)
        self._write("merged", merged, version)
        self._commit(version)
        return True

    def model(self) -> DataFrame:
        """The model over every term seen in any merged train row (no cap)."""
        terms = self.terms()
        vocabulary = terms.select("dataset_id", "term").distinct()
        return classifier.model_from_counts(self.classes(), terms, vocabulary)


def utc_micros(text: str) -> int:
    """Microseconds since the epoch of a UTC date-time like ``2026-04-01 00:00:00``.

    Parsed here rather than by Spark, whose parsing follows the session
    time zone.
    """
    import datetime as dt

    moment = dt.datetime.fromisoformat(text)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return int(moment.timestamp()) * 1_000_000 + moment.microsecond


def first_received(posts_rows: DataFrame) -> DataFrame:
    """Per row key (batch and body): the earliest arrival of that text."""
    arrivals = features.with_row_key(posts_rows, "body").select(*features.ROW_KEY, "received_at")
    return arrivals.groupBy(*features.ROW_KEY).agg(F.min("received_at").alias("first_received"))


def train_rows_before(analysis: Analysis, cutoff: str) -> tuple[DataFrame, Column]:
    """Train rows with ``first_received``, and the condition that a row arrived before ``cutoff``.

    A train row's arrival is the earliest ``received_at`` of the posts rows
    carrying its batch and text.
    """
    rows = analysis.train_rows.join(first_received(analysis.posts), features.ROW_KEY)
    return rows, F.col("first_received") < F.timestamp_micros(F.lit(utc_micros(cutoff)))


def update_from_cutoff(analysis: Analysis, folder: str, cutoff: str) -> DataFrame:
    """Store counts of train rows that arrived before ``cutoff``, then merge the rest; return the merged model."""
    rows, before = train_rows_before(analysis, cutoff)
    # Both merges count classes and terms, so arrivals are looked up once for all four.
    rows = analysis.store(rows.select("dataset_id", "target", "tf", before.alias("early")))
    state = CountStore(analysis.spark, folder)
    state.merge(rows.where("early"), f"before {cutoff}")
    state.merge(rows.where("NOT early"), f"from {cutoff}")
    return state.model()


def weekly_agreement(analysis: Analysis, cutoff: str, batch: int | None = None) -> DataFrame:
    """How well a model fitted on one batch's rows from before ``cutoff`` agrees with the lexicon on later posts.

    Judged are posts of all batches from ``cutoff`` on that aren't neutral and
    whose cleaned text no fitted row has. By default the batch with the most
    train rows supplies the model; without such rows there is no output.
    """
    since = F.timestamp_micros(F.lit(utc_micros(cutoff)))
    if batch is None:
        sizes = analysis.train_rows.groupBy("dataset_id").count().orderBy(F.desc("count"), "dataset_id").first()
        batch = sizes and sizes.dataset_id
    rows, before = train_rows_before(analysis, cutoff)
    one = F.lit(batch).cast("bigint")
    fitted = rows.where(before & (F.col("dataset_id") == one)).checkpoint()
    model = classifier.fit_naive_bayes(fitted, features.fit_vocabulary(fitted, analysis.max_terms))
    later = analysis.scored_posts.where((F.col("posted_at") >= since) & (F.col("polarity") != 0)).select(
        "post_id", one.alias("dataset_id"), F.col("cleaned_text").alias("text"), "posted_at", (F.col("polarity") > 0).cast("int").alias("target")
    )
    seen = features.with_row_key(fitted.select("dataset_id", "text"), "text").select(*features.ROW_KEY).distinct()
    unseen = features.with_row_key(later, "text").join(seen, features.ROW_KEY, "left_anti").checkpoint()
    keys = ["dataset_id", "post_id"]
    found = classifier.predict(features.add_term_counts(unseen, "text"), model, keys, broadcast_model=True)
    return posts.agreement_by_week(unseen.join(found, keys), since)
