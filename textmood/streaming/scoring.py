"""Streaming scoring of posts as they arrive, and running reports over it.

Three streaming queries, each with its own checkpoint so it resumes after a
stop without loss or duplicates:

1. ``start_scoring`` reads post files in arrival order (declared schema),
   drops invalid bodies, keeps the first valid arrival of every
   ``post_id`` (smallest ``received_at``, ties by smallest body) and appends
   it, scored, to a Parquet file sink. Spark's file sink commits each
   micro-batch through its metadata log, so the sink holds every post once.
   First-arrival deduplication is a custom stateful operator
   (``applyInPandasWithState``): within one micro-batch the earliest row of
   a post must win, which ``dropDuplicates`` does not promise. Its state
   is the id of each post, dropped once redeliveries can no longer
   arrive (``retention``), and is kept by buckets of many posts.
2. ``start_label_counts`` keeps running (topic, label) counts over the sink.
3. ``start_hourly_windows`` counts posts per hour of posting and label. A
   post counts for its window only when it arrived at most ``lateness``
   after the window closed; that rule is applied to each row, so the
   result does not depend on micro-batch sizes. The watermark (lateness
   plus a margin) only decides when a window is final and emitted.

The two report streams read the scoring sink as a file stream, which sees
committed files only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from textmood.operators import posts
from textmood.operators.sentiment import Lexicon

POSTS_SCHEMA = (
    "post_id bigint, dataset_id bigint, body string, author string, topic string, lang string, "
    "posted_at timestamp, received_at timestamp, retweet_of bigint"
)
ARRIVAL_SCHEMA = (
    "post_id bigint, dataset_id bigint, body string, topic string, "
    "posted_at timestamp, received_at timestamp"
)
SINK_SCHEMA = (
    "post_id bigint, dataset_id bigint, topic string, posted_at timestamp, received_at timestamp, "
    "polarity double, subjectivity double, label string"
)
#: Groups that share the state of first arrivals, and what they keep of each post: its id and until when (ms).
BUCKETS = 1024
SEEN = np.dtype([("post_id", "<i8"), ("until", "<i8")])
EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
#: Partitions of a new stream's state, at most. Each writes files in every micro-batch, however few rows it has.
#: First arrivals are as many as the posts; the reports hold a few rows per topic or hour.
ARRIVAL_PARTITIONS, REPORT_PARTITIONS = 48, 8
STATE_PARTITIONS = "spark.sql.shuffle.partitions"
ARRIVAL_COLUMNS = ["post_id", "dataset_id", "body", "topic", "posted_at", "received_at"]


def _start(writer: DataStreamWriter, spark: SparkSession, path: str | None, partitions: int, **settings: str) -> StreamingQuery:
    """Start a stream whose state has at most ``partitions`` partitions; one that resumes keeps those it began with.

    A stream takes its settings from the session when it starts, so they are put back at once.
    """
    fewest = min(partitions, int(spark.conf.get(STATE_PARTITIONS)))
    wanted = {STATE_PARTITIONS: str(fewest), **settings}
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        return writer.start(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def read_post_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts files under ``source`` as a stream, oldest files first."""
    reader = spark.readStream.schema(POSTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _retention_ms(retention: str) -> int:
    amount, unit = retention.split()
    seconds = {"hours": 3600, "hour": 3600, "days": 86400, "day": 86400}[unit]
    return int(float(amount) * seconds * 1000)


def first_arrivals(stream: DataFrame, datasets: DataFrame, retention: str = "10 days", buckets: int = BUCKETS) -> DataFrame:
    """The first valid arrival of each post, emitted once.

    ``retention`` bounds how late a redelivery may come and still be
    recognised; it also bounds the state. Posts are dealt to ``buckets`` by a hash of
    their id, and Python is called once per bucket and micro-batch, not once per post.
    A stream that resumes from a checkpoint must keep its number of buckets.
    """
    keep_ms = _retention_ms(retention)

    def first(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(batches), ignore_index=True)
        seen = np.frombuffer(bytes(state.get[0]), SEEN) if state.exists else np.empty(0, SEEN)
        new = rows[~rows["post_id"].isin(seen["post_id"])]
        best = new.sort_values(["received_at", "body"], kind="mergesort").drop_duplicates("post_id")
        added = np.empty(len(best), SEEN)
        added["post_id"], added["until"] = best["post_id"], best["arrived_ms"] + keep_ms
        held = np.concatenate([seen[seen["until"] > state.getCurrentWatermarkMs()], added])
        if len(held):
            state.update((held.tobytes(),))
            state.setTimeoutTimestamp(int(held["until"].max()))
        elif state.exists:
            state.remove()
        yield best[ARRIVAL_COLUMNS]

    valid = posts.valid_posts(stream.select(*ARRIVAL_COLUMNS), datasets)
    return (
        valid.withColumn("arrived_ms", F.unix_millis("received_at"))
        .withColumn("bucket", F.pmod(F.xxhash64("post_id"), F.lit(buckets)))
        .withWatermark("received_at", retention)
        .groupBy("bucket")
        .applyInPandasWithState(
            first,
            outputStructType=ARRIVAL_SCHEMA,
            stateStructType="seen binary",
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
    )


def start_scoring(
    spark: SparkSession,
    source: str,
    datasets: DataFrame,
    lexicon: Lexicon,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    retention: str = "10 days",
    state_partitions: int = ARRIVAL_PARTITIONS,
) -> StreamingQuery:
    """Score first arrivals from ``source`` into the Parquet sink ``sink``.

    Processes what is available now and stops; starting again with the
    same ``checkpoint`` resumes with the files that arrived since.
    """
    arrivals = first_arrivals(read_post_stream(spark, source, max_files_per_trigger), datasets, retention)
    scored = posts.score_posts(arrivals, lexicon).select(*posts.SCORED_POST_COLUMNS)
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True)
    # A micro-batch without posts could only drop expired ids, which the next one with posts does as well.
    return _start(writer, spark, sink, state_partitions, **{EMPTY_BATCHES: "false"})


def read_sink_stream(spark: SparkSession, sink: str) -> DataFrame:
    return spark.readStream.schema(SINK_SCHEMA).parquet(sink)


def start_label_counts(spark: SparkSession, sink: str, out: str, checkpoint: str) -> StreamingQuery:
    """Running (topic, label) post counts over the scoring sink.

    The aggregation state lives in the checkpoint; after every micro-batch
    the full count table is written to ``out`` (overwriting), so ``out``
    always holds the counts of all posts processed so far.
    """
    counts = read_sink_stream(spark, sink).groupBy("topic", "label").agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish).trigger(availableNow=True)
    return _start(writer, spark, None, REPORT_PARTITIONS)


def _hours(text: str) -> float:
    amount, unit = text.split()
    return float(amount) * {"hours": 1, "hour": 1, "minutes": 1 / 60, "days": 24}[unit]


def start_hourly_windows(
    spark: SparkSession, sink: str, out: str, checkpoint: str, lateness: str = "2 hours"
) -> StreamingQuery:
    """Per one-hour posting window and label: count and mean polarity.

    Windows are tumbling UTC hours of ``posted_at``. A post counts only when
    ``received_at <= window end + lateness``. Each window is appended to
    ``out`` once the watermark has passed it and it can no longer change.
    """
    margin_h = _hours(lateness) + 2
    rows = read_sink_stream(spark, sink).withWatermark("posted_at", f"{int(margin_h * 60)} minutes")
    win = F.window("posted_at", "1 hour")
    late_ok = F.col("received_at") <= F.col("window.end") + F.expr(f"INTERVAL {int(_hours(lateness) * 60)} MINUTES")
    counts = (
        rows.withColumn("window", win)
        .where(late_ok)
        .groupBy("window", "label")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("polarity").alias("avg_polarity"))
        .select(F.col("window.start").alias("window_start"), "label", "n", "avg_polarity")
    )
    writer = counts.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True)
    return _start(writer, spark, out, REPORT_PARTITIONS)


def read_hourly_windows(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema("window_start timestamp, label string, n bigint, avg_polarity double").parquet(out)


def hourly_window_counts(rows: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Batch form of the hourly window rule over scored sink rows."""
    win = F.window("posted_at", "1 hour")
    late_ok = F.col("received_at") <= F.col("window.end") + F.expr(f"INTERVAL {int(_hours(lateness) * 60)} MINUTES")
    return (
        rows.withColumn("window", win)
        .where(late_ok)
        .groupBy(F.col("window.start").alias("window_start"), "label")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("polarity").alias("avg_polarity"))
    )


def finish_hourly_windows(spark: SparkSession, sink: str, out: str, lateness: str = "2 hours") -> DataFrame:
    """All windows once the input is complete: emitted ones plus those still open.

    When a bounded input ends, the last windows have not yet been passed
    by the watermark; they are closed here with the same per-row rule.
    """
    emitted = read_hourly_windows(spark, out)
    rows = spark.read.schema(SINK_SCHEMA).parquet(sink)
    remaining = hourly_window_counts(rows, lateness).join(
        emitted.select("window_start").distinct(), "window_start", "left_anti"
    )
    return emitted.unionByName(remaining)


def _first_arrivals_sql() -> str:
    from textmood.functions.text import clean_text_sql
    from textmood.operators.sentiment import scores_sql

    first = f"""
  SELECT post_id, dataset_id, topic, posted_at, received_at, {clean_text_sql('body')} AS cleaned_text FROM (
    SELECT p.*, row_number() OVER (PARTITION BY p.post_id ORDER BY p.received_at, p.body) AS r
    FROM posts p LEFT JOIN datasets d ON p.dataset_id = d.dataset_id
    WHERE p.body IS NOT NULL AND p.body <> '' AND (d.header IS NULL OR p.body <> d.header)
  ) WHERE r = 1"""
    return scores_sql(first, ["post_id"])


# Reference SQL (DuckDB): the final content of each stream equals these batch rules.
STREAMING_SCORING_SINK_SQL = f"""
SELECT post_id, dataset_id, topic, posted_at, received_at, polarity, subjectivity, label FROM ({_first_arrivals_sql()})
"""

STREAMING_LABEL_COUNTS_SQL = f"""
SELECT topic, label, CAST(count(*) AS BIGINT) AS n FROM ({_first_arrivals_sql()}) GROUP BY topic, label
"""

WINDOWED_SENTIMENT_STREAM_SQL = f"""
SELECT window_start, label, CAST(count(*) AS BIGINT) AS n, avg(polarity) AS avg_polarity
FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, posted_at) AS window_start FROM ({_first_arrivals_sql()}))
WHERE received_at <= window_start + INTERVAL 3 HOUR
GROUP BY window_start, label
"""
