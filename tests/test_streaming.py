"""First arrivals of posts over a stream that stops and resumes."""

from __future__ import annotations

import datetime as dt

from textmood.operators.sentiment import Lexicon
from textmood.sources import english
from textmood.sources.tables import POSTS_COLUMNS
from textmood.streaming import scoring

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _posts(spark, rows):
    """Invented posts ``(post_id, hour of arrival, body)``."""
    full = [(i, 1, body, None, "t", None, START, START + dt.timedelta(hours=hour), None) for i, hour, body in rows]
    return spark.createDataFrame(full, scoring.POSTS_SCHEMA).select(*POSTS_COLUMNS)


def test_state_is_shared_by_buckets_and_survives_restarts(spark, tmp_path):
    source, sink, checkpoint = (str(tmp_path / name) for name in ("source", "sink", "checkpoint"))
    datasets = spark.createDataFrame([(1, "text")], "dataset_id long, header string")

    def run(rows):
        _posts(spark, rows).write.mode("append").parquet(source)
        arrivals = scoring.first_arrivals(scoring.read_post_stream(spark, source), datasets, buckets=4)
        query = arrivals.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink)
        query.awaitTermination()
        return max(progress["stateOperators"][0]["numRowsTotal"] for progress in query.recentProgress)

    first = [(i, 2, "b") for i in range(300)] + [(i, 1, "c") for i in range(100)] + [(i, 1, "a") for i in range(50)] + [(7, 0, "text")]
    assert run(first) <= 4
    assert run([(i, 30, "again") for i in range(200, 400)]) <= 4
    got = {r.post_id: r.body for r in spark.read.parquet(sink).collect()}
    want = {i: "a" if i < 50 else "c" if i < 100 else "b" if i < 300 else "again" for i in range(400)}
    assert got == want and spark.read.parquet(sink).count() == 400


def test_scoring_runs_no_micro_batch_without_posts(spark, tmp_path):
    source, sink, checkpoint = (str(tmp_path / name) for name in ("source", "sink", "checkpoint"))
    datasets = spark.createDataFrame([(1, "text")], "dataset_id long, header string")
    lexicon = Lexicon.from_table(english.word_tables(spark)["lexicon"])
    before = spark.conf.get(scoring.EMPTY_BATCHES)
    for hour in (1, 30):
        _posts(spark, [(i + hour, hour, "a good day") for i in range(20)]).write.mode("append").parquet(source)
        query = scoring.start_scoring(spark, source, datasets, lexicon, sink, checkpoint)
        query.awaitTermination()
        assert [progress["numInputRows"] > 0 for progress in query.recentProgress if "addBatch" in progress["durationMs"]] == [True]
    assert spark.conf.get(scoring.EMPTY_BATCHES) == before
    assert spark.read.parquet(sink).select("post_id").distinct().count() == spark.read.parquet(sink).count() == 40


def test_streams_begin_with_few_state_partitions(spark, tmp_path):
    source, sink = str(tmp_path / "source"), str(tmp_path / "sink")
    datasets = spark.createDataFrame([(1, "text")], "dataset_id long, header string")
    lexicon = Lexicon.from_table(english.word_tables(spark)["lexicon"])
    _posts(spark, [(i, 1, "a good day") for i in range(20)]).write.parquet(source)
    before = spark.conf.get(scoring.STATE_PARTITIONS)
    spark.conf.set(scoring.STATE_PARTITIONS, "20")
    try:
        streams = [
            (scoring.start_scoring, (source, datasets, lexicon, sink, f"{tmp_path}/c1", None, "10 days", 6), 6),
            (scoring.start_label_counts, (sink, f"{tmp_path}/counts", f"{tmp_path}/c2"), 8),
            (scoring.start_hourly_windows, (sink, f"{tmp_path}/hours", f"{tmp_path}/c3"), 8),
        ]
        for start, given, partitions in streams:
            query = start(spark, *given)
            query.awaitTermination()
            assert query.recentProgress[0]["stateOperators"][0]["numShufflePartitions"] == partitions
            assert spark.conf.get(scoring.STATE_PARTITIONS) == "20"
    finally:
        spark.conf.set(scoring.STATE_PARTITIONS, before)
    assert [tuple(row) for row in spark.read.parquet(f"{tmp_path}/counts").collect()] == [("t", "Positive", 20)]
