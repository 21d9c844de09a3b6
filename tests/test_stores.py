"""Stored tables that are merged or read back: versions, CSV uploads, checked posts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from textmood.plans import incremental
from textmood.plans.incremental import PostVersionStore


def test_version_store_rerun_changes_nothing(spark, scratch):
    import datetime as dt

    t = dt.datetime(2026, 3, 1)
    rows = spark.createDataFrame(
        [(1, 10, "a", None, "x", "en", t, t, None), (1, 10, "b", None, "x", "en", t, t + dt.timedelta(hours=1), None)],
        "post_id bigint, dataset_id bigint, body string, author string, topic string, lang string, "
        "posted_at timestamp, received_at timestamp, retweet_of bigint",
    )
    s = PostVersionStore(spark, os.path.join(scratch, "v"))
    s.merge(rows)
    first = sorted(map(tuple, s.versions().collect()))
    s.merge(rows)
    assert sorted(map(tuple, s.versions().collect())) == first and first[0][2] == "b"


def test_csv_uploads_round_trip(spark, scratch):
    from textmood.sources.csv_text import read_csv_uploads, read_text_csv, write_text_csv

    # made-up upload bodies for the test: quotes, commas, newlines, header repeats
    bodies = ['he said "hi", ok', "two\nlines", "text", " text", "", None, "a,b", "café ½", "\r\nx"]
    root = os.path.join(scratch, "uploads")
    df = spark.createDataFrame([(b,) for b in bodies], "text string")
    write_text_csv(df, "text", os.path.join(root, "dataset_id=7"))
    write_text_csv(df.limit(3), " body", os.path.join(root, "dataset_id=8"))
    batches = spark.createDataFrame([(7, "text"), (8, " body")], "dataset_id long, header string")
    got = sorted(map(tuple, read_csv_uploads(spark, root, batches).collect()))
    want = sorted([(7, b) for b in bodies if b not in (None, "", "text")] + [(8, b) for b in bodies[:3]])
    assert got == want
    one, header = read_text_csv(spark, os.path.join(root, "dataset_id=8"))
    assert header == " body" and sorted(r.text for r in one.collect()) == sorted(bodies[:3])


def test_csv_batches_per_file_reader(spark, scratch):
    from textmood.sources.csv_text import read_csv_batches, write_text_csv

    # made-up upload bodies for the test
    a = os.path.join(scratch, "a")
    b = os.path.join(scratch, "b")
    write_text_csv(spark.createDataFrame([("x",), ("Text",), ("text",)], "text string"), "Text", a)
    write_text_csv(spark.createDataFrame([("y",), ("y",)], "text string"), "tweet", b)
    got = sorted(map(tuple, read_csv_batches(spark, {1: a, 2: b}).collect()))
    assert got == [(1, "text"), (1, "x"), (2, "y"), (2, "y")]


def test_checked_posts_split_every_row_once(spark, scratch):
    import datetime as dt

    from textmood.operators.corpus import write_checked_posts

    t = dt.datetime(2026, 3, 1)
    posts = spark.createDataFrame(
        [(1, 10, "ok"), (2, 10, None), (3, 10, "h"), (4, 99, "ok"), (5, 10, " "), (5, 10, " ")],
        "post_id long, dataset_id long, body string",
    ).withColumn("received_at", F.lit(t))
    datasets = spark.createDataFrame([(10, "h")], "dataset_id long, header string")
    clean, quarantine = os.path.join(scratch, "clean"), os.path.join(scratch, "q")
    write_checked_posts(posts, datasets, clean, quarantine)
    assert sorted(r.post_id for r in spark.read.parquet(clean).collect()) == [1]
    q = sorted((r.post_id, r.reason) for r in spark.read.parquet(quarantine).collect())
    assert q == [(2, "null_body"), (3, "header_repeat"), (4, "unknown_dataset"), (5, "blank_body"), (5, "blank_body")]


def test_first_arrivals_are_grouped_without_shuffling_texts(spark):
    rows = [(1, "aa", 5), (1, "aa", 3), (2, "aa", 4), (1, "bb", 9)]
    posts = spark.createDataFrame(rows, "dataset_id long, body string, received_at long")
    found = incremental.first_received(posts)
    assert sorted(r.first_received for r in found.collect()) == [3, 4, 9]
    exchanges = [line for line in found._jdf.queryExecution().sparkPlan().toString().splitlines() if "HashAggregate" in line]
    assert exchanges and not any("body" in line or "source_text" in line for line in exchanges)
