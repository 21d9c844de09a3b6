"""Reading quoted CSV files in byte ranges, against Python's own reader. The records are made up for the tests."""

from __future__ import annotations

import csv
import os
import random

import pytest

from textmood.plans import jobs
from textmood.sources.csv_text import csv_records, read_text_csv
from textmood.sources.results import Run, read_published

PIECES = ["word", " ", ",", '"', '""', "\n", "\r\n", "\n\n", "é", "😀", "'", "\t", "#", "\\"]


@pytest.fixture()
def small_ranges(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, 700)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_file_in_many_ranges_gives_every_record(spark, scratch, small_ranges, end):
    rng = random.Random(1)
    records = ["".join(rng.choices(PIECES, k=rng.choice([0, 1, 5, 40]))) for _ in range(600)] + ["long \n" * 500, "end"]
    with open(f"{scratch}/a.csv", "w", newline="") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator=end)
        writer.writerow(["the\nheader", "other"])
        writer.writerows([text, i] for i, text in enumerate(records))
        file.write(end + "unquoted,1" + end)
    found = csv_records(spark, scratch)
    assert spark.read.text(scratch).rdd.getNumPartitions() > 20
    rows = sorted(found.collect(), key=lambda row: row.record)
    assert [row.record for row in rows] == list(range(1, len(records) + 3))
    assert [row.text for row in rows] == [text or None for text in records] + [None, "unquoted"]
    line = 3
    for row, text in zip(rows, records):
        assert row.line == line
        line += 1 + text.count("\n")


def test_files_and_folders_keep_their_own_records(spark, scratch, small_ranges):
    for batch, texts in ((3, ["a", "b\nc"]), (4, ["d"] * 400)):
        for part in range(2):
            spark.createDataFrame([('"head"',)], "value string").coalesce(1).write.mode("append").text(f"{scratch}/dataset_id={batch}")
            spark.createDataFrame([('"head"',), *((f'"{text}"',) for text in texts)], "value string").coalesce(1).write.mode("append").text(f"{scratch}/dataset_id={batch}")
    found = csv_records(spark, scratch).groupBy("dataset_id", "text").count().collect()
    assert sorted(map(tuple, found)) == [(3, "a", 2), (3, "b\nc", 2), (4, "d", 800)]


def test_the_first_column_is_the_text(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as file:
        file.write('Tweet,id\n"one, two",1\nTweet,id\n,3\nthree,4\n')
    records, header = read_text_csv(spark, f"{scratch}/a.csv")
    assert header == "Tweet" and sorted(row.text for row in records.collect()) == ["one, two", "three"]


def test_one_call_analyses_one_file_with_built_in_words(spark, scratch):
    with open(f"{scratch}/posts.csv", "w") as file:
        file.write("anything\ngreat phone\nterrible service\nterrible service\nanything\nthe phones\nnot good\n")
    row = jobs.single_csv_job(spark, f"{scratch}/posts.csv", f"{scratch}/out").first()
    assert (row.total_rows, row.positive_pct, row.negative_pct, row.trained_words) == (4, 25.0, 50.0, 0)
    assert (row.positive_share, row.negative_share) == ("25.0%", "50.0%")
    assert row.top_words == ["phone", "good", "great", "service", "terrible"]
    labels = {r.text: r.label for r in read_published(spark, f"{scratch}/out", "scored").collect()}
    assert labels == {"great phone": "Positive", "terrible service": "Negative", "the phones": "Neutral", "not good": "Negative"}


def test_an_empty_file_gives_an_empty_summary(spark, scratch):
    with open(f"{scratch}/posts.csv", "w") as file:
        file.write("text\n")
    row = jobs.single_csv_job(spark, f"{scratch}/posts.csv").first()
    assert row.total_rows == 0 and row.positive_pct is None and row.top_words == []


def test_unusable_records_are_found_with_their_lines(spark, scratch, small_ranges):
    records = ["fine", "the\nheader", "", " \t\n", "two\nlines", "?!\n", "The\nheader", None, "é"] * 60
    for batch in (1, 2):
        os.mkdir(f"{scratch}/dataset_id={batch}")
        with open(f"{scratch}/dataset_id={batch}/a.csv", "w", newline="") as file:
            file.write("\n".join(["\"the\nheader\"", *("" if text is None else f'"{text}"' for text in records)]) + "\n")
    with Run(spark, f"{scratch}/out") as results:
        found = jobs.upload_error_job(spark, scratch, results).collect()
    want, line = [], 3
    for number, text in enumerate(records, 1):
        reason = "blank" if not (text or "").strip() else {"the\nheader": "header_repeat", "?!\n": "no_words"}.get(text)
        want += [(batch, number, line, reason) for batch in (1, 2) if reason]
        line += 1 + (text or "").count("\n")
    assert sorted(map(tuple, found)) == sorted(want)
    assert read_published(spark, f"{scratch}/out", "upload_errors").count() == len(want)
