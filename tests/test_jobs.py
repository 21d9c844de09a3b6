"""Jobs that store tables: consistency with the direct reports and model round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from textmood.plans import jobs, runs
from textmood.plans.analysis import Analysis
from textmood.sources.results import Run, read_published


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_classifier_job_is_consistent(spark, folder, scratch):
    a = Analysis(spark, folder, min_rows=20)
    out = os.path.join(scratch, "cls")
    with Run(spark, out) as results:
        got = {r.dataset_id: r for r in jobs.classifier_job(a, results).collect()}
    assert got, "lowered gate should let a batch train"
    vocab = {r.dataset_id: r.n for r in a.vocabulary.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    for d, r in got.items():
        assert r.tn + r.fp + r.fn + r.tp == r.test_rows
        assert r.vocabulary == vocab[d]
    with Run(spark, out) as results:
        again = {r.dataset_id: r for r in jobs.classifier_job(Analysis(spark, folder, min_rows=20), results, reuse_model=True).collect()}
    assert again == got


def test_report_round_trip_equals_summary(spark, folder):
    got = sorted(map(tuple, runs.report_roundtrip(spark, folder).collect()))
    assert got == sorted(map(tuple, runs.run_summary(spark, folder).collect()))


def test_word_report_returns_top_words(spark, folder):
    got = sorted(map(tuple, runs.word_report_job(spark, folder).collect()))
    assert got == sorted(map(tuple, runs.top_words(spark, folder).collect()))


def test_word_tables_come_from_the_uploaded_records(spark, folder, scratch):
    batch = spark.read.parquet(f"{folder}/datasets.parquet").first().dataset_id
    # Texts made up for the test; no stored post has these words.
    records = spark.createDataFrame([(batch, "qqzebra qqzebra good"), (batch, "qqzebra bad")], "dataset_id bigint, text string")
    jobs.full_analysis_job(spark, folder, records, scratch)
    counts = {r.lemma: r.n for r in read_published(spark, scratch, "word_frequencies").collect()}
    assert counts == {"qqzebra": 3, "good": 1, "bad": 1}
    assert runs.nb_model(spark, folder).columns == Analysis(spark, folder).model.columns
