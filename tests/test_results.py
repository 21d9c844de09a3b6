"""Published runs: readers see one complete run, whatever happened before. Texts are made up for the tests."""

from __future__ import annotations

import os

import pytest

from textmood.plans import jobs
from textmood.sources.results import NothingPublished, Run, read_published

TABLES = ("scored", "sentiment_counts", "word_frequencies", "top_words", "vocabulary", "terms", "predictions", "run_summary")


def content(spark, folder):
    return {name: sorted(map(tuple, read_published(spark, folder, name).collect()), key=repr) for name in TABLES}


def test_a_new_run_replaces_the_whole_last_one(spark, scratch):
    with pytest.raises(NothingPublished):
        read_published(spark, scratch, "t")
    for rows in ([(1, "a"), (2, "b")], [(1, "a"), (2, "b")], [(2, "c")], []):
        with Run(spark, scratch) as results:
            stored = results.store("t", spark.createDataFrame(rows, "dataset_id int, x string"))
            results.store("totals", spark.createDataFrame([(len(rows),)], "n long"))
        for found in (stored, read_published(spark, scratch, "t")):
            assert sorted(map(tuple, found.collect())) == rows and found.schema == stored.schema
        assert read_published(spark, scratch, "totals").first().n == len(rows)


def test_a_stopped_run_stays_unseen(spark, scratch):
    with Run(spark, scratch) as results:
        results.store("t", spark.createDataFrame([(1, "old")], "dataset_id long, x string"))
    with pytest.raises(KeyError), Run(spark, scratch) as results:
        results.store("t", spark.createDataFrame([(1, "new"), (2, "new")], "dataset_id long, x string"))
        raise KeyError("stopped")
    assert read_published(spark, scratch, "t").collect() == [(1, "old")]


def test_an_analysis_stopped_between_tables_leaves_no_stale_rows(spark, data_dir, scratch, monkeypatch):
    folder = os.path.join(data_dir, "sf0.001")
    ids = [row.dataset_id for row in spark.read.parquet(f"{folder}/datasets.parquet").orderBy("dataset_id").collect()]
    rows = [(batch, f"{opinion} thing{i} of {batch}") for batch in ids for i, opinion in enumerate(["good", "bad", "terrible", "plain"] * 8)]
    records = spark.createDataFrame(rows, "dataset_id long, text string")
    fewer = records.where(records.dataset_id != ids[0])
    jobs.full_analysis_job(spark, folder, records, scratch, min_rows=10)
    before = content(spark, scratch)

    whole = jobs.classifier_job
    monkeypatch.setattr(jobs, "classifier_job", lambda *_: (_ for _ in ()).throw(InterruptedError("stopped")))
    with pytest.raises(InterruptedError):
        jobs.full_analysis_job(spark, folder, fewer, scratch, min_rows=10)
    assert content(spark, scratch) == before

    monkeypatch.setattr(jobs, "classifier_job", whole)
    returned = jobs.full_analysis_job(spark, folder, fewer, scratch, min_rows=10)
    jobs.full_analysis_job(spark, folder, fewer, f"{scratch}/uninterrupted", min_rows=10)
    after = content(spark, scratch)
    assert after == content(spark, f"{scratch}/uninterrupted")
    assert after["run_summary"] == sorted(map(tuple, returned.collect()))
    assert ids[0] in {row[0] for row in before["terms"]}
    assert not any(row[0] == ids[0] for name in TABLES[:-1] for row in after[name])


def test_every_batch_has_a_folder_with_a_subfolder_for_each_table(spark, scratch):
    with Run(spark, scratch) as results:
        for name in ("a", "b"):
            results.store(name, spark.createDataFrame([(7, 1), (8, 2)], "dataset_id long, n int"))
    for batch in (7, 8):
        found = os.listdir(f"{scratch}/{results.name}/batches/dataset_id={batch}")
        assert sorted(found) == ["table=a", "table=b"]
