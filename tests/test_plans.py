"""Physical plans: batch reports stay in the JVM and push work into the scan."""

from __future__ import annotations

import os

import pytest

from textmood.plans import runs
from textmood.plans.analysis import Analysis

JVM_ONLY = [
    "score_sentiment",
    "topic_sentiment",
    "word_frequencies",
    "label_collocations",
    "tfidf_vocabulary",
    "latest_post_versions",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(runs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_corpus_scan_is_pruned_and_filtered(spark, data_dir):
    plan = _plan(runs.prepare_corpus(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<post_id:bigint,dataset_id:bigint,body:string>" in plan
    assert "IsNotNull(body)" in plan


def test_split_covers_batches_that_are_too_small_to_train_on(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows, split = runs.training_set(spark, folder), runs.train_test_split(spark, folder)
    keys = ["dataset_id", "source_text"]
    assert split.count() == rows.count() and split.select(keys).exceptAll(rows.select(keys)).isEmpty()
    small = runs.training_gate(spark, folder).where("not passes and non_neutral > 0").select("dataset_id")
    assert split.join(small, "dataset_id", "left_semi").count() > 0
    assert runs.nb_predict(spark, folder).join(small, "dataset_id", "left_semi").isEmpty()


def test_corpus_is_spread_between_the_batch_join_and_scoring(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(runs.clean_text(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.index("regexp_replace") < plan.index("REBALANCE_PARTITIONS") < plan.index("SortMergeJoin")


def test_stages_are_stored_compressed_and_read_back(spark, data_dir):
    a = Analysis(spark, os.path.join(data_dir, "sf0.001"))
    for stage in (a.training, a.split, a.vocabulary, a.text_terms):
        assert stage.inputFiles() and all(path.endswith(".parquet") for path in stage.inputFiles())


def test_keywords_clean_every_text_once(spark, data_dir):
    plan = _plan(runs.document_keywords(spark, os.path.join(data_dir, "sf0.001")))
    assert "regexp_replace" not in plan


def test_reports_of_a_job_read_the_stored_scores(spark, data_dir):
    a = Analysis(spark, os.path.join(data_dir, "sf0.001"))
    a.persist_core()
    for stage in (a.scored, a.cleaned, a.polar_rows):
        assert "regexp_replace" not in _plan(stage) and "posts.parquet" not in "".join(stage.inputFiles())
