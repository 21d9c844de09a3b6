"""All stages on a small folder of documents, insults and credentials that are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from textmood.llm import mixing
from textmood.session import fresh_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, _key string"
SECRET = "Zq8Lm2Vb9Rt4Wz7Kp3Nd6Xc5"


@pytest.fixture(scope="module")
def folder(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("bcdfgaeiou", k=6)) for _ in range(900)]
    rows = []
    for i in range(160):
        text = rng.choices(words, k=rng.choice([20, 90, 700]))
        if i % 8 == 0:
            text[5] = "zorgling"
        if i % 20 == 1:
            text[7] = f"password={SECRET}"
        rows.append((i, " ".join(text), "en", "abc"[i % 3] if i % 9 else None, 0, 0.5, "k"))
    near = [(200 + i, rows[i][1].title(), *rows[i][2:]) for i in range(2, 160, 40)]
    odd = [(300, None, None, None, None, None, None), (301, "", "", "", 0, None, None), (None, "no key here", None, "a", None, 1.0, None), rows[3], rows[3]]
    path = fresh_folder(spark, "test-corpus")
    spark.createDataFrame(rows + near + odd, SCHEMA).repartition(4).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i % 8 == 0)) for i in range(160)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    after = {}
    for name, stage in corpus_pipeline.STAGES:
        path = fresh_folder(spark, "test-stage")
        stage(spark, docs, folder).write.parquet(path)
        before, docs = docs, spark.read.parquet(path)
        after[name] = docs
        if name != "packing":
            assert docs.columns == before.columns
    texts = {name: [row.text for row in found.collect()] for name, found in after.items() if name != "packing"}

    kept = Counter(row.doc_id for row in after["toxicity"].collect())
    assert not any(i in kept for i in range(0, 160, 8)) and sum(i in kept for i in range(160)) == 140 and kept[3] == 3

    unique = {row.doc_id for row in after["near duplicates"].collect()}
    assert all((i in unique) and (200 + i not in unique) for i in range(2, 160, 40) if i % 8)
    assert None in unique and len(unique) == after["near duplicates"].count()

    assert any(SECRET in (text or "") for text in texts["near duplicates"]) and not any(SECRET in (text or "") for text in texts["secrets"])

    whole = {row.doc_id: row.text for row in after["secrets"].collect()}
    assert all(row.text.strip() in whole[row.doc_id] and row.n_chars == len(row.text) for row in after["mixing"].collect())

    pieces = after["packing"].select("doc_id", "length", "sequence_id", "offset").collect()
    assert pieces and max(row.offset + row.length for row in pieces) <= 1024


def test_the_run_packs_what_the_stages_keep(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 0 and not packed.where(F.col("doc_id") % 8 == 0).where("doc_id < 160").count()


def test_mixed_texts_are_contiguous(spark):
    rng = random.Random(2)
    texts = {i: "  " * (i % 2) + " ".join(f"{i}w{j}" for j in range(rng.choice([1, 130, 1000]))) for i in range(90)}
    docs = spark.createDataFrame([(i, text, "abc"[i % 3]) for i, text in texts.items()], "doc_id long, text string, source string")
    found = mixing.mixed_texts(docs).collect()
    assert all(row.text.strip() in texts[row.doc_id] for row in found)
    assert any(len(row.text) < len(texts[row.doc_id]) // 2 for row in found)
    mix = mixing.mix_sources(docs).pieces.agg(F.sum("words")).first()[0]
    assert sum(len(row.text.split()) for row in found) == mix


def test_runs_join_neighbours_only(spark):
    rng = np.random.default_rng(6)
    for _ in range(5):
        taken = sorted(rng.choice(12, rng.integers(1, 12), replace=False).tolist())
        pieces = F.array(*[F.struct(F.lit(10 * i).alias("first_word"), F.lit(10).alias("words")) for i in taken])
        found = spark.range(1).select(mixing.neighbour_runs(pieces)).first()[0]
        want = [len(run) * 10 for run in re.findall("1+", "".join(str(int(i in taken)) for i in range(12)))]
        assert [run.words for run in found] == want
        assert all(a.first_word + a.words < b.first_word for a, b in combinations(found, 2))
