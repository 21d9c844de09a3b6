"""The filter audit against applying the filters one after the other, on small rows made up for the tests."""

from __future__ import annotations

import random
from itertools import permutations

from pyspark.sql import functions as F

from textmood.llm import filter_audit, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part string, failures long"


def applied(docs: list[dict], filters: str) -> dict[tuple[str, str, int], tuple[int, ...]]:
    """Apply the filters in every order, document by document."""
    found = {}
    for part in {doc["part"] for doc in docs}:
        own = [doc for doc in docs if doc["part"] == part]
        removed_by = dict.fromkeys(filters, 0)
        for order in map("".join, permutations(filters)):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [doc for doc in left if letter in doc["fails"]]
                before = [doc for doc in own if letter in doc["fails"] and all(doc is not other for other in left)]
                left = [doc for doc in left if letter not in doc["fails"]]
                removed_by[letter] += len(gone)
                alone = sum(doc["fails"] == {letter} for doc in own)
                lost = (sum(doc["good"] for doc in gone), sum(doc["toxic"] for doc in gone))
                found[part, order, step] = (len(left), len(gone), len(before), alone, *lost)
        for (name, order, step), counts in found.items():
            if name == part:
                found[name, order, step] = (*counts, removed_by[order[step - 1]])
    return found


def listed(rows: list) -> dict[tuple[str, str, int], tuple[int, ...]]:
    found = {(row.part, row.filter_order, row.step): tuple(row[name] for name in filter_audit.MEASURES) for row in rows}
    assert len(found) == len(rows)
    return found


def test_every_order_equals_applying_the_filters(spark):
    rng = random.Random(3)
    docs = [
        {"part": rng.choice(["a", "b", ""]), "fails": {x for x in "PQRS" if rng.random() < 0.3}, "good": rng.random() < 0.5, "toxic": rng.random() < 0.1}
        for _ in range(300)
    ]
    rows = spark.createDataFrame([(d["part"] or None, "".join(d["fails"]), d["good"] or None, d["toxic"]) for d in docs], "part string, fails string, good boolean, toxic boolean")
    fails = {letter: F.col("fails").contains(letter) for letter in "PQRS"}
    found = filter_audit.audit(rows, fails, F.col("part"), F.col("good"), F.col("toxic"))
    assert listed(found.collect()) == applied(docs, "PQRS")
    assert filter_audit.audit(rows.limit(0), fails, F.col("part"), F.col("good"), F.col("toxic")).collect() == []


def test_document_filters_read_whole_texts(spark, scratch):
    """Null and empty texts, copies, repeated rows and a very long text with its only mark at the end."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdef", k=5)) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([50, 199, 200, 400]))) for _ in range(20)]
    texts += [None, "", " \n", "WORDS " * 300, "word " * 100_000 + "$", "a b " * 250] + texts[:8]
    rows = [(i, text, "en", rng.choice(["s", "t", None]), 0, "x", 1) for i, text in enumerate(texts)] + [(2, texts[2], "en", "s", 0, "x", 1)]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, len(texts), 3)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    marked = {i: (good, toxic) for i, good, toxic in labels}
    docs = []
    for i, text, _, source, *_ in rows:
        text = text or ""
        own = text.replace("\n", " ").split(" ")
        own = [word for word in own if word]
        fails = {
            "A": len(own) < 200,
            "B": 100 * len(set(own)) < 50 * len(own),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": any((other or "") == text and j < i for j, other, *_ in rows),
        }
        good, toxic = marked.get(i, (0, 0))
        docs.append({"part": source or "", "fails": {name for name, fail in fails.items() if fail}, "good": good, "toxic": toxic})
    assert listed(queries.document_filter_audit(spark, scratch).collect()) == applied(docs, "ABCDE")


def test_copies_are_later_rows_only(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (2, "a"), (None, "a"), (3, "b"), (None, "c"), (4, "c"), (1, "a")], "doc_id long, text string")
    found = filter_audit.with_earlier_copies(rows, "text", "doc_id").where("repeats").collect()
    assert [(row.doc_id, row.text) for row in found] == [(2, "a")] * 2
