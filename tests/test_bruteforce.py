"""Spark results against a plain-Python version of the same rules, on real texts."""

from __future__ import annotations

import math
import os

import pytest
import regex
from pyspark.sql import functions as F

from textmood.operators import corpus, sentiment, words
from textmood.functions.text import clean_text

WS = r"\t-\r\x1c-\x1f\x85\p{Z}"


def py_clean(t: str) -> str:
    t = regex.sub(r"@[A-Za-z0-9_]+", "", t)
    t = regex.sub(r"[0-9\"']", "", t)
    t = regex.sub(r"(?<=[a-zA-Z])([/_])(?=[a-zA-Z])", r" \1 ", t)
    t = t.replace("#", "")
    t = regex.sub(f"RT[{WS}]+", "", t)
    t = regex.sub(f"https?://[^{WS}]+", "", t)
    t = t.replace("\n", " ")
    t = regex.sub(rf"[^\p{{L}}\p{{N}}_{WS}]", "", t)
    t = regex.sub(f"[{WS}]{{2,}}", " ", t)
    t = t.replace("\t", "")
    return regex.sub(f"^[{WS}]+|[{WS}]+$", "", t)


def py_score(cleaned: str, lex: dict) -> tuple[float, float, str]:
    toks = regex.findall(f"[^{WS}]+", cleaned.lower())
    hits = [lex.get(t) for t in toks]
    kind = [h[3] if h else None for h in hits]
    pol_sum = subj_sum = n = 0
    for i, h in enumerate(hits):
        if h is None:
            continue
        nxt = kind[i + 1] if i + 1 < len(kind) else None
        if not (h[3] == "word" or (h[3] == "modifier" and nxt not in ("word", "modifier"))):
            continue
        prev = kind[i - 1] if i >= 1 else None
        prev2 = kind[i - 2] if i >= 2 else None
        k = hits[i - 1][2] if prev == "modifier" else 1.0
        neg_via = prev == "modifier" and prev2 == "negator"
        if neg_via:
            k = 1.0 / k
        negated = prev == "negator" or neg_via
        pol = min(max(h[0] * k, -1.0), 1.0)
        if negated:
            pol = pol * -0.5
        subj = min(1.0, h[1] * k)
        pol_sum += math.floor(pol * 1e6 + 0.5)
        subj_sum += math.floor(subj * 1e6 + 0.5)
        n += 1
    if n == 0:
        return 0.0, 0.0, "Neutral"
    label = "Negative" if pol_sum < 0 else ("Neutral" if pol_sum == 0 else "Positive")
    return pol_sum / n / 1e6, subj_sum / n / 1e6, label


RULES = [("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"), ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y")]


def py_lemma(tok: str, nouns: set, exc: dict) -> str:
    cands = [tok]
    if tok in exc:
        cands += exc[tok]
    else:
        cands += [tok[: len(tok) - len(e)] + r for e, r in RULES if tok.endswith(e)]
    kept = [c for c in cands if c in nouns]
    return min(kept, key=lambda c: (len(c), c)) if kept else tok


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


def test_cleaning_and_scoring_match_python(spark, folder):
    posts = spark.read.parquet(f"{folder}/posts.parquet")
    lex_df = spark.read.parquet(f"{folder}/lexicon.parquet")
    lex = {r.word: (r.polarity, r.subjectivity, r.intensity, r.kind) for r in lex_df.collect()}
    bodies = posts.where(F.col("body").isNotNull()).select("body").distinct()
    cleaned = bodies.withColumn("c", clean_text(F.col("body")))
    scored = sentiment.add_scores(cleaned, "c", sentiment.Lexicon.from_table(lex_df))
    for r in scored.collect():
        assert r.c == py_clean(r.body), r.body
        pol, subj, label = py_score(r.c, lex)
        assert r.label == label, r.c
        assert r.polarity == pytest.approx(pol, abs=1e-12) and r.subjectivity == pytest.approx(subj, abs=1e-12)


def test_lemmas_match_python(spark, folder):
    nouns_df = spark.read.parquet(f"{folder}/nouns.parquet")
    exc_df = spark.read.parquet(f"{folder}/noun_exceptions.parquet")
    nouns = {r.lemma for r in nouns_df.collect()}
    exc: dict = {}
    for r in exc_df.collect():
        exc.setdefault(r.form, []).append(r.lemma)
    stop = [r.word for r in spark.read.parquet(f"{folder}/stopwords.parquet").collect()]
    c = corpus.prepare_corpus(spark.read.parquet(f"{folder}/posts.parquet"), spark.read.parquet(f"{folder}/datasets.parquet"))
    toks = words.format_text(c, stop)
    lem = words.lemmatize(toks, words.Lemmatizer(nouns_df, exc_df), ["dataset_id"])
    for r in lem.collect():
        assert r.lemma == py_lemma(r.token, nouns, exc), r.token


def test_join_fallbacks_agree_with_inlined_paths(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    posts = spark.read.parquet(f"{folder}/posts.parquet")
    lex_df = spark.read.parquet(f"{folder}/lexicon.parquet")
    cleaned = posts.where(F.col("body").isNotNull()).select("body").distinct().withColumn("c", clean_text(F.col("body")))
    cols = ["body", "polarity", "subjectivity", "label", "n_heads", "heads"]
    inline = sentiment.add_scores(cleaned, "c", sentiment.Lexicon.from_table(lex_df), keep_heads=True).select(*cols)
    joined = sentiment.add_scores(cleaned, "c", sentiment.Lexicon.from_table(lex_df, max_entries=10), keep_heads=True).select(*cols)
    assert sorted(map(tuple, inline.collect()), key=str) == sorted(map(tuple, joined.collect()), key=str)

    nouns_df = spark.read.parquet(f"{folder}/nouns.parquet")
    exc_df = spark.read.parquet(f"{folder}/noun_exceptions.parquet")
    stop = [r.word for r in spark.read.parquet(f"{folder}/stopwords.parquet").collect()]
    c = corpus.prepare_corpus(posts, spark.read.parquet(f"{folder}/datasets.parquet"))
    toks = words.format_text(c, stop)
    a = words.lemmatize(toks, words.Lemmatizer(nouns_df, exc_df), ["dataset_id"])
    b = words.lemmatize(toks, words.Lemmatizer(nouns_df, exc_df, max_inline=10), ["dataset_id"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
