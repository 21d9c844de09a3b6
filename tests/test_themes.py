"""Themes of texts that the test makes up from separate word lists."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pytest
from textmood.operators.words import Lemmatizer
from textmood.plans import jobs
from textmood.plans.analysis import Analysis
from textmood.sources import english
from textmood.sources.results import Run, read_published

SUBJECTS = {"battery": "battery charger cable plug socket", "kitchen": "soup bread oven plate spoon", "garden": "rose tulip hedge lawn rake"}


@pytest.mark.parametrize("inline", [True, False])
def test_texts_about_one_subject_share_a_theme(spark, scratch, inline):
    rng = random.Random(2)
    posts, subjects = [], {}
    for i in range(240):
        subject = list(SUBJECTS)[i % 3]
        opinion = {"battery": "terrible", "kitchen": "great", "garden": ""}[subject]
        text = f"{opinion} {' '.join(rng.sample(SUBJECTS[subject].split(), 4))} number{chr(97 + i % 26)}{chr(97 + i // 26)}".strip()
        posts.append((1, i, text))
        subjects[text] = subject
    posts += [(1, 900, "xyzzy"), (2, 901, "alone"), (2, 901, None)]
    tables = SimpleNamespace(
        **english.word_tables(spark),
        posts=spark.createDataFrame(posts, "dataset_id long, post_id long, body string"),
        datasets=spark.createDataFrame([(1, "text"), (2, "text"), (3, "text")], "dataset_id long, header string"),
    )
    analysis = Analysis(spark, tables=tables)
    if not inline:
        analysis.__dict__["lemmatizer"] = Lemmatizer(tables.nouns, tables.noun_exceptions, max_inline=1)
    with Run(spark, f"{scratch}/out") as results:
        found = {(row.dataset_id, row.theme): row for row in jobs.opinion_themes_job(analysis, results, count=3).collect()}
    assert sum(row.texts for row in found.values()) == 242
    assert found[1, None].texts == found[2, None].texts == 1 and found[1, None].words == []
    themes = {}
    for row in read_published(spark, f"{scratch}/out", "theme_texts").where("theme IS NOT NULL").collect():
        themes.setdefault(row.theme, set()).add(subjects[row.text])
    assert sorted(map(list, themes.values())) == [["battery"], ["garden"], ["kitchen"]]
    for theme, (subject,) in themes.items():
        row = found[1, theme]
        assert set(row.words[:5]) == set(SUBJECTS[subject].split())
        assert (row.n_positive, row.n_negative) == {"battery": (0, 80), "kitchen": (80, 0), "garden": (0, 0)}[subject]
