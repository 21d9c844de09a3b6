"""Reports compared row for row with their DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from textmood.plans import reference_sql, runs

TABLES = ["posts", "datasets", "lexicon", "stopwords", "nouns", "noun_exceptions", "documents", "conversations"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp(), 6)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_report_matches_reference_sql(spark, folder, name):
    if not hasattr(runs, name):
        pytest.skip("runs from staged upload files; compared with the entry points")
    df = getattr(runs, name)(spark, folder)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in _duck(folder, reference_sql.QUERIES[name]))
    assert sum(got.values()) == sum(want.values())
    assert got == want
