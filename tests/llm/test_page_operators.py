"""Operators on pages and embeddings against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from textmood.llm import graph_links, url_filter, warc
from textmood.llm.components import connected_components
from textmood.llm.url_filter import Rule


def test_archives_round_trip(spark, scratch):
    html = [None, "", "<p>a</p>", "<p>a</p>", "é\r\n\r\nWARC/1.1\r\n", "x" * 300_000, "", "<p>a</p>"]
    rows = [(i, f"http://{'ab'[i % 2]}.example.com/{i // 4}", text, "k") for i, text in enumerate(html)] + [(9, None, "z\n", "k")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    warc.write_archives(pages.withColumn("captured_at", F.timestamp_seconds("page_id")), f"{scratch}/warc", records=3)
    found = warc.read_index(spark, f"{scratch}/warc").collect()
    keys = [(row.url_key, row.captured_at) for row in found]
    assert keys == sorted(keys)
    last = {text or "": i for i, _, text, _ in rows}
    want = []
    for i, _, text, _ in rows:
        data = (text or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        other = last[text or ""]
        want.append((i, len(data), digest, *(("response", None) if other == i else ("revisit", other))))
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == sorted(want)


def test_loser_tree_merges_like_sorting():
    rng = random.Random(2)
    for count in range(8):
        runs = [sorted(rng.choices(range(50), k=rng.randint(0, 20))) for _ in range(count)]
        assert list(warc.merge_runs(runs, lambda x: x)) == sorted(x for run in runs for x in run)


def test_runs_are_merged_block_by_block():
    rng = random.Random(4)
    for count, block in ((0, 2), (1, 1), (5, 3), (7, 4), (9, 100)):
        entries = [dict(zip(warc.ORDER, (rng.choice("abc"), "t", i, "x", 0)), run=rng.randrange(count)) for i in range(40 * count)]
        cut = list(warc.cut_runs(sorted(entries, key=lambda e: (e["run"], warc._order(e))), block))
        taken = []
        stream = (taken.append(e) or e for e in sorted(cut, key=lambda e: (e["later"], e["first"], warc._order(e))))
        merged = []
        for entry in warc.merge_blocks(stream, block):
            merged.append(warc._order(entry))
            # What was read but not returned is at most a block of each run, copies and one entry ahead included.
            assert len(taken) - len(merged) <= (count + 1) * (block + 1) + sum(e["later"] and e["first"] == warc._order(e) for e in taken)
        assert merged == sorted(map(warc._order, entries))


def test_index_of_many_archives_is_in_order(spark, scratch):
    rows = spark.range(3000).selectExpr("id AS page_id", "concat('http://h', id * 7 % 11, '.example.com/', id % 5) AS url", "string(id) AS html", "timestamp_seconds(id * 13 % 17) AS captured_at")
    warc.write_archives(rows, f"{scratch}/warc", records=50)
    found = warc.read_index(spark, f"{scratch}/warc", runs=5, block=7).collect()
    places = [warc._order(row.asDict()) for row in found]
    assert places == sorted(places) and sorted(row.page_id for row in found) == list(range(3000))
    warc.write_archives(rows.limit(0), f"{scratch}/none")
    assert warc.read_index(spark, f"{scratch}/none").isEmpty()


def test_url_rules_and_model(spark):
    rules = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/")]
    urls = [
        ("http://WWW.Example.com/en/1?x#y", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("https://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com", "example.com", "", None, None),
        ("http://www.online-casino.org/en/5", "www.online-casino.org", "/en/5", None, "block"),
        ("http://www.city-library.org/en/5", "www.city-library.org", "/en/5", None, "allow"),
        ("no scheme", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = spark.createDataFrame([(url[0], "extra", "kept", "old") for url in urls], "url string, score string, fitting string, rule string")
    found = url_filter.judge_urls(pages, rules).collect()
    for row, (url, host, path, rule, verdict) in zip(found, urls):
        assert (row.score, row.fitting) == ("extra", "kept")
        assert (row.url, row.host, row.path, row.rule) == (url, host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_url_rules_equal_a_plain_loop(spark):
    rng = random.Random(3)
    parts = ["com", "net", "example", "www", "notexample"]
    rules = [Rule(rng.choice(["allow", "block"]), ".".join(rng.choices(parts, k=rng.randint(1, 3))), rng.choice(["/", "/en/", "/en/a"])) for _ in range(12)]
    rules = list({rule.host + rule.path: rule for rule in rules}.values())
    urls = [(".".join(rng.choices(parts, k=rng.randint(1, 4))), rng.choice(["", "/", "/en", "/en/", "/en/abc", "/fr/"])) for _ in range(400)]
    pages = spark.createDataFrame([(f"http://{host}{path}?q=/en/#/x",) for host, path in urls], "url string")
    for row, (host, path) in zip(url_filter.judge_urls(pages, rules).collect(), urls):
        fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        assert (row.host, row.path, row.rule) == (host, path, best and best.host + best.path)
        assert best is None or row.verdict == best.verdict
    assert url_filter.judge_urls(pages, []).where("rule IS NOT NULL OR verdict IS NULL").isEmpty()
    assert url_filter.judge_urls(pages.limit(0), rules).collect() == []


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(203, 201), (202, 203), (201, 202), (7, 7), (None, 5)]
    found = {row.node: row.root for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, **{i: 100 for i in range(101, 160)}, 202: 201, 203: 201}


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(400, 16))
    dense = base[0] + 0.12 * rng.normal(size=(150, 16))
    vectors = np.concatenate([base, base[:50] + 0.01 * rng.normal(size=(50, 16)), dense, base[:20]]).astype(np.float32)
    rows = [(i, vector.tolist(), i % 2) for i, vector in enumerate(vectors)]
    odd = [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [float("nan")] * 16, 1), (9004, [None] * 16, 1), (9005, rows[0][1], None)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = {row.vec_id: row for row in graph_links.link_embeddings(frame).collect()}
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    label = np.arange(len(units)) % 2
    close = (units @ units.T >= 0.98) & (label[:, None] == label)
    want, got = close.sum(axis=1) - 1, np.array([found[i].n_links for i in range(len(units))])
    assert (got <= want).all() and got.sum() >= 0.97 * want.sum() > 500
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(9001, 9006))


def test_a_large_group_with_many_centres_keeps_its_links(spark, monkeypatch):
    # Small shards give the group as many centres as a far larger one has.
    monkeypatch.setattr(graph_links, "SHARD", 40)
    monkeypatch.setattr(graph_links, "BLOCK", 300)
    rng = np.random.default_rng(2)
    group = rng.normal(size=64) + 0.12 * rng.normal(size=(600, 64))
    pairs = np.repeat(rng.normal(size=(300, 64)), 2, axis=0) + 0.05 * rng.normal(size=(600, 64))
    vectors = np.concatenate([group, pairs]).astype(np.float32)
    frame = spark.createDataFrame([(i, vector.tolist(), 1) for i, vector in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    got = {row.vec_id: row.n_links for row in graph_links.link_embeddings(frame).collect()}
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    want = (units @ units.T >= 0.98).sum(axis=1) - 1
    assert want[:600].sum() > 100_000 and [got[i] for i in range(600)] == want[:600].tolist()
    assert sum(got[i] for i in range(600, 1200)) >= 0.9 * want[600:].sum() > 500
