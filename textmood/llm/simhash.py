"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint has a bit for each bit of a shingle's hash, set when most of
the text's shingles set it, so texts that share most shingles differ in few
bits. To find the fingerprints within ``most_bits`` of each other, the 64
bits are cut into ``most_bits + 2`` blocks: a close pair has at least two
equal blocks, so it meets in one of the groups keyed by two blocks. Equal
fingerprints are one entry throughout. Groups with many different
fingerprints are split again, by masks that leave only eight bits open.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmood.llm.batches import matched_once, strings
from textmood.llm.components import connected_components

BITS = 64
#: A group of more fingerprints than this is split by finer masks.
CROWDED = 4096
#: Blocks of the finer masks.
FINE_BLOCKS = 16
#: Shingle hashes whose bits are counted at once.
CHUNK = 1 << 16


def simhash(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """Unsigned fingerprint of one text; zero for a text without words."""
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), CHUNK):
        octets = hashes[at : at + CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """SimHash of ``text`` as a signed long.

    A-Z are lower-cased and words are what ASCII white space separates. A
    text with fewer than ``shingle_words`` words is one shingle; null and
    empty texts have fingerprint zero.
    """

    @F.arrow_udf("long")
    def marks(texts: pa.Array) -> pa.Array:
        found = [simhash(text, shingle_words, seed) for text in strings(texts)]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return marks(text)


def block_masks(blocks: int, equal: int) -> list[int]:
    """Masks of all choices of ``equal`` out of ``blocks`` blocks of the 64 bits, as signed longs."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [int(np.uint64(sum(chosen)).astype(np.int64)) for chosen in combinations(parts, equal)]


def close_fingerprints(marks: DataFrame, most_bits: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Links that join all ``marks`` within ``most_bits`` of each other into components.

    ``marks`` has one column, ``fingerprint``, of distinct longs. Within a
    group, links run from the fingerprints to those they were reached from:
    at most one per member, and together they connect what is close.
    """

    def keyed(rows: DataFrame, masks: list[int]) -> DataFrame:
        keys = [F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(masks)]
        return rows.select("fingerprint", F.inline(F.array(*keys)))

    def linked(rows: DataFrame) -> DataFrame:
        groups = rows.groupBy("mask", "part").agg(F.collect_list("fingerprint").alias("members"))
        spans = spanning_links(F.col("members"), most_bits)
        return groups.where(F.size("members") > 1).select(F.inline(spans))

    coarse = keyed(marks, block_masks(most_bits + 2, 2))
    large = coarse.groupBy("mask", "part").count().where(F.col("count") > crowded).select("mask", "part").checkpoint()
    if large.isEmpty():
        return linked(coarse)
    inside = coarse.join(large, ["mask", "part"], "left_semi").select("fingerprint").distinct()
    fine = keyed(inside, block_masks(FINE_BLOCKS, FINE_BLOCKS - most_bits))
    return linked(coarse.join(large, ["mask", "part"], "left_anti")).unionByName(linked(fine))


def spanning_links(members: Column, most_bits: int) -> Column:
    """Links between the members of a list that differ in ``most_bits`` or less, without cycles."""

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def links(groups: pa.Array) -> pa.Array:
        found = [list(_reach(np.array(group), most_bits)) for group in groups.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return links(members)


def _reach(rest: np.ndarray, most_bits: int) -> Iterator[dict[str, int]]:
    """Walk from each member to those not yet reached that are close to it."""
    rest = np.sort(rest)
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            at = front.pop()
            near = np.bitwise_count(rest ^ at) <= most_bits
            for other in rest[near]:
                yield {"a": int(at), "b": int(other)}
            front.extend(rest[near])
            rest = rest[~near]


def near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = 3, most_bits: int = 2
) -> DataFrame:
    """Every row's fingerprint and the component of near copies it belongs to.

    Returns ``key``, ``text_hash``, ``fingerprint`` (signed long),
    ``component_id`` and ``kept``. A component is what links of ``most_bits``
    or fewer differing bits connect; its id is its smallest key, null only
    if all its keys are. ``kept`` marks the document with that key, and of
    several the one with the smallest ``text_hash``; rows that repeat both
    are all marked. Rows are matched by fingerprint alone, so a group of
    equal texts is one entry however large it is.
    """
    row = F.struct(F.col("key").isNull().alias("unnamed"), "key", "text_hash")
    marked = docs.select(
        F.col(key).alias("key"),
        F.xxhash64(text).alias("text_hash"),
        fingerprint(F.col(text), shingle_words).alias("fingerprint"),
    ).checkpoint()
    first = marked.groupBy("fingerprint").agg(F.min(row).alias("first")).checkpoint()
    roots = connected_components(close_fingerprints(first.select("fingerprint"), most_bits))
    rooted = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first").alias("lowest"))
    groups = rooted.join(lowest, "root").select("fingerprint", "lowest")
    return marked.join(groups, "fingerprint").select(
        F.col("key").alias(key), "text_hash", "fingerprint", F.col("lowest.key").alias("component_id"), (row == F.col("lowest")).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", **settings: int) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each component is kept."""
    kept = near_duplicates(docs, text, key, **settings).where("kept").select(F.col(key).alias("_key"), F.col("text_hash").alias("_hash")).distinct()
    return matched_once(docs, kept, text, key).select(*docs.columns)
