"""Document fingerprints that follow edit distance, by Order MinHash.

Marçais et al. (2019): number the occurrences of every k-mer of a text, let
each of many hash functions select the few smallest numbered k-mers, put
those back into text order and hash the tuple. Two texts agree in a tuple
only if they share its k-mers in the same order, so the share of equal
tuples falls as the edit distance grows, also when text is only moved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from textmood.llm.batches import strings, text_slices

#: Hash functions, and so tuples, of a fingerprint.
TUPLES = 64
#: Characters of a k-mer.
KMER = 8
#: Hex digits of a tuple in the fingerprint.
DIGITS = 4
#: Fills texts that are shorter than a k-mer; no character has this code point.
FILLER = "\U0010ffff"
#: K-mers that are hashed by all functions at once.
BLOCK = 1 << 13
GOLDEN = np.uint64(0x9E3779B97F4A7C15)

_random = np.random.default_rng(20190501)
_FLIP = _random.integers(0, 1 << 32, (TUPLES, 1), np.uint32)
_FACTOR = _random.integers(0, 1 << 32, (TUPLES, 1), np.uint32) | np.uint32(1)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all bits before it."""
    values = (values ^ values >> np.uint64(32)) * GOLDEN
    return (values ^ values >> np.uint64(29)) * GOLDEN


def kmer_hashes(points: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``KMER`` code points at every position."""
    hashes, width = (points + np.uint64(1)) * GOLDEN, 1
    while width < KMER:
        hashes = (hashes[:-width] ^ hashes[:-width] >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93) + hashes[width:]
        width *= 2
    return _mixed(hashes)


def numbered(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """32-bit hashes of (k-mer, how many equal ones come before it in its text)."""
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = np.sort(hashes & ~low | np.arange(len(hashes), dtype=np.uint64))
    place = (order & low).astype(np.int64)
    texts = owner[place]
    again = np.append(False, (order[1:] | low == order[:-1] | low) & (texts[1:] == texts[:-1]))
    index = np.flatnonzero(again)
    first = np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))[index]
    later = place[index]
    hashes = hashes.copy()
    hashes[later] = _mixed(hashes[later] + (index - first).astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    return (hashes >> np.uint64(32)).astype(np.uint32)


def smallest(values: np.ndarray, chosen: int) -> np.ndarray:
    """Places of the ``chosen`` smallest values under each hash function, in text order."""
    rows = np.arange(TUPLES)
    least, places = [], []
    for at in range(0, len(values), BLOCK):
        hashed = values[at : at + BLOCK] ^ _FLIP
        hashed *= _FACTOR
        for _ in range(chosen):
            place = hashed.argmin(axis=1)
            least.append(hashed[rows, place])
            places.append(place + at)
            hashed[rows, place] = 0xFFFFFFFF
    found = np.array(places)
    if len(found) > chosen:
        best = np.argsort(np.array(least), axis=0, kind="stable")[:chosen]
        found = np.take_along_axis(found, best, axis=0)
    return np.sort(found, axis=0)


def order_minhashes(texts: list[str], chosen: int = 2) -> list[str]:
    """Fingerprints of texts: ``TUPLES`` groups of ``DIGITS`` hex digits each.

    A text shorter than a k-mer is filled up to one.
    """
    filled = [text.ljust(KMER, FILLER) for text in texts]
    lengths = np.fromiter(map(len, filled), np.int64, len(filled))
    points = np.frombuffer("".join(filled).encode("utf-32-le"), np.uint32)
    ends = np.cumsum(lengths)
    kmers = kmer_hashes(points)
    owner = np.repeat(np.arange(len(texts)), lengths)[: len(kmers)]
    inside = np.arange(len(kmers)) <= (ends - KMER)[owner]
    kmers, owner = kmers[inside], owner[inside]
    values = numbered(kmers, owner)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    places = np.array([smallest(values[a:b], chosen) + a for a, b in zip(bounds, bounds[1:])])
    tuples = np.zeros((len(texts), TUPLES), np.uint64)
    for at in range(chosen):
        tuples = _mixed(tuples + kmers[places[:, at]])
    marks = (tuples >> np.uint64(64 - 4 * DIGITS)).astype(f">u{DIGITS // 2}")
    return [row.tobytes().hex() for row in marks]


def fingerprint(text: Column) -> Column:
    """Order MinHash fingerprint of ``text`` as a string; null counts as empty.

    Equal texts have equal fingerprints. Any length is hashed in full.
    """

    @F.arrow_udf("string")
    def marks(texts: pa.Array) -> pa.Array:
        found = [order_minhashes(strings(texts[a:b])) for a, b in text_slices(texts, 1 << 20)]
        return pa.array([mark for part in found for mark in part], pa.string())

    return marks(text)


def likeness(left: Column, right: Column) -> Column:
    """Share of tuples, 0 to 1, in which two fingerprints agree."""

    def part(marks: Column, i: Column) -> Column:
        return F.substr(marks, i * DIGITS + 1, F.lit(DIGITS))

    equal = F.filter(F.sequence(F.lit(0), F.lit(TUPLES - 1)), lambda i: part(left, i) == part(right, i))
    return F.size(equal) / F.lit(float(TUPLES))
