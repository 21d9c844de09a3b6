"""Text quality by a generalised additive model with pairwise interactions.

Every text is described by a few plain measures. The model has a lookup
table for each measure and for some pairs of them; a text's log odds are
the sum of its entries, so every score can be read off the tables. The
tables are learned by boosting in turn: one small tree for one measure
after another, each on what all tables so far leave unexplained.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmood.llm.batches import strings

#: Labelled documents that are read to learn from, at most. They are chosen by a hash of their keys.
SAMPLE = 20_000
#: Entries of a measure's lookup table, at most.
BINS = 32
#: Trees for each table, and how much of a tree's values is added.
ROUNDS, RATE = 150, 0.15
#: Pairs of measures that get a table of their own.
PAIRS = 6
#: Holds back trees on few texts.
CAUTION = 2.0

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
PUNCTUATION = b".,;:!?'\"()-"
SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in PUNCTUATION)

MEASURES = (
    "words",
    "word_length",
    "distinct_words",
    "most_frequent_word",
    "repeated_neighbours",
    "distinct_lines",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
)


def measures(text: str) -> tuple[float, ...]:
    """The ``MEASURES`` of a whole text; all but the first two are shares from 0 to 1."""
    raw = text.encode("utf-8")
    words, lines = raw.split(), raw.splitlines()
    counts = Counter(words)
    n, size = max(1, len(words)), max(1, len(raw))

    def share(characters: bytes) -> float:
        return 1 - len(raw.translate(None, characters)) / size if raw else 0.0

    return (
        log1p(len(words)),
        sum(map(len, words)) / n,
        len(counts) / n,
        max(counts.values(), default=0) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(lines)) / max(1, len(lines)),
        share(CAPITALS),
        share(DIGITS),
        share(PUNCTUATION),
        share(SYMBOLS),
    )


@dataclass(frozen=True)
class Model:
    """Bin edges of each measure, a table of log odds for each, and tables for pairs of measures."""

    edges: list[np.ndarray] = field(default_factory=lambda: [np.empty(0)] * len(MEASURES))
    single: list[np.ndarray] = field(default_factory=lambda: [np.zeros(1)] * len(MEASURES))
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    intercept: float = 0.0

    def bins(self, values: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, column, side="right") for edges, column in zip(self.edges, values.T)]

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """Sum of the table entries of each row of measures."""
        at = self.bins(values)
        total = np.full(len(values), self.intercept)
        for table, own in zip(self.single, at):
            total += table[own]
        for (a, b), table in self.pairs.items():
            total += table[at[a], at[b]]
        return total


def _tree(slope: np.ndarray, curve: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts a table once in each direction: its gain, and its value for each entry.

    ``slope`` and ``curve`` hold the loss's derivatives, summed for each
    entry. All pairs of cuts are compared by sums over the four quarters.
    """

    def quarters(sums: np.ndarray) -> np.ndarray:
        low = sums.cumsum(0).cumsum(1)
        left, top, everything = low[:, -1:], low[-1:], low[-1, -1]
        return np.stack([low, left - low, top - low, everything - left - top + low])

    slopes, curves = quarters(slope), quarters(curve)
    gains = (slopes**2 / (curves + CAUTION)).sum(0)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    value = slopes[:, row, column] / (curves[:, row, column] + CAUTION)
    below, right = np.arange(len(slope))[:, None] > row, np.arange(slope.shape[1]) > column
    return float(gains[row, column]), value[2 * below + right]


def fit(values: np.ndarray, good: np.ndarray) -> Model:
    """Learn the tables from rows of measures and their labels, 0 or 1.

    Without any row the score is one half; if all labels are equal, no
    measure counts.
    """
    start = float(np.log((good.sum() + 0.5) / ((1 - good).sum() + 0.5)))
    if not len(good) or good.min() == good.max():
        return Model(intercept=start)
    cuts = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(column, cuts)) for column in values.T]
    at = Model(edges).bins(values)
    odds = np.full(len(good), start)

    def derivatives(a: np.ndarray, b: np.ndarray, shape: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-odds))
        cell, size = a * shape[1] + b, shape[0] * shape[1]
        sums = (np.bincount(cell, x, size).reshape(shape) for x in (good - chance, chance * (1 - chance)))
        return next(sums), next(sums)

    def boost(tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        for _ in range(ROUNDS):
            for table, a, b in tables:
                step = RATE * _tree(*derivatives(a, b, table.shape))[1]
                table += step
                odds[:] += step[a, b]

    alone = np.zeros(len(good), int)
    sizes = [len(own) + 1 for own in edges]
    single = [np.zeros((size, 1)) for size in sizes]
    boost([(table, own, alone) for table, own in zip(single, at)])
    gains = {
        (a, b): _tree(*derivatives(at[a], at[b], (sizes[a], sizes[b])))[0] for a, b in combinations(range(len(sizes)), 2)
    }
    pairs = {(a, b): np.zeros((sizes[a], sizes[b])) for a, b in sorted(gains, key=gains.get, reverse=True)[:PAIRS]}
    boost([(table, at[a], at[b]) for (a, b), table in pairs.items()])
    return Model(edges, [table[:, 0] for table in single], pairs, start)


def learn(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality", most: int = SAMPLE) -> Model:
    """Learn from at most ``most`` labelled documents, 1 for good and 0 for bad ones.

    Labels other than 0 and 1, null keys and null texts are left out; of
    contradicting labels of a key, 0 counts. Texts with equal measures and
    labels count once, so copies have no extra weight.
    """
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
        .groupBy(F.col(key).alias("_key"))
        .agg(F.min(label).alias("_good"))
        .orderBy(F.xxhash64("_key"), "_key")
        .limit(most)
    )
    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    # At most ``most`` keys and numbers: small enough for every worker.
    rows = texts.join(F.broadcast(chosen), "_key").select(_measured(F.col("_text")).alias("at"), "_good").distinct().toArrow()
    values = np.array(rows["at"].to_pylist(), float).reshape(-1, len(MEASURES))
    good = rows["_good"].to_numpy().astype(float)
    order = np.lexsort([good, *values.T])
    return fit(values[order], good[order])


def _table(texts: pa.Array) -> np.ndarray:
    return np.array([measures(text) for text in strings(texts)], float).reshape(-1, len(MEASURES))


def _measured(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array(list(_table(texts)), pa.list_(pa.float64()))

    return measured(text)


def quality(text: Column, model: Model) -> Column:
    """Probability, 0 to 1, that ``text`` is good. A null text scores like an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-model.log_odds(_table(texts)))), pa.float64())

    return score(text)
