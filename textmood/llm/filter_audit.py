"""How document filters interact: what each removes under every order of applying them.

A document leaves at the first filter that it fails. Which step that is
follows from a min-plus product: one matrix has, for each set of failed
filters, 0 where a filter fails and infinity elsewhere; the other has each
filter's position in each order (the inverse permutations). The smallest
sum is the step at which such a document leaves.

Documents are counted by part and failed filters before any order is looked
at, so the orders cost the same however many documents there are.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Counts of each part, filter order and step.
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
NEVER = np.iinfo(np.int64).max // 2


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the filters in every order, and the step at which each set of failures leaves.

    Both count from 0. Sets are numbered by their filters as bits; the empty
    set never leaves (``NEVER`` or more).
    """
    orders = np.array(list(permutations(range(filters))))
    positions = np.argsort(orders, axis=1)
    fails = np.arange(1 << filters)[:, None] >> np.arange(filters) & 1
    masks = np.where(fails, 0, NEVER)
    return positions, (masks[:, None] + positions).min(axis=2)


def order_counts(counts: np.ndarray, filters: int) -> np.ndarray:
    """``MEASURES`` for every order and step.

    ``counts`` has a row for each set of failures: documents, and those of
    them whose loss is watched (good ones, toxic ones).
    """
    positions, leaves = removal_steps(filters)
    found = np.zeros((len(positions), filters, len(MEASURES)), np.int64)
    orders = np.arange(len(positions))
    for failures, (docs, good, toxic) in enumerate(counts):
        if not failures or not docs:
            continue
        step = leaves[failures]
        found[orders, step, 1] += docs
        found[orders, step, 4] += good
        found[orders, step, 5] += toxic
        failed = [f for f in range(filters) if failures >> f & 1]
        for f in failed:
            late = positions[:, f] > step
            found[orders[late], positions[late, f], 2] += docs
        if len(failed) == 1:
            found[orders, step, 3] += docs
    found[:, :, 0] = counts[:, 0].sum() - found[:, :, 1].cumsum(axis=1)
    for f in range(filters):
        found[orders, positions[:, f], 6] = found[orders, positions[:, f], 1].sum()
    return found


def audit(rows: DataFrame, fails: dict[str, Column], part: Column, good: Column, toxic: Column) -> DataFrame:
    """``MEASURES`` for each ``part``, ``filter_order`` and ``step``, zeros included.

    ``rows`` has one row per document; ``fails`` says for each filter, named
    by one letter, whether a document fails it. Null counts as not failing,
    not good and not toxic; a null part is the part ``""``. An empty table has
    no parts and gives no rows.

    * ``kept``: documents left after this step; ``removed``: those that leave here.
    * ``redundant``: documents that this filter would remove, gone before.
    * ``unique_fails``: documents that fail this filter alone.
    * ``good_lost``, ``toxic_lost``: good and toxic ones among the removed.
    * ``shapley``: what this filter removes, summed over all orders.
    """

    def one(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("long")

    failures = reduce(Column.bitwiseOR, (one(fail) * F.lit(1 << i) for i, fail in enumerate(fails.values())))
    # At most 2^filters rows per part leave each task.
    cells = (
        rows.select(F.coalesce(part, F.lit("")).alias("part"), failures.alias("failures"), one(good).alias("good"), one(toxic).alias("toxic"))
        .groupBy("part", "failures")
        .agg(F.struct(F.count("*"), F.sum("good"), F.sum("toxic")).alias("n"))
    )
    filters, orders = len(fails), ["".join(order) for order in permutations(fails)]
    steps = pa.struct([("filter_order", pa.string()), ("step", pa.int32()), *((name, pa.int64()) for name in MEASURES)])

    @F.arrow_udf(f"array<struct<filter_order: string, step: int, {', '.join(f'{name}: long' for name in MEASURES)}>>")
    def counted(parts: pa.Array) -> pa.Array:
        found = []
        for part in parts.to_pylist():
            counts = np.zeros((1 << filters, 3), np.int64)
            for cell in part:
                counts[cell["failures"]] = list(cell["n"].values())
            table = order_counts(counts, filters).tolist()
            found.append([
                {"filter_order": order, "step": step, **dict(zip(MEASURES, numbers))}
                for order, row in zip(orders, table)
                for step, numbers in enumerate(row, 1)
            ])
        return pa.array(found, pa.list_(steps))

    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failures", "n")).alias("cells"))
    return parts.select("part", F.inline(counted(F.col("cells"))))


def with_earlier_copies(rows: DataFrame, text_hash: str, key: str, name: str = "repeats") -> DataFrame:
    """Add ``name``: whether a row with a smaller key has the same ``text_hash``.

    Copies are folded into one row per text in the map tasks, and then
    looked up by text and key together, so a text with very many copies is
    no hot key. A null key is neither smaller nor larger than others.
    """
    first = rows.where(F.col(key).isNotNull()).groupBy(F.col(text_hash).alias("_hash")).agg(F.min(key).alias("_first"))
    same = (F.col(text_hash) == F.col("_hash")) & (F.col(key) == F.col("_first"))
    return rows.join(first, same, "left").withColumn(name, F.col("_hash").isNull() & F.col(key).isNotNull()).drop("_hash", "_first")


def text_measures(text: Column) -> Column:
    """``words``, ``distinct_words``, ``capitals`` (A-Z), ``marks`` (any of ``#$%&*|``) and ``characters`` of a text.

    Words are separated by ASCII white space. A null text counts as empty.
    """
    names = ("words", "distinct_words", "capitals", "marks", "characters")
    capitals, marks = bytes(range(ord("A"), ord("Z") + 1)), b"#$%&*|"

    def measured(text: str) -> tuple[int, ...]:
        raw = text.encode("utf-8")
        words = raw.split()
        return (
            len(words),
            len(set(words)),
            len(raw) - len(raw.translate(None, capitals)),
            len(raw) - len(raw.translate(None, marks)),
            len(text),
        )

    @F.arrow_udf(f"struct<{', '.join(f'{name}: long' for name in names)}>")
    def measure(texts: pa.Array) -> pa.Array:
        rows = np.array([measured(text or "") for text in texts.to_pylist()], np.int64).reshape(-1, len(names))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], names)

    return measure(text)
