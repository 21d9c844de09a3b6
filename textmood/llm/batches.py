"""Helpers for operators that read whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def text_slices(texts: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """``(start, stop)`` of consecutive rows with about ``most_bytes`` of text each.

    Work arrays are several times as large as the text they describe, so a
    batch is handled slice by slice. A longer text is a slice of its own.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start, done = 0, 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
        yield start, stop
        start, done = stop, int(ends[stop - 1])


def strings(texts: pa.Array) -> list[str]:
    """The texts as Python strings; null is the empty text."""
    return [text or "" for text in texts.to_pylist()]


def matched_once(docs: DataFrame, chosen: DataFrame, text: str, key: str) -> DataFrame:
    """Join ``docs`` with the rows of ``chosen`` that name them by ``_key`` and ``_hash``.

    ``_hash`` is ``xxhash64`` of the text. Rows of ``docs`` that repeat key and
    text count as one, so each row of ``chosen`` gives one row. The texts are
    shuffled once.
    """
    same = Window.partitionBy("_key", "_hash").orderBy("_key")
    once = docs.withColumns({"_key": F.col(key), "_hash": F.xxhash64(text)}).withColumn("_copy", F.row_number().over(same))
    names = {name: f"_chosen{name}" for name in ("_key", "_hash")}
    other = chosen.withColumnsRenamed(names)
    return once.where("_copy = 1").join(
        other, F.col("_key").eqNullSafe(F.col("_chosen_key")) & (F.col("_hash") == F.col("_chosen_hash"))
    )
