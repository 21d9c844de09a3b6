"""Size-checked access to the fixed word tables.

The lexicon, stopword, noun and exception tables do not grow with the
posts. Inlining them into expressions (a hash-set ``InSet`` or a literal
map) lets every task look words up locally with no join and no shuffle.
That is only safe while a table stays small, so each table is counted
against an explicit bound before it is inlined; callers switch to a join
plan when the bound is exceeded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


class TableTooLarge(ValueError):
    """A lookup table is larger than the bound allowed for inlining."""


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect at most ``max_rows`` rows, raising ``TableTooLarge`` beyond.

    Only ``max_rows + 1`` rows are ever pulled, so an unexpectedly large
    table cannot flood the Spark driver.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TableTooLarge(f"{what} has more than {max_rows} rows; too large to inline")
    return rows


def is_within(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most that many + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def word_list(df: DataFrame, column: str, max_rows: int, what: str) -> list[str]:
    """Distinct non-null values of one string column of a small table."""
    rows = collect_bounded(df.select(column).where(df[column].isNotNull()).distinct(), max_rows, what)
    return sorted(r[0] for r in rows)
