"""Exact ratio formatting and small numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_text(part: str, total: str, decimals: int = 1) -> Column:
    """Percent string of ``part / total`` such as ``'6.2%'``.

    The exact fraction is rounded half to even in integer arithmetic, so
    1/16 gives ``6.2%`` (a binary float would give 6.3 under Spark's
    ``round``). Null when ``total`` is 0 or null. ``part`` and ``total`` are
    column names of non-negative integers.
    """
    scale = 10 ** (decimals + 2)
    unit = 10**decimals
    num = f"(CAST(`{part}` AS BIGINT) * {scale})"
    den = f"CAST(`{total}` AS BIGINT)"
    q = f"({num} div {den})"
    r = f"({num} - {q} * {den})"
    rounded = (
        f"({q} + CASE WHEN 2 * {r} > {den} OR (2 * {r} = {den} AND {q} % 2 = 1) "
        f"THEN 1 ELSE 0 END)"
    )
    text = (
        f"concat(CAST({rounded} div {unit} AS STRING), '.', "
        f"lpad(CAST({rounded} % {unit} AS STRING), {decimals}, '0'), '%')"
    )
    return F.expr(f"CASE WHEN {den} > 0 THEN {text} END")


def ratio(part: Column, total: Column) -> Column:
    """``part / total`` as a double, null when ``total`` is 0."""
    return F.try_divide(part.cast("double"), total.cast("double"))
