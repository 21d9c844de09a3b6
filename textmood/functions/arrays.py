"""Helpers for array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` as a lambda variable.

    The optimizer may inline a projected column wherever it is referenced,
    including inside the body of a higher-order function, where it would
    be re-evaluated for every array element. Binding the value to a lambda
    variable keeps it computed once per row however often ``body`` reads it.
    """
    return F.get(F.transform(F.array(value), body), 0)
