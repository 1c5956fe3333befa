"""Joins against small tables that are derived from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reglens.session import persist_observed

#: Rows of a few hundred bytes that every executor can hold.
BROADCAST_ROWS = 20_000


def broadcast_within(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` written out, and marked for broadcast if it has at most ``rows``
    rows.  A larger one joins by a shuffle in which Spark splits hot keys."""
    written, seen = persist_observed(table, n=F.count(F.lit(1)))
    return F.broadcast(written) if seen["n"] <= rows else written
