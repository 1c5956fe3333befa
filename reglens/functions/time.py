"""Zoned text instants to naive UTC timestamps.

The dump spells instants as ``YYYY-MM-DD HH:MM:SS[.ffffff]±HH[:MM]``.  Spark's
text-to-timestamp cast honours a written offset, which gives the instant; its
microseconds since the epoch are then added to the naive epoch, so the result
never passes through the session time zone (a route through the session zone
would be ambiguous in a daylight-saving fold).  Text without an offset is read
as UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

_HAS_ZONE = r"(Z|UTC|[+-]\d{1,2}(:?\d{2})?)\s*$"
_EPOCH = dt.datetime(1970, 1, 1)


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _instant_to_utc(instant: Column) -> Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant),
                           F.lit(_EPOCH.isoformat(sep=" ")).cast("timestamp_ntz"))


def to_utc(col: Column | str, source_type: DataType | None = None) -> Column:
    """Convert a zoned instant to a ``timestamp_ntz`` in UTC.

    ``source_type`` is the input column's type when known: text is parsed
    with its offset; a ``timestamp`` (an instant) is rendered in UTC; a
    ``timestamp_ntz`` is taken to be UTC already.  NULL stays NULL; text
    that is not an instant is an error.
    """
    c = _as_column(col)
    if isinstance(source_type, TimestampNTZType):
        return c
    if isinstance(source_type, TimestampType):
        return _instant_to_utc(c)
    text = c.cast(StringType()) if source_type is not None else c
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("+00")))
    return _instant_to_utc(zoned.cast("timestamp"))
