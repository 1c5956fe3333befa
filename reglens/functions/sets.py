"""Decoding PostgreSQL array-literal text such as ``{async,"with space",NULL}``.

Members are split at commas outside double quotes.  A quoted member loses its
quotes and backslash escapes but keeps its blanks; blanks around an unquoted
member are dropped; an unquoted ``NULL`` is a NULL member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# One member: a double-quoted string (with backslash escapes) or a run of
# characters up to the next comma.  Possessive runs are matched without
# recursion, so a member may be of any length.
_MEMBER = r'\s*"(?:[^"\\]++|\\.)*+"\s*|[^,]+'


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def set_members(col: Column | str) -> Column:
    """Array of decoded members of a set literal; NULL for NULL input."""
    c = _as_column(col)
    body = F.regexp_replace(F.regexp_replace(c, r"^\s*\{", ""), r"\}\s*$", "")
    tokens = F.regexp_extract_all(body, F.lit(_MEMBER), 0)
    return F.transform(tokens, lambda tok: _decode_member_expr(tok))


def _decode_member_expr(tok: Column) -> Column:
    t = F.trim(tok)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = F.regexp_replace(F.substring(t, 2, 1 << 30), r'"$', "")
    inner = F.regexp_replace(inner, r"\\(.)", "$1")
    return (F.when(quoted, inner)
             .when(F.upper(t) == "NULL", F.lit(None).cast("string"))
             .otherwise(t))


def explode_set_literal(df: DataFrame, col: str, id_cols: list[str]) -> DataFrame:
    """One row per member: ``id_cols``, ``position`` (1-based), ``member``."""
    return (df.where(F.col(col).isNotNull())
              .select(*id_cols, F.posexplode(set_members(col)).alias("pos", "member"))
              .select(*id_cols, (F.col("pos") + 1).cast("int").alias("position"), "member"))
