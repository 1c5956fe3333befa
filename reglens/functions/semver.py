"""Semantic version numbers: splitting and precedence.

``MAJOR.MINOR.PATCH[-PRE][+BUILD]`` with decimal integers.  The precedence key
is a struct whose natural Spark ordering equals semantic-version precedence,
so "highest release" is a plain ``max`` aggregate (partial aggregation, no
window and no per-group sort).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_SEMVER = r"^([0-9]+)\.([0-9]+)\.([0-9]+)(?:-([^+]*))?(?:\+(.*))?$"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def semver_parts(col: Column | str) -> dict[str, Column]:
    """major, minor, patch (bigint), pre and build (string); all NULL when the
    text is not a semantic version, pre/build NULL when absent."""
    c = _as_column(col)
    ok = c.rlike(_SEMVER)

    def part(i: int) -> Column:
        return F.regexp_extract(c, _SEMVER, i)

    has_pre = F.regexp_extract(c, r"^[^+]*?(-)", 1) == "-"
    has_build = F.instr(c, "+") > 0
    none = F.lit(None)
    return {
        "major": F.when(ok, part(1).try_cast("bigint")).otherwise(none.cast("bigint")),
        "minor": F.when(ok, part(2).try_cast("bigint")).otherwise(none.cast("bigint")),
        "patch": F.when(ok, part(3).try_cast("bigint")).otherwise(none.cast("bigint")),
        "pre": F.when(ok & has_pre, part(4)).otherwise(none.cast("string")),
        "build": F.when(ok & has_build, part(5)).otherwise(none.cast("string")),
    }


def _identifier_key(ident: Column) -> Column:
    # Numeric identifiers compare numerically and rank below alphanumeric ones;
    # alphanumeric ones compare in ASCII (byte) order.
    numeric = ident.rlike(r"^[0-9]+$")
    return F.struct(
        (~numeric).alias("alpha"),
        F.when(numeric, ident.try_cast("decimal(38,0)")).alias("number"),
        F.when(~numeric, ident).alias("text"),
    )


def precedence_key(col: Column | str) -> Column:
    """Struct ordered by semantic-version precedence (build metadata ignored).

    A release ranks above any of its pre-releases; pre-release identifier
    lists compare element by element, a shorter list below a longer one with
    the same prefix (Spark's array ordering).
    """
    parts = semver_parts(col)
    pre = parts["pre"]
    idents = F.when(pre.isNotNull(), F.transform(F.split(pre, r"\."), _identifier_key))
    return F.struct(
        parts["major"].alias("major"),
        parts["minor"].alias("minor"),
        parts["patch"].alias("patch"),
        pre.isNull().alias("is_release"),
        idents.alias("pre"),
    )
