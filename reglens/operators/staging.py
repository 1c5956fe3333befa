"""Staging projections: raw dump tables to their fixed contracts.

Each staging table selects its contract's columns by name (extra raw columns
are ignored, a missing one is an error), casts them to the contract types and
returns them in contract order.  There is no filter and no deduplication,
except for the download fact, which keeps only rows with a usable count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DataType, StringType

from reglens.contracts import CONTRACTS, contract_for
from reglens.functions.time import to_utc


class ContractError(ValueError):
    """A raw table cannot be staged to its contract."""


def _conform(col: Column, source: DataType, target: str) -> Column:
    if target == "timestamp_ntz":
        return to_utc(col, source)
    if target == "boolean" and isinstance(source, StringType):
        return F.lower(F.trim(col)).cast("boolean")
    return col.cast(target)


def stage(raw: DataFrame, table: str) -> DataFrame:
    """Project ``raw`` onto the contract of staging table ``table``."""
    contract = contract_for(table)
    types = {f.name: f.dataType for f in raw.schema.fields}
    missing = [name for name in contract.names if name not in types]
    if missing:
        raise ContractError(f"{contract.table}: raw table lacks columns {missing}")
    return raw.select(*[
        _conform(F.col(f"`{c.name}`"), types[c.name], c.type).alias(c.name)
        for c in contract.columns
    ])


def stage_crates(raw: DataFrame) -> DataFrame:
    return stage(raw, "stg_crates")


def stage_versions(raw: DataFrame) -> DataFrame:
    return stage(raw, "stg_versions")


def stage_dependencies(raw: DataFrame) -> DataFrame:
    return stage(raw, "stg_dependencies")


def stage_crate_downloads(raw: DataFrame) -> DataFrame:
    return stage(raw, "stg_crate_downloads")


def stage_default_versions(raw: DataFrame) -> DataFrame:
    return stage(raw, "stg_default_versions")


def stage_crate_owners(raw: DataFrame) -> DataFrame:
    return stage(raw, "stg_crate_owners")


def stage_users(raw: DataFrame) -> DataFrame:
    return stage(raw, "stg_users")


def stage_teams(raw: DataFrame) -> DataFrame:
    return stage(raw, "stg_teams")


def stage_categories(raw: DataFrame) -> DataFrame:
    return stage(raw, "stg_categories")


def stage_crates_categories(raw: DataFrame) -> DataFrame:
    return stage(raw, "stg_crates_categories")


def stage_keywords(raw: DataFrame) -> DataFrame:
    return stage(raw, "stg_keywords")


def stage_crates_keywords(raw: DataFrame) -> DataFrame:
    return stage(raw, "stg_crates_keywords")


def stage_reserved_crate_names(raw: DataFrame) -> DataFrame:
    return stage(raw, "stg_reserved_crate_names")


def stage_version_downloads(raw: DataFrame) -> DataFrame:
    """First load of the download fact: rows whose count is not NULL and >= 0.

    Repeated rows stay repeated and there is no upper date bound, so a partial
    last day is kept.  The filter is on a raw column and reaches the Parquet
    scan as a pushed filter.
    """
    return (stage(raw.where(F.col("downloads") >= 0), "stg_version_downloads"))


def quarantine_invalid_downloads(raw: DataFrame) -> DataFrame:
    """Raw download rows the fact rejects, each with its reason.

    Together with ``stage_version_downloads`` this is the raw table again, as
    a multiset.
    """
    staged = stage(raw.where(F.col("downloads").isNull() | (F.col("downloads") < 0)),
                   "stg_version_downloads")
    reason = (F.when(F.col("downloads").isNull(), F.lit("null_downloads"))
               .otherwise(F.lit("negative_downloads")))
    return staged.withColumn("reason", reason)


STAGE_FUNCTIONS = {
    "stg_crates": stage_crates,
    "stg_versions": stage_versions,
    "stg_dependencies": stage_dependencies,
    "stg_crate_downloads": stage_crate_downloads,
    "stg_default_versions": stage_default_versions,
    "stg_crate_owners": stage_crate_owners,
    "stg_users": stage_users,
    "stg_teams": stage_teams,
    "stg_categories": stage_categories,
    "stg_crates_categories": stage_crates_categories,
    "stg_keywords": stage_keywords,
    "stg_crates_keywords": stage_crates_keywords,
    "stg_reserved_crate_names": stage_reserved_crate_names,
    "stg_version_downloads": stage_version_downloads,
}
assert set(STAGE_FUNCTIONS) == set(CONTRACTS)


def stage_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Stage every raw table that has a contract, keyed by staging name."""
    out = {}
    for table, fn in STAGE_FUNCTIONS.items():
        source = CONTRACTS[table].source
        if source in raw:
            out[table] = fn(raw[source])
    return out


# Reference SQL (DuckDB dialect, over the raw tables registered as views under
# their own names); tests compare the staging plans above with it.

def _duck_cast(name: str, type_: str) -> str:
    col = f'"{name}"'
    if type_ == "timestamp_ntz":
        return f"CAST(CAST({col} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS {col}"
    duck = {"bigint": "BIGINT", "string": "VARCHAR", "boolean": "BOOLEAN", "date": "DATE"}[type_]
    return f"CAST({col} AS {duck}) AS {col}"


def staging_sql(table: str) -> str:
    """SELECT that stages raw ``table`` to its contract, in DuckDB."""
    contract = CONTRACTS[table]
    cols = ", ".join(_duck_cast(c.name, c.type) for c in contract.columns)
    return f"SELECT {cols} FROM {contract.source}"


STAGE_CRATES_SQL = staging_sql("stg_crates")
STAGE_VERSIONS_SQL = staging_sql("stg_versions")
STAGE_DEPENDENCIES_SQL = staging_sql("stg_dependencies")
STAGE_CRATE_DOWNLOADS_SQL = staging_sql("stg_crate_downloads")
STAGE_DEFAULT_VERSIONS_SQL = staging_sql("stg_default_versions")
STAGE_CRATE_OWNERS_SQL = staging_sql("stg_crate_owners")
STAGE_USERS_SQL = staging_sql("stg_users")
STAGE_TEAMS_SQL = staging_sql("stg_teams")
STAGE_CATEGORIES_SQL = staging_sql("stg_categories")
STAGE_CRATES_CATEGORIES_SQL = staging_sql("stg_crates_categories")

STAGE_VERSION_DOWNLOADS_SQL = (
    "SELECT version_id, downloads, CAST(date AS DATE) AS date FROM version_downloads WHERE downloads >= 0")

QUARANTINE_INVALID_DOWNLOADS_SQL = """
SELECT version_id, downloads, CAST(date AS DATE) AS date,
       CASE WHEN downloads IS NULL THEN 'null_downloads' ELSE 'negative_downloads' END AS reason
FROM version_downloads WHERE downloads IS NULL OR downloads < 0"""

TO_UTC_SQL = "SELECT id, CAST(CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at FROM crates"
