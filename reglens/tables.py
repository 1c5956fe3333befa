"""Reading the registry tables of one snapshot folder.

A snapshot folder holds one Parquet file (or folder) per table, named after the
table.  Readers return lazy DataFrames; column pruning and filters reach the
Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REGISTRY_TABLES = (
    "crates", "versions", "dependencies", "version_downloads", "default_versions",
    "crate_downloads", "crate_owners", "users", "teams", "categories",
    "crates_categories",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a snapshot folder as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str,
                names: tuple[str, ...] | list[str] = REGISTRY_TABLES) -> dict[str, DataFrame]:
    """Several tables of a snapshot folder, keyed by table name."""
    return {name: read_table(spark, tables_dir, name) for name in names}
