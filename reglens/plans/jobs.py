"""Warehouse jobs over a snapshot folder: first build, inventory and ad-hoc
SQL.  Each builds a fresh warehouse under the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reglens.plans.warehouse import Warehouse, adhoc_query, bootstrap, table_inventory
from reglens.session import scratch_path
from reglens.tables import read_tables

# An example ad-hoc question over the staging layer: the ten packages with
# the most downloads in the fact, with their release counts.
TOP_PACKAGES_SQL = """
WITH per_package AS (
  SELECT v.crate_id, SUM(f.downloads) AS downloads
  FROM staging_stg_version_downloads f
  JOIN staging_stg_versions v ON f.version_id = v.id
  GROUP BY v.crate_id
), releases AS (
  SELECT crate_id, COUNT(*) AS releases FROM staging_stg_versions GROUP BY crate_id
)
SELECT c.id AS crate_id, c.name, p.downloads, r.releases
FROM per_package p
JOIN staging_stg_crates c ON c.id = p.crate_id
JOIN releases r ON r.crate_id = p.crate_id
ORDER BY p.downloads DESC, c.id
LIMIT 10
"""


def build(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, DataFrame]:
    root = scratch_path(spark, name)
    report = bootstrap(spark, read_tables(spark, tables_dir), root)
    return root, report


def bootstrap_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First build from the snapshot's raw tables; returns the check report."""
    return build(spark, tables_dir, "bootstrap")[1]


def table_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the warehouse, then list its tables by layer with row counts."""
    root, _ = build(spark, tables_dir, "inventory")
    return table_inventory(spark, root)


def adhoc_query_job(spark: SparkSession, tables_dir: str, sql: str = TOP_PACKAGES_SQL) -> DataFrame:
    """Build the warehouse, register its layers and run a read-only query."""
    root, _ = build(spark, tables_dir, "adhoc")
    Warehouse(spark, root).register()
    return adhoc_query(spark, sql)
