"""Orphan-download dashboard jobs over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reglens.operators import orphans
from reglens.operators.staging import stage_version_downloads
from reglens.tables import read_table


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_version_downloads(read_table(spark, tables_dir, "version_downloads"))


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "versions")


def _crates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crates")


def flag_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphans.flag_orphans(_fact(spark, tables_dir), _versions(spark, tables_dir))


def orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphans.orphan_rows(_fact(spark, tables_dir), _versions(spark, tables_dir))


def warehouse_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphans.warehouse_totals(_crates(spark, tables_dir), _versions(spark, tables_dir),
                                    _fact(spark, tables_dir))


def orphan_version_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphans.orphan_version_count(_fact(spark, tables_dir), _versions(spark, tables_dir))


def orphan_download_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphans.orphan_download_share(_fact(spark, tables_dir), _versions(spark, tables_dir))


def orphan_record_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphans.orphan_record_share(_fact(spark, tables_dir), _versions(spark, tables_dir))


def orphan_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphans.orphan_date_range(_fact(spark, tables_dir), _versions(spark, tables_dir))


def orphan_average_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphans.orphan_average_gap(_fact(spark, tables_dir), _versions(spark, tables_dir))


def orphan_headline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphans.orphan_headline_metrics(_crates(spark, tables_dir), _versions(spark, tables_dir),
                                           _fact(spark, tables_dir))


def monthly_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphans.monthly_downloads(_fact(spark, tables_dir), _versions(spark, tables_dir))


def monthly_orphan_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphans.monthly_orphan_ids(_fact(spark, tables_dir), _versions(spark, tables_dir))


def monthly_orphan_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphans.monthly_orphan_summary(monthly_orphan_ids(spark, tables_dir))


def top_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphans.top_orphans(_fact(spark, tables_dir), _versions(spark, tables_dir), k=30)


def monthly_orphan_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphans.monthly_orphan_rate(_fact(spark, tables_dir), _versions(spark, tables_dir))


def orphan_rate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphans.orphan_rate_summary(monthly_orphan_rate(spark, tables_dir))


def yearly_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphans.yearly_orphans(_fact(spark, tables_dir), _versions(spark, tables_dir))
