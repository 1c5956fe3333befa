"""Ecosystem, graph, approximate and time-series jobs over a snapshot folder.

Inputs are staged first, so instants are UTC timestamps and flags booleans;
staging is lazy and only the columns a job uses are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reglens.operators import approx, ecosystem as eco, graph, names, releases, staging, supply_chain, timeseries
from reglens.tables import read_table


def _staged(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    raw = read_table(spark, tables_dir, name)
    if name == "version_downloads":
        return staging.stage_version_downloads(raw)
    return staging.stage(raw, f"stg_{name}")


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged(spark, tables_dir, "version_downloads")


def resolve_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eco.resolve_owners(_staged(spark, tables_dir, "crate_owners"),
                              _staged(spark, tables_dir, "users"),
                              _staged(spark, tables_dir, "teams"))


def owner_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eco.owner_portfolio(_staged(spark, tables_dir, "crate_owners"),
                               _staged(spark, tables_dir, "users"),
                               _staged(spark, tables_dir, "teams"),
                               _staged(spark, tables_dir, "crate_downloads"))


def abandoned_crates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eco.abandoned_crates(_staged(spark, tables_dir, "crates"),
                                _staged(spark, tables_dir, "crate_owners"),
                                _staged(spark, tables_dir, "users"))


def category_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eco.category_rollup(_staged(spark, tables_dir, "categories"),
                               _staged(spark, tables_dir, "crates_categories"))


def category_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eco.category_downloads(_staged(spark, tables_dir, "categories"),
                                  _staged(spark, tables_dir, "crates_categories"),
                                  _fact(spark, tables_dir),
                                  _staged(spark, tables_dir, "versions"))


def top_crates_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eco.top_crates_per_category(_staged(spark, tables_dir, "crates_categories"),
                                       _fact(spark, tables_dir),
                                       _staged(spark, tables_dir, "versions"))


def explode_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eco.explode_set(_staged(spark, tables_dir, "versions"), "keywords")


def explode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eco.explode_features(_staged(spark, tables_dir, "versions"))


def parse_semver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eco.parse_semver(_staged(spark, tables_dir, "versions"))


def latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eco.latest_versions(_staged(spark, tables_dir, "versions"))


def release_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eco.release_cadence(_staged(spark, tables_dir, "versions"))


def license_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eco.license_mix(_staged(spark, tables_dir, "default_versions"),
                           _staged(spark, tables_dir, "versions"))


def edition_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eco.edition_adoption(_staged(spark, tables_dir, "versions"))


def reverse_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eco.reverse_dependencies(_staged(spark, tables_dir, "dependencies"),
                                    _staged(spark, tables_dir, "default_versions"))


def crate_download_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eco.crate_download_trend(_fact(spark, tables_dir), _staged(spark, tables_dir, "versions"),
                                    _staged(spark, tables_dir, "crates"))


def download_growth_mom(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eco.download_growth_mom(_fact(spark, tables_dir), _staged(spark, tables_dir, "versions"))


def yanked_downloads_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eco.yanked_downloads_monthly(_fact(spark, tables_dir),
                                        _staged(spark, tables_dir, "versions"))


def reconcile_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eco.reconcile_counters(_staged(spark, tables_dir, "categories"),
                                  _staged(spark, tables_dir, "crates_categories"),
                                  _staged(spark, tables_dir, "default_versions"),
                                  _staged(spark, tables_dir, "crate_downloads"),
                                  _staged(spark, tables_dir, "versions"))


def crate_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eco.crate_health_report(_staged(spark, tables_dir, "crates"),
                                   _staged(spark, tables_dir, "versions"),
                                   _staged(spark, tables_dir, "crate_owners"),
                                   _staged(spark, tables_dir, "dependencies"),
                                   _staged(spark, tables_dir, "default_versions"),
                                   _fact(spark, tables_dir))


def transitive_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.transitive_dependencies(_staged(spark, tables_dir, "dependencies"),
                                         _staged(spark, tables_dir, "default_versions"))


def dependency_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.dependency_components(_staged(spark, tables_dir, "crates"),
                                       _staged(spark, tables_dir, "dependencies"),
                                       _staged(spark, tables_dir, "versions"))


def crate_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.crate_rank(_staged(spark, tables_dir, "crates"),
                            _staged(spark, tables_dir, "dependencies"),
                            _staged(spark, tables_dir, "default_versions"))


def approx_monthly_distinct_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_monthly_distinct_versions(_fact(spark, tables_dir))


def approx_download_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_download_quantiles(_fact(spark, tables_dir),
                                            _staged(spark, tables_dir, "versions"))


def approx_top_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_versions(_fact(spark, tables_dir))


def download_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.download_forecast(_fact(spark, tables_dir),
                                        _staged(spark, tables_dir, "versions"))


def download_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.download_anomalies(_fact(spark, tables_dir),
                                         _staged(spark, tables_dir, "versions"))


def keyword_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eco.keyword_downloads(_staged(spark, tables_dir, "versions"),
                                 _staged(spark, tables_dir, "default_versions"),
                                 _fact(spark, tables_dir))


def dependency_kind_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eco.dependency_kind_mix(_staged(spark, tables_dir, "dependencies"),
                                   _staged(spark, tables_dir, "default_versions"))


def keyword_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eco.keyword_trends(_staged(spark, tables_dir, "versions"), _staged(spark, tables_dir, "default_versions"),
                              _fact(spark, tables_dir))


def owner_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eco.owner_churn(_staged(spark, tables_dir, "crate_owners"))


def dependency_depth_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.dependency_depth_histogram(_staged(spark, tables_dir, "dependencies"),
                                            _staged(spark, tables_dir, "default_versions"))


def release_uptake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return releases.release_uptake(_staged(spark, tables_dir, "versions"), _fact(spark, tables_dir))


def outdated_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return releases.outdated_dependencies(_staged(spark, tables_dir, "dependencies"),
                                          _staged(spark, tables_dir, "default_versions"),
                                          _staged(spark, tables_dir, "versions"))


def lookalike_crates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names.lookalike_crates(_staged(spark, tables_dir, "crates"), _staged(spark, tables_dir, "crate_downloads"))


def install_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supply_chain.install_footprint(_staged(spark, tables_dir, "dependencies"),
                                          _staged(spark, tables_dir, "default_versions"),
                                          _staged(spark, tables_dir, "versions"))


def takeover_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supply_chain.takeover_reach(_staged(spark, tables_dir, "crate_owners"),
                                       _staged(spark, tables_dir, "dependencies"),
                                       _staged(spark, tables_dir, "default_versions"))


def used_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supply_chain.used_together(_staged(spark, tables_dir, "dependencies"),
                                      _staged(spark, tables_dir, "default_versions"))
