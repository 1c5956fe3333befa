"""Joins that find orphans split a release with a large share of the fact."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reglens.operators import orphans, quality

SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}


@pytest.mark.parametrize("find", [
    orphans.orphan_rows, orphans.flag_orphans,
    lambda fact, versions: quality.check_relationship(fact, "version_id", versions, "id"),
], ids=["orphan_rows", "flag_orphans", "check_relationship"])
def test_hot_release_is_split(spark, tmp_path, find):
    hot = F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id"))
    spark.range(400_000).repartition(8).select(
        hot.alias("version_id"), F.col("id").alias("downloads"),
        F.to_date(F.lit("2024-10-01")).alias("date")).write.parquet(f"{tmp_path}/fact")
    before = {k: spark.conf.get(k) for k in SETTINGS if spark.conf.get(k, None) is not None}
    try:
        for key, value in SETTINGS.items():
            spark.conf.set(key, value)
        found = find(spark.read.parquet(f"{tmp_path}/fact"), spark.range(0, 400_000, 3))
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in SETTINGS:
            spark.conf.set(key, before[key]) if key in before else spark.conf.unset(key)
