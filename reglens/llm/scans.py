"""Running sums within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from reglens.session import persist


def running_sums(rows: DataFrame, group: str, order: list[str], sums: dict[str, Column]) -> DataFrame:
    """``rows`` with the running sums of ``sums`` within each ``group``, in
    ascending ``order`` (NULLs first), each row's own value included.

    Rows are range-partitioned by group and order, so a group may span many
    tasks.  Each part is summed by itself; groups that continue from earlier
    parts, of which a part has at most one, add what those parts came to.
    """
    split = persist(rows.withColumns({f"__{name}": value for name, value in sums.items()})
                        .repartitionByRange(group, *order).withColumn("__part", F.spark_partition_id()))
    here = Window.partitionBy("__part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("__of").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    parts = split.groupBy(F.col(group).alias("__of"), F.col("__part").alias("__at")).agg(
        *[F.sum(f"__{name}").alias(f"__{name}") for name in sums])
    carried = parts.select("__of", "__at", *[F.sum(f"__{name}").over(earlier).alias(f"__{name}_before") for name in sums],
                           F.count(F.lit(1)).over(earlier).alias("__n")).where("__n > 0").drop("__n")
    summed = split.withColumns({name: F.sum(f"__{name}").over(here) for name in sums})
    joined = summed.join(carried, (F.col(group) == F.col("__of")) & (F.col("__part") == F.col("__at")), "left")
    return joined.select(*rows.columns, *[
        (F.col(name) + F.coalesce(F.col(f"__{name}_before"), F.lit(0))).alias(name) for name in sums])
