"""Package names that could be mistaken for more popular ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _without_one(name: Column) -> Column:
    """Each place in a name with the name as it reads without that character."""
    return F.when(F.length(name) > 0, F.transform(
        F.sequence(F.lit(1), F.length(name)),
        lambda i: F.struct(i.alias("place"), F.concat(
            F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))).alias("rest"))))


def lookalike_crates(crates: DataFrame, crate_downloads: DataFrame) -> DataFrame:
    """Per package, the most downloaded other package whose lower-cased name
    differs by at most one inserted, removed or replaced character.

    Only packages with strictly more downloads count, and ties go to the smaller
    id.  Returns ``crate_id``, ``name``, ``downloads``, ``lookalike_id``,
    ``lookalike_name`` and ``lookalike_downloads``.

    Names that are alike share a key: the name itself, the name without a
    character, or the latter with its place.  Each key keeps only its most
    downloaded package, so no pairs of names are formed however many are alike.
    """
    named = (crates.select("id", "name", F.lower("name").alias("lower"))
                   .join(crate_downloads.select(F.col("crate_id").alias("id"), "downloads"), "id", "left")
                   .withColumns({"downloads": F.coalesce("downloads", F.lit(0)).cast("bigint"),
                                 "cuts": _without_one(F.col("lower"))}))

    def keys(whole: str, cut: str) -> Column:
        """Places above 0 are those of a replaced character."""
        def key(kind: str, place: Column, text: Column) -> Column:
            return F.struct(F.lit(kind).alias("kind"), place.alias("place"), text.alias("text"))

        cuts = F.coalesce("cuts", F.expr("CAST(array() AS array<struct<place:int,rest:string>>)"))
        return F.concat(
            F.array(key("equal", F.lit(0), F.col("lower")), key(whole, F.lit(0), F.col("lower"))),
            F.transform(cuts, lambda c: key("replaced", c["place"], c["rest"])),
            F.transform(cuts, lambda c: key(cut, F.lit(0), c["rest"])))

    # What is whole in one name is cut in the other.
    best = (named.where("lower IS NOT NULL")
                 .select(F.explode(keys("shorter", "longer")).alias("key"),
                         F.struct("downloads", (-F.col("id")).alias("order"), "id", "name").alias("package"))
                 .groupBy("key").agg(F.max("package").alias("best")))
    wanted = named.where("lower IS NOT NULL").select(
        F.col("id").alias("crate_id"), "name", "downloads", F.explode(keys("longer", "shorter")).alias("key"))
    return (wanted.join(best, "key").where("best.downloads > downloads")
                  .groupBy("crate_id", "name", "downloads").agg(F.max("best").alias("best"))
                  .select("crate_id", "name", "downloads", F.col("best.id").alias("lookalike_id"),
                          F.col("best.name").alias("lookalike_name"),
                          F.col("best.downloads").alias("lookalike_downloads")))
