"""Package-ecosystem analytics over the staged registry tables.

Fact-based figures never join fact rows directly: the fact is first rolled up
to one row per release (and day or month where needed) with map-side partial
aggregation, then joined to the release table to find each release's package.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from reglens.functions.semver import precedence_key, semver_parts
from reglens.functions.sets import explode_set_literal
from reglens.session import persist


# ---------------------------------------------------------------------------
# shared building blocks

def release_packages(versions: DataFrame) -> DataFrame:
    """(version_id, crate_id) of every existing release."""
    return versions.select(F.col("id").alias("version_id"), "crate_id").where(
        F.col("version_id").isNotNull()).dropDuplicates(["version_id"])


def package_downloads(fact: DataFrame, versions: DataFrame, *keys: Column) -> DataFrame:
    """Non-orphan fact downloads per package (and ``keys``): crate_id, keys, downloads.

    Orphan rows have no package and drop out of the inner join.
    """
    per_release = fact.groupBy("version_id", *keys).agg(F.sum("downloads").alias("downloads"))
    joined = per_release.join(release_packages(versions), "version_id", "inner")
    key_cols = [c for c in per_release.columns if c not in ("version_id", "downloads")]
    return (joined.groupBy("crate_id", *key_cols)
                  .agg(F.sum("downloads").cast("bigint").alias("downloads")))


def owner_logins(users: DataFrame, teams: DataFrame) -> DataFrame:
    """Logins of every possible owner: owner_kind (0 user, 1 team), owner_id,
    login, deleted_user (a user whose gh_id is -1 or 0)."""
    u = users.select(F.lit(0).cast("bigint").alias("owner_kind"), F.col("id").alias("owner_id"),
                     F.col("gh_login").alias("login"),
                     F.col("gh_id").isin(-1, 0).alias("deleted_user"))
    t = teams.select(F.lit(1).cast("bigint").alias("owner_kind"), F.col("id").alias("owner_id"),
                     F.col("login"), F.lit(False).alias("deleted_user"))
    return u.unionByName(t)


def category_ancestors(categories: DataFrame) -> DataFrame:
    """(category_id, ancestor_id) for every category and each of its
    ancestors, itself included.  C is an ancestor of D when D's slug is C's
    slug followed by ``::`` and more levels."""
    parts = F.split(F.col("slug"), "::")
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts)),
                           lambda i: F.array_join(F.slice(parts, 1, i), "::"))
    expanded = categories.select(F.col("id").alias("category_id"),
                                 F.explode(prefixes).alias("ancestor_slug"))
    anc = categories.select(F.col("id").alias("ancestor_id"), F.col("slug").alias("ancestor_slug"))
    return expanded.join(anc, "ancestor_slug", "inner").select("category_id", "ancestor_id").distinct()


# ---------------------------------------------------------------------------
# owners

def resolve_owners(owners: DataFrame, users: DataFrame, teams: DataFrame) -> DataFrame:
    """Each owner row with its user or team login and a deleted-user flag."""
    logins = owner_logins(users, teams)
    return (owners.join(logins, ["owner_kind", "owner_id"], "left")
                  .select("crate_id", "owner_id", "owner_kind", "login", "deleted_user",
                          "created_at", "created_by"))


def owner_portfolio(owners: DataFrame, users: DataFrame, teams: DataFrame,
                    crate_downloads: DataFrame) -> DataFrame:
    """Per owner: packages owned, their lifetime downloads, first ownership."""
    per_pkg = (owners.groupBy("owner_kind", "owner_id", "crate_id")
                     .agg(F.min("created_at").alias("first_owned")))
    dl = crate_downloads.groupBy("crate_id").agg(F.sum("downloads").alias("pkg_downloads"))
    per_owner = (per_pkg.join(dl, "crate_id", "left")
                        .groupBy("owner_kind", "owner_id")
                        .agg(F.count(F.lit(1)).alias("crates"),
                             F.coalesce(F.sum("pkg_downloads"), F.lit(0)).cast("bigint").alias("downloads"),
                             F.min("first_owned").alias("first_owned")))
    return (per_owner.join(owner_logins(users, teams), ["owner_kind", "owner_id"], "left")
                     .select("owner_kind", "owner_id", "login", "crates", "downloads", "first_owned"))


def abandoned_crates(crates: DataFrame, owners: DataFrame, users: DataFrame) -> DataFrame:
    """Packages with at least one owner row, every one a deleted user account."""
    deleted = users.where(F.col("gh_id").isin(-1, 0)).select(
        F.col("id").alias("owner_id"), F.lit(True).alias("deleted"))
    flagged = owners.join(deleted, "owner_id", "left").select(
        "crate_id", "owner_id",
        ((F.col("owner_kind") == 0) & F.coalesce(F.col("deleted"), F.lit(False))).alias("gone"))
    per_pkg = (flagged.groupBy("crate_id")
                      .agg(F.bool_and("gone").alias("all_gone"),
                           F.count_distinct("owner_id").alias("owners"))
                      .where(F.col("all_gone")))
    return (crates.select(F.col("id").alias("crate_id"), "name")
                  .join(per_pkg, "crate_id", "inner")
                  .select("crate_id", "name", F.col("owners").cast("bigint").alias("owners")))


# ---------------------------------------------------------------------------
# categories

def category_rollup(categories: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct packages per category, directly and with all descendants."""
    cats = categories.select(F.col("id").alias("category_id"), "slug")
    known = links.join(cats.select("category_id"), "category_id", "left_semi")
    direct = known.groupBy("category_id").agg(F.count_distinct("crate_id").alias("direct_crates"))
    total = (known.join(category_ancestors(categories), "category_id", "inner")
                  .groupBy(F.col("ancestor_id").alias("category_id"))
                  .agg(F.count_distinct("crate_id").alias("total_crates")))
    return (cats.join(direct, "category_id", "left").join(total, "category_id", "left")
                .select("category_id", "slug",
                        F.coalesce("direct_crates", F.lit(0)).cast("bigint").alias("direct_crates"),
                        F.coalesce("total_crates", F.lit(0)).cast("bigint").alias("total_crates")))


def category_downloads(categories: DataFrame, links: DataFrame, fact: DataFrame,
                       versions: DataFrame) -> DataFrame:
    """Per category: distinct packages of it and its descendants, and their
    downloads, each package counted once."""
    cats = categories.select(F.col("id").alias("category_id"), "slug")
    pairs = (links.join(category_ancestors(categories), "category_id", "inner")
                  .select(F.col("ancestor_id").alias("category_id"), "crate_id").distinct())
    dl = package_downloads(fact, versions)
    per_cat = (pairs.join(dl, "crate_id", "left")
                    .groupBy("category_id")
                    .agg(F.count(F.lit(1)).alias("crates"),
                         F.coalesce(F.sum("downloads"), F.lit(0)).alias("downloads")))
    return (cats.join(per_cat, "category_id", "left")
                .select("category_id", "slug",
                        F.coalesce("crates", F.lit(0)).cast("bigint").alias("crates"),
                        F.coalesce("downloads", F.lit(0)).cast("bigint").alias("downloads")))


def top_crates_per_category(links: DataFrame, fact: DataFrame, versions: DataFrame,
                            k: int = 5) -> DataFrame:
    """The ``k`` most downloaded packages directly in each category.

    Ranked by downloads descending, ties by smaller crate_id.  The rank filter
    sits right above the window, so Spark keeps only the top rows per category
    in each task before the shuffle.
    """
    pairs = links.select("category_id", "crate_id").where(
        F.col("category_id").isNotNull() & F.col("crate_id").isNotNull()).distinct()
    dl = package_downloads(fact, versions)
    scored = pairs.join(dl, "crate_id", "left").withColumn(
        "downloads", F.coalesce("downloads", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("category_id").orderBy(F.col("downloads").desc(), F.col("crate_id").asc())
    return (scored.withColumn("rank", F.row_number().over(w))
                  .where(F.col("rank") <= k)
                  .select("category_id", F.col("rank").cast("int").alias("rank"), "crate_id", "downloads"))


# ---------------------------------------------------------------------------
# releases

def explode_set(df: DataFrame, column: str = "keywords", id_col: str = "id") -> DataFrame:
    """One row per member of a set-literal column: version_id, position, member."""
    src = df.select(F.col(id_col).alias("version_id"), column)
    return explode_set_literal(src, column, ["version_id"])


def keyword_trends(versions: DataFrame, default_versions: DataFrame, fact: DataFrame) -> DataFrame:
    """Monthly packages and downloads per keyword: ``month``, ``keyword``,
    ``crates``, ``downloads``.

    A package has the keywords of its default release, each once, and counts in
    full for each of them with the downloads of all its releases.
    """
    per_release = fact.groupBy("version_id", F.trunc("date", "month").alias("month")).agg(
        F.sum("downloads").alias("downloads"))
    per_package = (per_release.join(versions.select(F.col("id").alias("version_id"), "crate_id"), "version_id")
                              .groupBy("crate_id", "month").agg(F.sum("downloads").alias("downloads")))
    default = versions.join(default_versions.select(F.col("version_id").alias("id")), "id", "left_semi")
    keywords = explode_set_literal(default.select("crate_id", "keywords"), "keywords", ["crate_id"]).where(
        F.col("member").isNotNull()).select("crate_id", F.col("member").alias("keyword")).distinct()
    return (per_package.join(keywords, "crate_id").groupBy("month", "keyword")
                       .agg(F.count(F.lit(1)).alias("crates"), F.sum("downloads").cast("bigint").alias("downloads")))


def owner_churn(owners: DataFrame) -> DataFrame:
    """Owners added to packages per month: ``month``, ``user_owners``,
    ``team_owners``.  An owner joins a package once, at the earliest time stated."""
    joined = (owners.where(F.col("owner_kind").isin(0, 1)).groupBy("crate_id", "owner_kind", "owner_id")
                    .agg(F.min("created_at").alias("since")))
    return joined.groupBy(F.trunc(F.col("since").cast("date"), "month").alias("month")).agg(
        F.count_if(F.col("owner_kind") == 0).alias("user_owners"),
        F.count_if(F.col("owner_kind") == 1).alias("team_owners"))


def explode_features(versions: DataFrame) -> DataFrame:
    """(version_id, feature, enables) rows from the JSON feature map."""
    fmap = F.from_json(F.col("features"), "map<string,array<string>>")
    per_feature = versions.select(F.col("id").alias("version_id"),
                                  F.explode(fmap).alias("feature", "items"))
    return per_feature.select("version_id", "feature", F.explode_outer("items").alias("enables"))


def parse_semver(versions: DataFrame) -> DataFrame:
    """major, minor, patch, pre and build of each release number."""
    p = semver_parts(F.col("num"))
    return versions.select(F.col("id").alias("version_id"),
                           *[p[k].alias(k) for k in ("major", "minor", "patch", "pre", "build")])


def latest_versions(versions: DataFrame) -> DataFrame:
    """Highest non-yanked release per package by semantic-version precedence;
    ties by later created_at, then larger id.  A ``max`` over an ordered
    struct: partial aggregation, no window, no per-package sort."""
    best = F.max(F.struct(precedence_key(F.col("num_no_build")).alias("key"),
                          F.col("created_at").alias("created_at"),
                          F.col("id").alias("id"),
                          F.col("num").alias("num"))).alias("best")
    return (versions.where(F.col("yanked") == F.lit(False))
                    .groupBy("crate_id").agg(best)
                    .select("crate_id", F.col("best.id").alias("version_id"),
                            F.col("best.num").alias("num")))


def _range_split(df: DataFrame, *cols: str) -> DataFrame:
    """Range-partition ``df`` on ``cols`` (which splits even one hot key over
    several partitions) and tag each row with its partition id.  The result is
    written, so that all its readers see the same partitions."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return persist(df.repartitionByRange(parts, *cols).withColumn("pid", F.spark_partition_id()))


def consecutive_gaps(versions: DataFrame) -> DataFrame:
    """(crate_id, gap_days) between each release and the previous release of
    the same package, ordered by created_at then id.

    The releases are range-partitioned on (crate_id, created_at, id), so a
    package with a huge share of all releases is split over several tasks;
    the previous release is looked up within each partition, and for a
    partition's first row in the last row of the partition before it (a table
    of one row per partition).
    """
    split = _range_split(versions.select("crate_id", "created_at", "id"), "crate_id", "created_at", "id")
    w = Window.partitionBy("pid").orderBy("crate_id", "created_at", "id")
    within = split.select("pid", "crate_id", "created_at",
                          F.lag("crate_id").over(w).alias("prev_crate"),
                          F.lag("created_at").over(w).alias("prev_ts"),
                          F.row_number().over(w).alias("rn"))
    last = split.groupBy("pid").agg(F.max(F.struct("crate_id", "created_at", "id")).alias("last"))
    before = (last.select("pid", F.lag("last").over(Window.orderBy("pid")).alias("before"))
                  .select("pid", F.col("before.crate_id").alias("b_crate"),
                          F.col("before.created_at").alias("b_ts")))
    joined = within.join(before, "pid", "left")
    prev_crate = F.when(F.col("rn") == 1, F.col("b_crate")).otherwise(F.col("prev_crate"))
    prev_ts = F.when(F.col("rn") == 1, F.col("b_ts")).otherwise(F.col("prev_ts"))
    gap = F.when(prev_crate == F.col("crate_id"),
                 F.timestamp_diff("MICROSECOND", prev_ts, F.col("created_at")) / F.lit(86_400_000_000.0))
    return joined.select("crate_id", gap.alias("gap_days")).where(F.col("gap_days").isNotNull())


def exact_median(values: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middle values
    for an even count) without gathering a key's values in one task: values
    are range-sorted, each partition's rank offset per key comes from a table
    of per-partition counts, and only the middle ranks are kept."""
    split = _range_split(values.select(key, value), key, value)
    counts = split.groupBy("pid", key).agg(F.count(F.lit(1)).alias("c"))
    cw = Window.partitionBy(key).orderBy("pid")
    offsets = counts.select("pid", key, (F.sum("c").over(cw) - F.col("c")).alias("offset"),
                            F.sum("c").over(Window.partitionBy(key)).alias("n"))
    rw = Window.partitionBy("pid", key).orderBy(value)
    ranked = (split.withColumn("rn", F.row_number().over(rw))
                   .join(offsets, ["pid", key], "inner")
                   .withColumn("rank", F.col("offset") + F.col("rn")))
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor((F.col("n") + 2) / 2)
    return (ranked.where((F.col("rank") == lo) | (F.col("rank") == hi))
                  .groupBy(key).agg(F.avg(value).alias("median")))


def release_cadence(versions: DataFrame) -> DataFrame:
    """Per package with two or more releases: count, first and last release,
    and the median gap in days between consecutive releases (exact).  No step
    keeps one package's releases together in a single task."""
    per_pkg = versions.groupBy("crate_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("created_at").alias("first_release"),
        F.max("created_at").alias("last_release")).where(F.col("versions") >= 2)
    med = exact_median(consecutive_gaps(versions), "crate_id", "gap_days")
    return (per_pkg.join(med, "crate_id", "left")
                   .select("crate_id", F.col("versions").cast("bigint"), "first_release",
                           "last_release", F.col("median").cast("double").alias("median_gap_days")))


def license_mix(default_versions: DataFrame, versions: DataFrame) -> DataFrame:
    """License expressions of each package's default release, with shares."""
    lic = (default_versions.select("crate_id", "version_id")
                           .join(versions.select(F.col("id").alias("version_id"), "license"),
                                 "version_id", "inner"))
    counts = lic.groupBy("license").agg(F.count(F.lit(1)).alias("crates"))
    total = lic.select(F.count(F.lit(1))).scalar()
    return counts.select("license", F.col("crates").cast("bigint"),
                         (F.col("crates") * F.lit(100.0) / total).cast("double").alias("share_pct"))


def edition_adoption(versions: DataFrame) -> DataFrame:
    """Share of releases per edition within each publication year (UTC)."""
    counts = (versions.groupBy(F.year("created_at").cast("bigint").alias("year"), "edition")
                      .agg(F.count(F.lit(1)).alias("versions")))
    per_year = counts.groupBy("year").agg(F.sum("versions").alias("year_versions"))
    return (counts.join(per_year, "year", "inner")
                  .select("year", "edition", F.col("versions").cast("bigint"),
                          (F.col("versions") * F.lit(100.0) / F.col("year_versions"))
                          .cast("double").alias("pct")))


# ---------------------------------------------------------------------------
# dependencies

def reverse_dependencies(dependencies: DataFrame, default_versions: DataFrame) -> DataFrame:
    """Per required package and kind: distinct packages whose default release requires it."""
    dv = default_versions.select(F.col("version_id"), F.col("crate_id").alias("dependent"))
    return (dependencies.select("version_id", "crate_id", "kind")
                        .join(dv, "version_id", "inner")
                        .groupBy("crate_id", "kind")
                        .agg(F.count_distinct("dependent").cast("bigint").alias("dependents")))


# ---------------------------------------------------------------------------
# downloads over time

def crate_download_trend(fact: DataFrame, versions: DataFrame, crates: DataFrame) -> DataFrame:
    """Monthly non-orphan downloads per package, with the package name."""
    monthly = package_downloads(fact, versions, F.trunc("date", "month").alias("month"))
    names = crates.select(F.col("id").alias("crate_id"), "name").dropDuplicates(["crate_id"])
    return (monthly.join(names, "crate_id", "left")
                   .select("crate_id", "name", "month", "downloads"))


def download_growth_mom(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Per package and month: downloads, the previous calendar month's, and
    the growth in percent (NULL without a previous month or from 0)."""
    monthly = package_downloads(fact, versions, F.trunc("date", "month").alias("month"))
    prev = monthly.select("crate_id", F.add_months("month", 1).alias("month"),
                          F.col("downloads").alias("prev_downloads"))
    growth = F.when(F.col("prev_downloads") != 0,
                    (F.col("downloads") - F.col("prev_downloads")) * F.lit(100.0)
                    / F.col("prev_downloads"))
    return (monthly.join(prev, ["crate_id", "month"], "left")
                   .select("crate_id", "month", "downloads", "prev_downloads",
                           growth.cast("double").alias("growth_pct")))


def yanked_downloads_monthly(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Monthly downloads of yanked and live releases (orphans left out)."""
    per_release = fact.groupBy("version_id", F.trunc("date", "month").alias("month")).agg(
        F.sum("downloads").alias("downloads"))
    flags = versions.select(F.col("id").alias("version_id"), "yanked").dropDuplicates(["version_id"])
    j = per_release.join(flags, "version_id", "inner")
    m = j.groupBy("month").agg(
        F.coalesce(F.sum(F.when(F.col("yanked"), F.col("downloads"))), F.lit(0)).cast("bigint").alias("yanked_downloads"),
        F.coalesce(F.sum(F.when(~F.col("yanked"), F.col("downloads"))), F.lit(0)).cast("bigint").alias("live_downloads"))
    total = F.col("yanked_downloads") + F.col("live_downloads")
    return m.select("month", "yanked_downloads", "live_downloads",
                    F.when(total != 0, F.col("yanked_downloads") * F.lit(100.0) / total)
                     .cast("double").alias("yanked_pct")).orderBy("month")


# ---------------------------------------------------------------------------
# counters and the health report

def reconcile_counters(categories: DataFrame, links: DataFrame, default_versions: DataFrame,
                       crate_downloads: DataFrame, versions: DataFrame) -> DataFrame:
    """Stored counters that differ (NULL-safe) from values recomputed from detail."""
    def mismatches(stored: DataFrame, computed: DataFrame, name: str) -> DataFrame:
        j = stored.join(computed, "entity_id", "left").withColumn(
            "computed", F.coalesce("computed", F.lit(0)).cast("bigint"))
        return (j.where(~F.col("stored").eqNullSafe(F.col("computed")))
                 .select(F.lit(name).alias("counter"), "entity_id",
                         F.col("stored").cast("bigint"), "computed"))

    cat = mismatches(
        categories.select(F.col("id").alias("entity_id"), F.col("crates_cnt").alias("stored")),
        links.groupBy(F.col("category_id").alias("entity_id"))
             .agg(F.count_distinct("crate_id").alias("computed")),
        "categories.crates_cnt")
    # One aggregate over the releases answers both package counters.
    per_pkg = versions.groupBy(F.col("crate_id").alias("entity_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("downloads").alias("dl"))
    nv = mismatches(
        default_versions.select(F.col("crate_id").alias("entity_id"),
                                F.col("num_versions").alias("stored")),
        per_pkg.select("entity_id", F.col("n").alias("computed")),
        "default_versions.num_versions")
    dl = mismatches(
        crate_downloads.select(F.col("crate_id").alias("entity_id"),
                               F.col("downloads").alias("stored")),
        per_pkg.select("entity_id", F.col("dl").alias("computed")),
        "crate_downloads.downloads")
    return cat.unionByName(nv).unionByName(dl)


def crate_health_report(crates: DataFrame, versions: DataFrame, owners: DataFrame,
                        dependencies: DataFrame, default_versions: DataFrame,
                        fact: DataFrame) -> DataFrame:
    """One row per package: releases, yanks, latest release, owners, normal
    dependents and non-orphan fact downloads.  Every part is reduced to one row
    per package before the joins."""
    rel = versions.groupBy("crate_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("yanked")).alias("yanked_versions"))
    latest = latest_versions(versions).select("crate_id", F.col("num").alias("latest_num"))
    own = (owners.select("crate_id", "owner_kind", "owner_id").distinct()
                 .groupBy("crate_id").agg(F.count(F.lit(1)).alias("owners")))
    deps = (reverse_dependencies(dependencies, default_versions)
            .where(F.col("kind") == 0)
            .select("crate_id", F.col("dependents").alias("normal_dependents")))
    dl = package_downloads(fact, versions).withColumnRenamed("downloads", "fact_downloads")
    base = crates.select(F.col("id").alias("crate_id"), "name")
    out = (base.join(rel, "crate_id", "left").join(latest, "crate_id", "left")
               .join(own, "crate_id", "left").join(deps, "crate_id", "left")
               .join(dl, "crate_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "crate_id", "name",
        F.coalesce(F.col("versions").cast("bigint"), zero).alias("versions"),
        F.coalesce(F.col("yanked_versions").cast("bigint"), zero).alias("yanked_versions"),
        "latest_num",
        F.coalesce(F.col("owners").cast("bigint"), zero).alias("owners"),
        F.coalesce(F.col("normal_dependents").cast("bigint"), zero).alias("normal_dependents"),
        F.coalesce(F.col("fact_downloads").cast("bigint"), zero).alias("fact_downloads"))


# ---------------------------------------------------------------------------
# keywords and requirement mix of default releases

def keyword_downloads(versions: DataFrame, default_versions: DataFrame, fact: DataFrame) -> DataFrame:
    """Per keyword of the packages' default releases: distinct packages using
    it and their non-orphan fact downloads, each package counted once.

    Keywords are the decoded members of the default release's keyword set,
    exact text (case and blanks kept); NULL members are ignored.
    """
    default_kw = (default_versions.select("crate_id", "version_id")
                  .join(versions.select(F.col("id").alias("version_id"), "keywords"), "version_id", "inner"))
    pairs = (explode_set_literal(default_kw, "keywords", ["crate_id"])
             .where(F.col("member").isNotNull())
             .select("crate_id", F.col("member").alias("keyword")).distinct())
    dl = package_downloads(fact, versions)
    return (pairs.join(dl, "crate_id", "left")
                 .groupBy("keyword")
                 .agg(F.count(F.lit(1)).alias("crates"),
                      F.coalesce(F.sum("downloads"), F.lit(0)).cast("bigint").alias("downloads")))


def dependency_kind_mix(dependencies: DataFrame, default_versions: DataFrame) -> DataFrame:
    """Per package with a default release: its requirement rows by kind
    (normal, build, dev) and the share of optional ones in percent (NULL
    without requirements)."""
    dv = default_versions.select("crate_id", "version_id")
    per = (dependencies.select("version_id", "kind", "optional")
                       .join(dv, "version_id", "inner")
                       .groupBy("crate_id")
                       .agg(F.count_if(F.col("kind") == 0).alias("normal"),
                            F.count_if(F.col("kind") == 1).alias("build"),
                            F.count_if(F.col("kind") == 2).alias("dev"),
                            F.count(F.lit(1)).alias("rows"),
                            F.count_if(F.col("optional")).alias("optional_rows")))
    base = dv.select("crate_id").where(F.col("crate_id").isNotNull()).distinct()
    zero = F.lit(0).cast("bigint")
    return (base.join(per, "crate_id", "left")
                .select("crate_id",
                        F.coalesce(F.col("normal").cast("bigint"), zero).alias("normal"),
                        F.coalesce(F.col("build").cast("bigint"), zero).alias("build"),
                        F.coalesce(F.col("dev").cast("bigint"), zero).alias("dev"),
                        F.when(F.col("rows") > 0, F.col("optional_rows") * F.lit(100.0) / F.col("rows"))
                         .cast("double").alias("optional_pct")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the raw tables registered as views under
# their own names) stating what the figures above return; tests compare the
# DataFrame plans with it.

_FACT = "(SELECT version_id, downloads, date FROM version_downloads WHERE downloads >= 0)"
_UTC = "CAST(CAST({c} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)"

RESOLVE_OWNERS_SQL = f"""
WITH l AS (SELECT 0::BIGINT AS kind, id, gh_login AS login, gh_id IN (-1, 0) AS deleted FROM users
           UNION ALL SELECT 1::BIGINT, id, login, false FROM teams)
SELECT o.crate_id, o.owner_id, o.owner_kind, l.login, l.deleted AS deleted_user,
       {_UTC.format(c='o.created_at')} AS created_at, o.created_by
FROM crate_owners o LEFT JOIN l ON l.kind = o.owner_kind AND l.id = o.owner_id"""

OWNER_PORTFOLIO_SQL = f"""
WITH l AS (SELECT 0::BIGINT AS kind, id, gh_login AS login FROM users
           UNION ALL SELECT 1::BIGINT, id, login FROM teams),
p AS (SELECT owner_kind, owner_id, crate_id, min({_UTC.format(c='created_at')}) AS first_owned
      FROM crate_owners GROUP BY ALL),
d AS (SELECT crate_id, sum(downloads) AS downloads FROM crate_downloads GROUP BY crate_id)
SELECT p.owner_kind, p.owner_id, l.login, count(*) AS crates,
       CAST(coalesce(sum(d.downloads), 0) AS BIGINT) AS downloads, min(p.first_owned) AS first_owned
FROM p LEFT JOIN d USING (crate_id) LEFT JOIN l ON l.kind = p.owner_kind AND l.id = p.owner_id
GROUP BY p.owner_kind, p.owner_id, l.login"""

ABANDONED_CRATES_SQL = """
WITH f AS (SELECT o.crate_id, o.owner_id,
                  o.owner_kind = 0 AND o.owner_id IN (SELECT id FROM users WHERE gh_id IN (-1, 0)) AS gone
           FROM crate_owners o),
g AS (SELECT crate_id, bool_and(coalesce(gone, false)) AS all_gone, count(DISTINCT owner_id) AS owners
      FROM f GROUP BY crate_id)
SELECT c.id AS crate_id, c.name, g.owners FROM crates c JOIN g ON g.crate_id = c.id WHERE g.all_gone"""

_ANCESTORS = """anc AS (SELECT d.id AS category_id, c.id AS ancestor_id FROM categories d JOIN categories c
            ON d.slug = c.slug OR starts_with(d.slug, c.slug || '::'))"""

CATEGORY_ROLLUP_SQL = f"""
WITH {_ANCESTORS},
known AS (SELECT * FROM crates_categories WHERE category_id IN (SELECT id FROM categories)),
direct AS (SELECT category_id, count(DISTINCT crate_id) AS n FROM known GROUP BY 1),
total AS (SELECT a.ancestor_id AS category_id, count(DISTINCT k.crate_id) AS n
          FROM known k JOIN anc a ON a.category_id = k.category_id GROUP BY 1)
SELECT c.id AS category_id, c.slug, coalesce(direct.n, 0) AS direct_crates, coalesce(total.n, 0) AS total_crates
FROM categories c LEFT JOIN direct ON direct.category_id = c.id LEFT JOIN total ON total.category_id = c.id"""

CATEGORY_DOWNLOADS_SQL = f"""
WITH {_ANCESTORS},
pkg AS (SELECT v.crate_id, sum(f.downloads) AS downloads FROM {_FACT} f JOIN versions v ON v.id = f.version_id
        GROUP BY v.crate_id),
pairs AS (SELECT DISTINCT a.ancestor_id AS category_id, k.crate_id FROM crates_categories k
          JOIN anc a ON a.category_id = k.category_id),
per AS (SELECT p.category_id, count(*) AS crates, coalesce(sum(pkg.downloads), 0) AS downloads
        FROM pairs p LEFT JOIN pkg USING (crate_id) GROUP BY 1)
SELECT c.id AS category_id, c.slug, coalesce(per.crates, 0) AS crates,
       CAST(coalesce(per.downloads, 0) AS BIGINT) AS downloads
FROM categories c LEFT JOIN per ON per.category_id = c.id"""

TOP_CRATES_PER_CATEGORY_SQL = f"""
WITH pkg AS (SELECT v.crate_id, sum(f.downloads) AS downloads FROM {_FACT} f
             JOIN versions v ON v.id = f.version_id GROUP BY v.crate_id),
pairs AS (SELECT DISTINCT category_id, crate_id FROM crates_categories),
s AS (SELECT p.category_id, p.crate_id, CAST(coalesce(pkg.downloads, 0) AS BIGINT) AS downloads
      FROM pairs p LEFT JOIN pkg USING (crate_id)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category_id ORDER BY downloads DESC, crate_id) AS INTEGER) AS rank FROM s)
SELECT category_id, rank, crate_id, downloads FROM r WHERE rank <= 5"""

PARSE_SEMVER_SQL = r"""
WITH p AS (SELECT id, num, regexp_matches(num, '^([0-9]+)\.([0-9]+)\.([0-9]+)(-[^+]*)?(\+.*)?$') AS ok FROM versions)
SELECT id AS version_id,
  CASE WHEN ok THEN CAST(regexp_extract(num, '^([0-9]+)', 1) AS BIGINT) END AS major,
  CASE WHEN ok THEN CAST(regexp_extract(num, '^[0-9]+\.([0-9]+)', 1) AS BIGINT) END AS minor,
  CASE WHEN ok THEN CAST(regexp_extract(num, '^[0-9]+\.[0-9]+\.([0-9]+)', 1) AS BIGINT) END AS patch,
  CASE WHEN ok AND regexp_matches(split_part(num, '+', 1), '-') THEN regexp_extract(split_part(num, '+', 1), '-(.*)$', 1) END AS pre,
  CASE WHEN ok AND strpos(num, '+') > 0 THEN substr(num, strpos(num, '+') + 1) END AS build
FROM p"""

RELEASE_CADENCE_SQL = f"""
WITH v AS (SELECT crate_id, id, {_UTC.format(c='created_at')} AS ts FROM versions),
g AS (SELECT crate_id, ts, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY crate_id ORDER BY ts, id)) AS gap FROM v)
SELECT crate_id, count(*) AS versions, min(ts) AS first_release, max(ts) AS last_release,
       quantile_cont(gap / 86400000000.0, 0.5)::DOUBLE AS median_gap_days
FROM g GROUP BY crate_id HAVING count(*) >= 2"""

LICENSE_MIX_SQL = """
WITH l AS (SELECT v.license FROM default_versions d JOIN versions v ON v.id = d.version_id)
SELECT license, count(*) AS crates, (count(*) * 100.0 / (SELECT count(*) FROM l))::DOUBLE AS share_pct
FROM l GROUP BY license"""

EDITION_ADOPTION_SQL = f"""
WITH c AS (SELECT CAST(year({_UTC.format(c='created_at')}) AS BIGINT) AS year, edition, count(*) AS versions
           FROM versions GROUP BY ALL)
SELECT year, edition, versions, (versions * 100.0 / sum(versions) OVER (PARTITION BY year))::DOUBLE AS pct FROM c"""

REVERSE_DEPENDENCIES_SQL = """
SELECT d.crate_id, d.kind, count(DISTINCT dv.crate_id) AS dependents
FROM dependencies d JOIN default_versions dv ON dv.version_id = d.version_id GROUP BY d.crate_id, d.kind"""

CRATE_DOWNLOAD_TREND_SQL = f"""
SELECT v.crate_id, c.name, CAST(date_trunc('month', f.date) AS DATE) AS month,
       CAST(sum(f.downloads) AS BIGINT) AS downloads
FROM {_FACT} f JOIN versions v ON v.id = f.version_id LEFT JOIN crates c ON c.id = v.crate_id
GROUP BY v.crate_id, c.name, month"""

DOWNLOAD_GROWTH_MOM_SQL = f"""
WITH m AS (SELECT v.crate_id, CAST(date_trunc('month', f.date) AS DATE) AS month,
                  CAST(sum(f.downloads) AS BIGINT) AS downloads
           FROM {_FACT} f JOIN versions v ON v.id = f.version_id GROUP BY ALL)
SELECT m.crate_id, m.month, m.downloads, p.downloads AS prev_downloads,
       CASE WHEN p.downloads <> 0 THEN (m.downloads - p.downloads) * 100.0 / p.downloads END::DOUBLE AS growth_pct
FROM m LEFT JOIN m p ON p.crate_id = m.crate_id AND p.month = m.month - INTERVAL 1 MONTH"""

YANKED_DOWNLOADS_MONTHLY_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', f.date) AS DATE) AS month,
  CAST(coalesce(sum(f.downloads) FILTER (WHERE v.yanked = 't'), 0) AS BIGINT) AS yanked_downloads,
  CAST(coalesce(sum(f.downloads) FILTER (WHERE v.yanked = 'f'), 0) AS BIGINT) AS live_downloads
  FROM {_FACT} f JOIN versions v ON v.id = f.version_id GROUP BY 1)
SELECT *, CASE WHEN yanked_downloads + live_downloads <> 0
  THEN yanked_downloads * 100.0 / (yanked_downloads + live_downloads) END::DOUBLE AS yanked_pct
FROM m ORDER BY month"""

RECONCILE_COUNTERS_SQL = """
WITH a AS (SELECT 'categories.crates_cnt' AS counter, c.id AS entity_id, c.crates_cnt AS stored,
                  coalesce((SELECT count(DISTINCT crate_id) FROM crates_categories k WHERE k.category_id = c.id), 0) AS computed
           FROM categories c),
b AS (SELECT 'default_versions.num_versions', d.crate_id, d.num_versions,
             coalesce((SELECT count(*) FROM versions v WHERE v.crate_id = d.crate_id), 0) FROM default_versions d),
e AS (SELECT 'crate_downloads.downloads', d.crate_id, d.downloads,
             CAST(coalesce((SELECT sum(v.downloads) FROM versions v WHERE v.crate_id = d.crate_id), 0) AS BIGINT)
      FROM crate_downloads d)
SELECT * FROM (SELECT * FROM a UNION ALL SELECT * FROM b UNION ALL SELECT * FROM e) x
WHERE stored IS DISTINCT FROM computed"""

DEPENDENCY_KIND_MIX_SQL = """
WITH dv AS (SELECT DISTINCT crate_id FROM default_versions WHERE crate_id IS NOT NULL),
p AS (SELECT v.crate_id, count(*) FILTER (WHERE d.kind = 0) AS normal, count(*) FILTER (WHERE d.kind = 1) AS build,
             count(*) FILTER (WHERE d.kind = 2) AS dev, count(*) AS n,
             count(*) FILTER (WHERE d.optional = 't') AS opt
      FROM dependencies d JOIN default_versions v ON v.version_id = d.version_id GROUP BY v.crate_id)
SELECT dv.crate_id, coalesce(p.normal, 0) AS normal, coalesce(p.build, 0) AS build, coalesce(p.dev, 0) AS dev,
       CASE WHEN p.n > 0 THEN p.opt * 100.0 / p.n END::DOUBLE AS optional_pct
FROM dv LEFT JOIN p USING (crate_id)"""
