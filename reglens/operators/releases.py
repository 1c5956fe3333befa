"""Releases over time: their history across dumps, how fast users take them up,
and which requirements hold packages back from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reglens.functions.semver import semver_parts
from reglens.operators.ecosystem import latest_versions
from reglens.session import persist
from reglens.sources.dump import list_dir
from reglens.sources.sinks import write_days

HISTORY_SCHEMA = "version_id bigint, crate_id bigint, num string, yanked boolean, valid_from date, valid_to date"


def read_release_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history; empty before the first dump."""
    if not list_dir(spark, path):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def apply_release_dump(versions: DataFrame, path: str, day: dt.date) -> None:
    """Bring the release history stored at ``path`` up to the dump of ``day``.

    The history has one row per release and unbroken run of dumps that hold it
    unchanged: ``valid_from`` is the run's first dump, ``valid_to`` the first
    later one that lacks the release or holds it with another package, number or
    yanked flag (NULL while the run lasts).  Dumps are applied in order of their
    days; applying the newest again changes nothing.

    The table is partitioned by ``valid_to``, so runs that ended earlier are
    neither read nor written again.  A dump without releases is refused.
    """
    spark = versions.sparkSession
    history = read_release_history(spark, path)
    state = F.struct("crate_id", "num", "yanked")
    running = history.where("valid_to IS NULL").select("version_id", state.alias("was"), "valid_from")
    dumped = versions.select(F.col("id").alias("version_id"), state.alias("is"))

    def run(of: str, since: Column, until: Column) -> Column:
        return F.struct(F.col(of).alias("state"), since.cast("date").alias("valid_from"),
                        until.cast("date").alias("valid_to"))

    none, today, since = F.lit(None), F.lit(day), F.col("valid_from")
    runs = F.when(F.col("was").eqNullSafe(F.col("is")), F.array(run("was", since, none))).otherwise(
        F.array(run("was", since, today), run("is", today, none)))
    updated = (running.join(dumped, "version_id", "full").select("version_id", F.explode(runs).alias("run"))
                      .where("run.state IS NOT NULL AND NOT run.valid_from <=> run.valid_to")
                      .select("version_id", "run.state.*", "run.valid_from", "run.valid_to"))
    # Runs that an earlier dump of the same day ended share the partition written now.
    updated = persist(updated.unionByName(history.where(F.col("valid_to") == today)))
    if updated.where("valid_to IS NULL").isEmpty():
        raise ValueError(f"the dump of {day} holds no releases")
    write_days(updated, path, "valid_to")


def orphan_downloads_by_crate(fact: DataFrame, history: DataFrame, crates: DataFrame) -> DataFrame:
    """Downloads of deleted releases, led back to their packages.

    ``history`` is the stored release history.  A fact row is an orphan when the
    last dump lacks its release.  Returns per package ``crate_id``, ``name``,
    ``orphan_versions``, ``orphan_records``, ``orphan_downloads`` and
    ``yanked_downloads`` (those of days on which the release was yanked);
    releases that the history never held share the row without a package.

    The fact is added up per release and day before any join.  A release's
    periods don't overlap, so a day meets one of them at most, and a release
    with a large share of all downloads has no more rows than the calendar days.
    """
    live = history.where("valid_to IS NULL").select("version_id")
    daily = (fact.groupBy("version_id", "date").agg(F.count(F.lit(1)).alias("rows"), F.sum("downloads").alias("downloads"))
                 .join(live, "version_id", "left_anti"))
    yanked = history.where("yanked AND valid_to IS NOT NULL").select(
        F.col("version_id").alias("yanked_id"), "valid_from", "valid_to")
    in_period = ((F.col("version_id") == F.col("yanked_id")) & (F.col("date") >= F.col("valid_from"))
                 & (F.col("date") < F.col("valid_to")))
    per_release = daily.join(yanked, in_period, "left").groupBy("version_id").agg(
        F.sum("rows").alias("rows"), F.sum("downloads").alias("downloads"),
        F.sum(F.when(F.col("yanked_id").isNotNull(), F.col("downloads"))).alias("yanked"))
    package = history.groupBy("version_id").agg(F.max("crate_id").alias("crate_id"))  # the same in all periods
    per_package = per_release.join(package, "version_id", "left").groupBy("crate_id").agg(
        F.count_distinct("version_id").alias("orphan_versions"), F.sum("rows").alias("orphan_records"),
        *[F.coalesce(F.sum(of), F.lit(0)).alias(name) for of, name in (("downloads", "orphan_downloads"), ("yanked", "yanked_downloads"))])
    named = per_package.join(crates.select(F.col("id").alias("crate_id"), "name"), "crate_id", "left")
    return named.select("crate_id", "name", "orphan_versions", "orphan_records", "orphan_downloads", "yanked_downloads")


def release_uptake(versions: DataFrame, fact: DataFrame) -> DataFrame:
    """Days until a new release draws more than half of its package's downloads.

    A release is new when it appeared since the fact's first day in a package
    that had an earlier one.  Returns ``version_id``, ``crate_id``, ``num``,
    ``published``, ``takeover`` (the first such day, NULL if there is none) and
    ``days``.  At most one release has more than half of a day, so the day's
    largest decides and releases are never compared in pairs.
    """
    per_release = fact.groupBy("version_id", "date").agg(F.sum("downloads").alias("downloads"))
    leaders = persist(
        per_release.join(versions.select(F.col("id").alias("version_id"), "crate_id"), "version_id")
                   .groupBy("crate_id", "date")
                   .agg(F.sum("downloads").alias("total"),
                        F.max(F.struct("downloads", "version_id")).alias("top")))
    first_day = leaders.agg(F.min("date")).first()[0]
    first_release = persist(versions.groupBy("crate_id").agg(F.min("created_at").alias("first_created")))
    new = (versions.withColumn("published", F.col("created_at").cast("date"))
                   .where(F.col("published") >= F.lit(first_day).cast("date"))
                   .join(first_release, "crate_id").where("created_at > first_created")
                   .select(F.col("id").alias("version_id"), "crate_id", "num", "published"))
    led = leaders.where("2 * top.downloads > total").select(F.col("top.version_id").alias("version_id"), "date")
    takeovers = (new.select("version_id", "published").join(led, "version_id").where("date >= published")
                    .groupBy("version_id").agg(F.min("date").alias("takeover")))
    return new.join(takeovers, "version_id", "left").select(
        "version_id", "crate_id", "num", "published", "takeover",
        F.datediff("takeover", "published").cast("bigint").alias("days"))


def _comparators(req: str) -> Column:
    return F.filter(F.split(F.regexp_replace(req, r"\s", ""), ","), lambda c: c != "")


def _parts(comparator: Column) -> tuple[Column, Column, Column, Column, Column]:
    """Of one comparator such as ``^1.2``: its operator, its text after that, its
    numbers, whether it names a pre-release, and how many numbers ``^`` fixes."""
    operator = F.regexp_extract(comparator, r"^([<>=^~]*)", 1)
    written = F.regexp_extract(comparator, r"^[<>=^~]*([0-9.*]*)", 1)
    wanted = F.transform(F.regexp_extract_all(written, F.lit("[0-9]+"), 0), lambda n: n.try_cast("bigint"))
    leading = F.array_position(F.transform(wanted, lambda n: n != 0), True).cast("int")
    fixed = F.when(leading > 0, leading).otherwise(F.size(wanted))
    return operator, written, wanted, comparator.rlike(r"^[^+]*-"), fixed


def _admits(comparator: Column, release: Column) -> Column:
    """Whether one comparator such as ``^1.2`` admits a stable release, given as
    the array of its three numbers.  Only the numbers that are written count."""
    operator, written, wanted, before, fixed = _parts(comparator)
    given = F.slice(release, F.lit(1), F.size(wanted))
    # A pre-release ranks just below its release.
    rank = F.when(before, F.lit(0)).otherwise(F.lit(1)).cast("bigint")
    low, own = F.concat(wanted, F.array(rank)), F.concat(given, F.array(F.lit(1).cast("bigint")))

    def same(n: Column) -> Column:
        return F.slice(given, F.lit(1), n) == F.slice(wanted, F.lit(1), n)

    return (F.when(F.size(wanted) == 0, True)
             .when((operator == "=") | ((operator == "") & written.contains("*")), own == low)
             .when(operator == ">", own > low).when(operator == ">=", own >= low)
             .when(operator == "<", own < low).when(operator == "<=", own <= low)
             .when(operator == "~", (own >= low) & same(F.lit(2)))
             .when(operator.isin("", "^"), (own >= low) & same(fixed)))


def admits_release(req: str, release: str) -> Column:
    """Whether the requirement text in column ``req`` admits the stable release
    in column ``release``, an array of its three numbers.

    All comparators of a requirement must hold.  One with an unknown operator
    is not known to exclude anything.
    """
    return F.forall(_comparators(req), lambda c: F.coalesce(_admits(c, F.col(release)), F.lit(True)))


def _bounds(comparator: Column) -> Column:
    """The stable releases that one comparator admits: from ``low`` on and before
    ``high``, NULL being no bound.  A bound is an array of one to three numbers,
    which comes before every release that begins with it.  ``plain`` is false
    for numbers that bounds can't express: a fourth one, or a huge one."""
    operator, written, wanted, before, fixed = _parts(comparator)
    size = F.size(wanted)

    def after(n: Column) -> Column:
        """Where the releases end that share the first ``n`` numbers."""
        return F.concat(F.slice(wanted, F.lit(1), F.greatest(n - 1, F.lit(0))), F.array(F.try_add(F.get(wanted, n - 1), F.lit(1))))

    beyond = F.when(before, wanted).otherwise(after(size))
    exact = (operator == "=") | ((operator == "") & written.contains("*"))
    low = F.when((size > 0) & operator.isin("=", ">=", "~", "", "^"), wanted).when((size > 0) & (operator == ">"), beyond)
    high = F.when(size > 0, F.when(exact | (operator == "<="), beyond).when(operator == "<", wanted)
                             .when(operator == "~", after(F.least(size, F.lit(2)))).when(operator.isin("", "^"), after(fixed)))
    plain = (size <= 3) & F.forall(wanted, lambda n: F.coalesce(n < 10 ** 18, F.lit(False)))
    return F.struct(low.alias("low"), high.alias("high"), plain.alias("plain"))


def requirement_ranges(requirements: DataFrame) -> DataFrame:
    """Each distinct ``req`` with the ``range`` of stable releases that it admits,
    for ``in_range``.  Texts are taken apart here, once each, not per release."""
    bounds = requirements.select("req").distinct().select("req", F.transform(_comparators("req"), _bounds).alias("bounds"))
    return bounds.select("req", F.struct(F.array_max("bounds.low").alias("low"), F.array_min("bounds.high").alias("high"),
                                         F.forall("bounds", lambda b: b["plain"]).alias("plain")).alias("range"))


def in_range(req: str, release: str) -> Column:
    """``admits_release`` for rows that have the ``range`` of their requirement."""
    inside = F.coalesce(F.col(release) >= F.col("range.low"), F.lit(True)) & F.coalesce(F.col(release) < F.col("range.high"), F.lit(True))
    return F.when(F.col("range.plain"), inside).otherwise(admits_release(req, release))


def outdated_dependencies(dependencies: DataFrame, default_versions: DataFrame, versions: DataFrame) -> DataFrame:
    """Requirements of default releases that exclude the required package's
    latest stable release: ``crate_id``, ``dependency_id``, ``required_id``,
    ``req`` and ``latest_num``."""
    number = semver_parts("num_no_build")
    latest = latest_versions(versions.where(number["pre"].isNull() & number["major"].isNotNull()))
    parts = semver_parts("num")
    stable = persist(latest.select(
        F.col("crate_id").alias("required_id"), F.col("num").alias("latest_num"),
        F.array(parts["major"], parts["minor"], parts["patch"]).alias("release")))
    required = dependencies.select("version_id", F.col("id").alias("dependency_id"),
                                   F.col("crate_id").alias("required_id"), "req")
    return (required.join(default_versions.select("crate_id", "version_id"), "version_id")
                    .join(stable, "required_id").where(~admits_release("req", "release"))
                    .select("crate_id", "dependency_id", "required_id", "req", "latest_num"))
