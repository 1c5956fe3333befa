"""Staging contracts: column names, types and order, hard constraints and the
declared data tests of every staging table.

A contract is plain data.  ``hard`` constraints (``not_null``, ``unique``) must
hold before a table is published; ``tests`` are reported by the quality run,
each with a severity: a failed ``error`` test fails the run, a failed ``warn``
test is only reported.

Test spelling: ``not_null``, ``unique``, ``in:<v1>,<v2>`` (accepted values) and
``ref:<table>.<column>`` (relationship), each optionally suffixed ``@warn``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (BooleanType, DataType, DateType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

SPARK_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "string": StringType(),
    "timestamp_ntz": TimestampNTZType(),
    "boolean": BooleanType(),
    "date": DateType(),
}


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    hard: tuple[str, ...] = ()
    tests: tuple[str, ...] = ()


@dataclass(frozen=True)
class Test:
    table: str
    column: str
    check: str            # not_null | unique | relationships | accepted_values
    severity: str         # error | warn
    values: tuple[int, ...] = ()
    parent: str | None = None
    parent_column: str | None = None


@dataclass(frozen=True)
class Contract:
    table: str
    source: str           # raw table the staging table is built from
    columns: tuple[Column, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, SPARK_TYPES[c.type], True) for c in self.columns])

    def tests(self) -> list[Test]:
        out = []
        for c in self.columns:
            for spec in c.tests:
                spec, _, sev = spec.partition("@")
                severity = sev or "error"
                if spec == "not_null":
                    out.append(Test(self.table, c.name, "not_null", severity))
                elif spec == "unique":
                    out.append(Test(self.table, c.name, "unique", severity))
                elif spec.startswith("in:"):
                    vals = tuple(int(v) for v in spec[3:].split(","))
                    out.append(Test(self.table, c.name, "accepted_values", severity, values=vals))
                elif spec.startswith("ref:"):
                    parent, pcol = spec[4:].split(".")
                    out.append(Test(self.table, c.name, "relationships", severity,
                                    parent=parent, parent_column=pcol))
                else:
                    raise ValueError(f"unknown test {spec!r} on {self.table}.{c.name}")
        return out


def _c(name: str, type_: str, hard: str = "", tests: str = "") -> Column:
    return Column(name, type_, tuple(hard.split()), tuple(tests.split()))


NN, NNU = "not_null", "not_null unique"

CONTRACTS: dict[str, Contract] = {c.table: c for c in [
    Contract("stg_categories", "categories", (
        _c("id", "bigint", NNU, "not_null unique"),
        _c("category", "string", NN, "not_null"),
        _c("slug", "string", NNU, "not_null unique"),
        _c("path", "string", NNU, "not_null@warn unique"),
        _c("description", "string"),
        _c("crates_cnt", "bigint"),
        _c("created_at", "timestamp_ntz", NN, "not_null@warn"),
    )),
    Contract("stg_crate_downloads", "crate_downloads", (
        _c("crate_id", "bigint", NNU, "not_null unique ref:stg_crates.id"),
        _c("downloads", "bigint", NN, "not_null@warn"),
    )),
    Contract("stg_crate_owners", "crate_owners", (
        _c("crate_id", "bigint", NN, "not_null ref:stg_crates.id"),
        _c("owner_id", "bigint", NN, "not_null"),
        _c("owner_kind", "bigint", NN, "not_null in:0,1"),
        _c("created_at", "timestamp_ntz", NN, "not_null@warn"),
        _c("created_by", "bigint"),
    )),
    Contract("stg_crates", "crates", (
        _c("id", "bigint", NNU, "unique not_null"),
        _c("name", "string", NNU, "unique not_null"),
        _c("created_at", "timestamp_ntz", "", "not_null@warn"),
        _c("updated_at", "timestamp_ntz", "", "not_null@warn"),
        _c("description", "string"),
        _c("documentation", "string"),
        _c("homepage", "string"),
        _c("repository", "string"),
        _c("readme", "string"),
        _c("max_features", "bigint"),
        _c("max_upload_size", "bigint"),
    )),
    Contract("stg_crates_categories", "crates_categories", (
        _c("crate_id", "bigint", NN, "not_null ref:stg_crates.id"),
        _c("category_id", "bigint", NN, "not_null ref:stg_categories.id"),
    )),
    Contract("stg_crates_keywords", "crates_keywords", (
        _c("crate_id", "bigint", NN, "not_null ref:stg_crates.id"),
        _c("keyword_id", "bigint", NN, "not_null ref:stg_keywords.id"),
    )),
    Contract("stg_default_versions", "default_versions", (
        _c("crate_id", "bigint", NNU, "not_null unique ref:stg_crates.id"),
        _c("version_id", "bigint", NN, "not_null ref:stg_versions.id"),
        _c("num_versions", "bigint", NN, "not_null@warn"),
    )),
    Contract("stg_dependencies", "dependencies", (
        _c("id", "bigint", NNU, "not_null unique@warn"),
        _c("version_id", "bigint", NN, "not_null ref:stg_versions.id"),
        _c("crate_id", "bigint", NN, "not_null ref:stg_crates.id"),
        _c("req", "string", NN, "not_null"),
        _c("kind", "bigint", NN, "not_null in:0,1,2"),
        _c("optional", "boolean", NN, "not_null"),
        _c("default_features", "boolean", NN, "not_null"),
        _c("features", "string", NN, "not_null@warn"),
        _c("explicit_name", "string"),
        _c("target", "string"),
    )),
    Contract("stg_keywords", "keywords", (
        _c("id", "bigint", NNU, "not_null unique"),
        _c("keyword", "string", NNU, "not_null unique"),
        _c("crates_cnt", "bigint", NN, "not_null@warn"),
        _c("created_at", "timestamp_ntz", NN, "not_null@warn"),
    )),
    Contract("stg_reserved_crate_names", "reserved_crate_names", (
        _c("name", "string", NNU, "not_null unique"),
    )),
    Contract("stg_teams", "teams", (
        _c("id", "bigint", NNU, "not_null unique"),
        _c("login", "string", NNU, "not_null unique"),
        _c("github_id", "bigint", NNU, "not_null unique"),
        _c("org_id", "bigint", NN, "not_null@warn"),
        _c("name", "string", NN, "not_null@warn"),
        _c("avatar", "string", NN, "not_null@warn"),
    )),
    Contract("stg_users", "users", (
        _c("id", "bigint", NNU, "not_null unique"),
        _c("gh_id", "bigint", NN, "not_null"),
        _c("gh_login", "string", NN, "not_null"),
        _c("gh_avatar", "string", NN, "not_null@warn"),
        _c("name", "string"),
    )),
    Contract("stg_version_downloads", "version_downloads", (
        _c("version_id", "bigint", NN, "not_null ref:stg_versions.id@warn"),
        _c("downloads", "bigint", NN, "not_null"),
        _c("date", "date", NN, "not_null"),
    )),
    Contract("stg_versions", "versions", (
        _c("id", "bigint", NNU, "not_null unique"),
        _c("crate_id", "bigint", NN, "not_null ref:stg_crates.id"),
        _c("num", "string", NN, "not_null"),
        _c("num_no_build", "string", NN, "not_null"),
        _c("yanked", "boolean", NN, "not_null"),
        _c("created_at", "timestamp_ntz", NN, "not_null@warn"),
        _c("updated_at", "timestamp_ntz", NN, "not_null@warn"),
        _c("published_by", "bigint"),
        _c("downloads", "bigint", NN, "not_null@warn"),
        _c("crate_size", "bigint"),
        _c("checksum", "string"),
        _c("license", "string"),
        _c("description", "string"),
        _c("homepage", "string"),
        _c("repository", "string"),
        _c("documentation", "string"),
        _c("rust_version", "string"),
        _c("edition", "bigint"),
        _c("has_lib", "boolean"),
        _c("bin_names", "string"),
        _c("links", "string"),
        _c("features", "string"),
        _c("categories", "string"),
        _c("keywords", "string"),
    )),
]}

# The one custom test: package names that must not be registered.  The banned
# lower-case names and the failure text it reports.
FORBIDDEN_NAMES = ("claude-bot",)
FORBIDDEN_REASON = "Found a crate named Claude!"

# Staging table name for each raw table.
STAGING_NAME = {c.source: c.table for c in CONTRACTS.values()}

# The fact is the only staging table that accumulates history.
FACT_TABLE = "stg_version_downloads"


def contract_for(table: str) -> Contract:
    """Contract by staging name (``stg_crates``) or raw name (``crates``)."""
    if table in CONTRACTS:
        return CONTRACTS[table]
    if table in STAGING_NAME:
        return CONTRACTS[STAGING_NAME[table]]
    raise KeyError(f"no contract for table {table!r}")
