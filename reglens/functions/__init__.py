"""Column functions: built-in Spark expressions only, so they stay inside
whole-stage code generation and need no Python worker."""

from reglens.functions.time import to_utc
from reglens.functions.sets import set_members, explode_set_literal
from reglens.functions.semver import semver_parts, precedence_key

__all__ = ["to_utc", "set_members", "explode_set_literal", "semver_parts", "precedence_key"]
