"""String predicates and request-path parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PREFIX = "perf"

# Organization and space role names, in the order the platform lists them.
ORG_ROLES = ("org_manager", "org_billing_manager", "org_auditor", "org_user")
SPACE_ROLES = ("space_manager", "space_developer", "space_supporter", "space_auditor")
ALL_ROLES = ORG_ROLES + SPACE_ROLES


def has_prefix(col: Column | str, prefix: str = DEFAULT_PREFIX) -> Column:
    """True when the value starts with ``prefix-`` exactly: case-sensitive, untrimmed.

    ``startswith`` takes the prefix literally, so ``_`` and ``%`` in it are
    plain characters, and the Parquet scan receives it as a pushed filter.
    """
    c = F.col(col) if isinstance(col, str) else col
    # FALSE AND NULL is FALSE, so the test is never null and its negation is safe; unlike a coalesce,
    # both halves reach the Parquet scan as pushed filters.
    return c.isNotNull() & c.startswith(f"{prefix}-")


def path_part(path: Column | str, pattern: str, group: int = 1) -> Column:
    """The regex group of ``path``, or NULL when the path does not match."""
    c = F.col(path) if isinstance(path, str) else path
    extracted = F.regexp_extract(c, pattern, group)
    return F.when(c.rlike(pattern), extracted)


def ceil_div(numerator: Column, denominator: int) -> Column:
    """Integer ceiling division for page counts."""
    return ((numerator + F.lit(denominator - 1)) / F.lit(denominator)).cast("bigint") if denominator > 0 \
        else F.lit(None).cast("bigint")
