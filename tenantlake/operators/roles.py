"""Role grants: the distinct grant list and what each user can read through them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.functions.text import ORG_ROLES, SPACE_ROLES


def is_org_role(col: str = "role"):
    return F.col(col).startswith("org_")


def all_roles(role_grants: DataFrame, spaces: DataFrame) -> DataFrame:
    """Every distinct grant as (role, user_id, organization_id, space_id, first_granted_at).

    Organization roles keep their own organization and no space.  Space roles
    take the organization of their space (NULL when the space is missing).
    The two kinds are handled as separate branches so the join on space id
    never sees the NULL space ids of organization roles, which would all hash
    to one reducer.
    """
    g = role_grants.select("role", "user_id", "organization_id", "space_id", "created_at")
    org_branch = (g.where(is_org_role())
                  .select("role", "user_id", "organization_id", F.lit(None).cast("bigint").alias("space_id"),
                          "created_at"))
    space_parent = spaces.select(F.col("id").alias("space_id"), F.col("organization_id").alias("space_org_id"))
    space_branch = (g.where(~is_org_role())
                    .join(space_parent, "space_id", "left")
                    .select("role", "user_id", F.col("space_org_id").alias("organization_id"), "space_id",
                            "created_at"))
    return (org_branch.unionByName(space_branch)
            .groupBy("role", "user_id", "organization_id", "space_id")
            .agg(F.min("created_at").alias("first_granted_at")))


def readable_orgs(role_grants: DataFrame, users: DataFrame, organizations: DataFrame,
                  roles: Iterable[str] = ORG_ROLES) -> DataFrame:
    """Distinct (viewer_id, organization_id) pairs: an org role on an existing org by an existing user.

    Grants are reduced to distinct pairs before either join, so repeated
    grants and several roles in one organization cost one row each.
    """
    pairs = (role_grants.where(F.col("role").isin(list(roles)) & F.col("organization_id").isNotNull())
             .select(F.col("user_id").alias("viewer_id"), "organization_id").distinct())
    pairs = pairs.join(users.select(F.col("id").alias("viewer_id")), "viewer_id", "left_semi")
    return pairs.join(organizations.select(F.col("id").alias("organization_id")), "organization_id", "left_semi")


def readable_spaces(role_grants: DataFrame, users: DataFrame, spaces: DataFrame,
                    roles: Iterable[str] = SPACE_ROLES) -> DataFrame:
    """Distinct (viewer_id, space_id) pairs: a space role on an existing space by an existing user."""
    pairs = (role_grants.where(F.col("role").isin(list(roles)) & F.col("space_id").isNotNull())
             .select(F.col("user_id").alias("viewer_id"), "space_id").distinct())
    pairs = pairs.join(users.select(F.col("id").alias("viewer_id")), "viewer_id", "left_semi")
    return pairs.join(spaces.select(F.col("id").alias("space_id")), "space_id", "left_semi")
