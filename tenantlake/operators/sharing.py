"""Which organizations hang together through shared service instances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.operators.access import instance_space_links
from tenantlake.session import new_output_dir
from tenantlake.sources.tables import Tables


def staged(df: DataFrame, name: str = "sharing-groups") -> DataFrame:
    """``df`` written to the shared folder and read back: the next round then plans with its true size."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joined_groups(ties: DataFrame) -> DataFrame:
    """(member, group) for distinct ``tie, member`` rows: the smallest member within reach over any chain of ties.

    Every round joins each group to the smallest group that any of its members
    shares a tie with, and follows that group's own choice too.  At least half of
    the groups that can join others do so each time, so long chains take few rounds.
    """
    groups = staged(ties.select("member", F.col("member").alias("group")).distinct())
    while True:
        tied = ties.join(groups, "member")
        least = tied.groupBy("tie").agg(F.min("group").alias("next"))
        chosen = staged(tied.join(least, "tie").groupBy("group").agg(F.min("next").alias("next")))
        if not chosen.where("next < group").limit(1).count():
            return groups
        further = chosen.select(F.col("group").alias("next"), F.col("next").alias("last"))
        groups = staged(groups.join(chosen.join(further, "next"), "group").select("member", F.col("last").alias("group")))


def organization_sharing_groups(t: Tables) -> DataFrame:
    """(organization_id, group_id, group_organizations, group_instances) for every organization.

    An instance ties the organizations of its owning space and of all spaces that it
    is shared into.  Unknown spaces and organizations are left out.
    """
    orgs = t["organizations"].select(F.col("id").alias("organization_id"))
    owners = t["spaces"].select(F.col("id").alias("space_id"), "organization_id").join(orgs, "organization_id", "left_semi")
    links = (instance_space_links(t).join(owners, "space_id")
             .select(F.col("instance_id").alias("tie"), F.col("organization_id").alias("member")).distinct())
    shared = links.groupBy("tie").agg(F.min("member").alias("member"), F.count(F.lit(1)).alias("_members")).where("_members > 1")
    ties = staged(links.join(shared.select("tie"), "tie", "left_semi"))
    groups = joined_groups(ties)
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("_orgs"))
    instances = shared.join(groups, "member").groupBy("group").agg(F.count(F.lit(1)).alias("_instances"))
    found = groups.join(sizes, "group").join(instances, "group").withColumnRenamed("member", "organization_id")
    return orgs.join(found, "organization_id", "left").select(
        "organization_id", F.coalesce("group", "organization_id").alias("group_id"),
        F.coalesce("_orgs", F.lit(1)).cast("bigint").alias("group_organizations"),
        F.coalesce("_instances", F.lit(0)).cast("bigint").alias("group_instances"))
