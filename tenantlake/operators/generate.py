"""Generators of linked test data: organizations, spaces, groups, roles, domains,
segments, service catalogs, instances, keys, audit events, routes and quotas.

Every generator is a DataFrame plan.  Rows fan out from ``spark.range`` or
from ``explode(sequence(...))`` on existing rows, never from a driver loop.
Random choices are hashes of (seed, salt, key), so a seed gives the same rows
on any cluster shape.  New ids continue after the largest existing id, and
guids hash the table and the new id, so two calls with different first ids
never collide.  A pick from a pool of N rows numbers the pool densely once
and joins on ``hash % N``, so the cost is the output size, never output x pool.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.functions.hashing import hash_guid, hash_rank
from tenantlake.functions.text import DEFAULT_PREFIX, ORG_ROLES, SPACE_ROLES, has_prefix
from tenantlake.operators.changes import update_columns
from tenantlake.operators.ordinal import with_ordinal, with_running_total
from tenantlake.operators.sampling import sample_exact, sample_per_group
from tenantlake.operators.sharing import staged
from tenantlake.session import ensure_checkpoint_dir

SEED = 42

# Audit events are generated in chunks of at most this many rows, so a type
# with a hundred thousand events spreads over many tasks.
EVENT_CHUNK = 10_000

# The rule list every generated security group carries: one ICMP rule and one TCP rule.
SECURITY_GROUP_RULES = (
    '[{"protocol":"icmp","destination":"192.0.2.0/24","type":8,"code":0,"description":"echo requests to the test net"},'
    '{"protocol":"tcp","destination":"198.51.100.0/24","ports":"5432,6379","description":"test databases"}]'
)

# Padding put into plan text columns to make plan rows wide: a fixed phrase
# repeated to exactly this many characters.
PLAN_PADDING_CHARS = 3924
PLAN_PADDING_PHRASE = "padding for wide plan rows. "


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """The largest id in ``df``, or 0 when it is empty or all ids are negative."""
    top = df.agg(F.max(id_col)).first()[0]
    return max(int(top or 0), 0)


def count_rows(df: DataFrame) -> int:
    return df.select(F.count(F.lit(1))).first()[0]


def _fan_out(df: DataFrame, n: int, name: str = "_j") -> DataFrame:
    """Each row of ``df`` repeated ``n`` times with ``name`` = 0..n-1 (no rows when n <= 0)."""
    if n <= 0:
        return df.withColumn(name, F.lit(0).cast("bigint")).limit(0)
    return df.withColumn(name, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))))


def _numbered(spark: SparkSession, n: int, first_id: int, seed: int, salt: str) -> DataFrame:
    """``n`` rows with ids ``first_id`` .. ``first_id + n - 1`` and hashed guids."""
    return (spark.range(max(n, 0)).select((F.col("id") + F.lit(first_id)).alias("id"))
            .withColumn("guid", hash_guid(seed, salt, "id")))


def numbered_pool(pool: DataFrame, key: str) -> tuple[DataFrame, int]:
    """``pool``'s distinct ``key`` values numbered 0..N-1 in key order, and N."""
    numbered = with_ordinal(pool.select(F.col(key).alias("_member")).distinct(), ["_member"], "_slot")
    return numbered, count_rows(numbered)


def pick_from_pool(df: DataFrame, pool: DataFrame, key: str, n: int, seed: int, salt: str, by: str,
                   out: str) -> DataFrame:
    """Add ``out``: a pool value drawn uniformly with replacement for each row, keyed by column ``by``.

    Every drawn slot exists, so the outer join keeps the same rows as an inner one.  But Spark can
    only broadcast its right side, the pool, never ``df``, whose size is unknown before it is expanded.
    """
    if n == 0:
        return df.withColumn(out, F.lit(None).cast(pool.schema["_member"].dataType))
    slots = pool.select(F.col("_slot").alias(f"_{out}_slot"), F.col("_member").alias(out))
    return (df.withColumn(f"_{out}_slot", F.pmod(hash_rank(seed, salt, by), F.lit(n)))
            .join(slots, f"_{out}_slot", "left").drop(f"_{out}_slot"))


# ---------------------------------------------------------------- organizations and spaces


def generate_orgs(spark: SparkSession, orgs: DataFrame, n: int, seed: int = SEED, prefix: str = DEFAULT_PREFIX,
                  quota_id: int = 1) -> DataFrame:
    """``n`` new organizations on quota ``quota_id``, with ids after the largest existing one."""
    rows = _numbered(spark, n, max_id(orgs) + 1, seed, "organization")
    return rows.select("id", "guid", F.concat(F.lit(f"{prefix}-org-"), "guid").alias("name"),
                       F.lit(quota_id).cast("bigint").alias("quota_definition_id"))


def generate_spaces(orgs: DataFrame, spaces: DataFrame, per_org: int, seed: int = SEED,
                    prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """``per_org`` new spaces in every prefixed organization, each labelled with its own guid."""
    base = max_id(spaces)
    pool = orgs.where(has_prefix("name", prefix)).select(F.col("id").alias("organization_id"))
    rows = with_ordinal(_fan_out(pool, per_org), ["organization_id", "_j"], "_ord")
    rows = rows.withColumn("id", F.col("_ord") + F.lit(base + 1)).withColumn("guid", hash_guid(seed, "space", "id"))
    return rows.select("id", "guid", F.concat(F.lit(f"{prefix}-space-"), "guid").alias("name"), "organization_id",
                       F.lit(prefix).alias("label_key"), F.col("guid").alias("label_value"))


def generate_security_groups(spark: SparkSession, n_groups: int, seed: int = SEED, prefix: str = DEFAULT_PREFIX,
                             batch: str = "") -> DataFrame:
    """``n_groups`` groups with the fixed rule list; ``ordinal`` numbers them from 0.

    Calls with another ``batch`` name other guids."""
    return (spark.range(max(n_groups, 0)).select(F.col("id").alias("ordinal"))
            .withColumn("guid", hash_guid(seed, "security_group", F.lit(batch), "ordinal"))
            .withColumn("name", F.concat(F.lit(f"{prefix}-security-group-"), "guid"))
            .withColumn("rules", F.lit(SECURITY_GROUP_RULES)))


def link_security_groups(spaces: DataFrame, groups: DataFrame, per_space: int, seed: int = SEED,
                         prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Every prefixed space gets ``min(per_space, groups)`` distinct groups, uniformly and repeatably."""
    targets = spaces.where(has_prefix("name", prefix)).select(F.col("id").alias("space_id"))
    picks = sample_per_group(targets, "space_id", groups.select("ordinal"), "ordinal", per_space, seed,
                             salt="security-group")
    # Drawing costs far more than reading what was drawn, and the links go into more than one table.  Lists of
    # groups by space need no other shuffle: this one moves two numbers for each link, not the groups' names.
    picks = staged(picks, "security-group-links").repartition("space_id")
    named = groups.select("ordinal", F.col("guid").alias("group_guid"), F.col("name").alias("group_name"))
    return picks.join(named, "ordinal").select("space_id", "group_guid", "group_name")


# ---------------------------------------------------------------- roles


def assign_roles(users: DataFrame, role: str, n: int, selected: DataFrame, spaces: DataFrame | None = None,
                 seed: int = SEED, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Grant ``role`` to every user in ``users`` (column ``user_id``).

    An organization role goes to ``min(n, S)`` distinct selected
    organizations per user; a space role to ``min(n, M)`` distinct prefixed
    spaces of selected organizations.  Each role draws with its own salt,
    so different roles overlap only by chance.
    """
    if role in ORG_ROLES:
        pool, key = selected.select("organization_id"), "organization_id"
    elif role in SPACE_ROLES:
        if spaces is None:
            raise ValueError("a space role needs the spaces table")
        pool = (spaces.where(has_prefix("name", prefix))
                .join(selected.select(F.col("organization_id")), "organization_id", "left_semi")
                .select(F.col("id").alias("space_id")))
        key = "space_id"
    else:
        raise ValueError(f"unknown role {role!r}")
    picks = sample_per_group(users.select("user_id"), "user_id", pool, key, n, seed, salt=f"role:{role}")
    no_id = F.lit(None).cast("bigint")
    return picks.select(F.lit(role).alias("role"), "user_id",
                        (F.col(key) if key == "organization_id" else no_id).alias("organization_id"),
                        (F.col(key) if key == "space_id" else no_id).alias("space_id"))


def assign_all_roles(users: DataFrame, roles: list[str] | tuple[str, ...], n: int, selected: DataFrame,
                     spaces: DataFrame, seed: int = SEED, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """``assign_roles`` for several roles, building the organization and space pools once.

    Both pools are checkpointed before the draws, so each role's draw reads
    them instead of recomputing the selection and the space join.
    """
    ensure_checkpoint_dir(selected.sparkSession)
    org_pool = selected.select("organization_id").checkpoint(eager=True)
    space_pool = (spaces.where(has_prefix("name", prefix)).join(org_pool, "organization_id", "left_semi")
                  .select("id", "name", "organization_id").checkpoint(eager=True))
    grants = None
    for role in roles:
        part = assign_roles(users, role, n, org_pool, space_pool, seed, prefix)
        grants = part if grants is None else grants.unionByName(part)
    return grants


def assign_disjoint_org_roles(selected: DataFrame, user_id: int | Column) -> DataFrame:
    """One organization role per selected organization, cycling the four roles by id rank."""
    ranked = with_ordinal(selected.select("organization_id").distinct(), ["organization_id"], "_rank")
    roles = F.array(*[F.lit(r) for r in ORG_ROLES])
    uid = user_id if isinstance(user_id, Column) else F.lit(user_id).cast("bigint")
    return ranked.select(F.element_at(roles, (F.pmod(F.col("_rank"), F.lit(len(ORG_ROLES))) + 1).cast("int"))
                         .alias("role"), uid.alias("user_id"), "organization_id")


def generate_users_with_roles(spark: SparkSession, first_user_id: int, organization_id: int, space_id: int, n: int,
                              seed: int = SEED, prefix: str = DEFAULT_PREFIX) -> tuple[DataFrame, DataFrame]:
    """``n`` active users defaulting to ``space_id``, and their eight grants each.

    Returns (users, grants).  Organization roles name the organization and
    space roles the space, the other column being null, as in ``role_grants``.
    """
    users = (_numbered(spark, n, first_user_id, seed, "user")
             .select("id", "guid", F.concat(F.lit(f"{prefix}-user-"), "guid").alias("username"),
                     F.lit("local").alias("origin"), F.lit(space_id).cast("bigint").alias("default_space_id"),
                     F.lit(True).alias("active")))
    roles = F.array(*[F.lit(r) for r in ORG_ROLES + SPACE_ROLES])
    grants = users.select(F.col("id").alias("user_id"), F.col("guid").alias("user_guid"),
                          F.explode(roles).alias("role"))
    is_org = F.col("role").startswith("org_")
    grants = grants.select("user_guid", "user_id", "role",
                           F.when(is_org, F.lit(organization_id)).cast("bigint").alias("organization_id"),
                           F.when(~is_org, F.lit(space_id)).cast("bigint").alias("space_id"))
    return users, grants


# ---------------------------------------------------------------- domains and isolation segments


def generate_domains(spark: SparkSession, orgs: DataFrame, domains: DataFrame, n_shared: int, n_private: int,
                     seed: int = SEED, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Shared domains, then private domains dealt over prefixed organizations.

    Private domains are dealt in passes over the pool, each pass in a fresh
    random order, so per-organization counts differ by at most one.
    """
    base = max_id(domains)
    shared = (_numbered(spark, n_shared, base + 1, seed, "domain")
              .select("id", "guid", F.concat(F.lit(f"{prefix}-shared-domain-"), "guid").alias("name"),
                      F.lit(None).cast("bigint").alias("owning_organization_id")))
    if n_private <= 0:
        return shared
    pool = orgs.where(has_prefix("name", prefix)).select(F.col("id").alias("owning_organization_id"))
    size = count_rows(pool)
    if size == 0:
        raise ValueError("private domains need at least one test organization to own them")
    passes = -(-n_private // size)
    dealt = _fan_out(pool, passes, "_pass").withColumn(
        "_draw", hash_rank(seed, "private-domain", "_pass", "owning_organization_id"))
    dealt = with_ordinal(dealt, ["_pass", "_draw", "owning_organization_id"], "_ord").where(
        F.col("_ord") < n_private)
    private = (dealt.withColumn("id", F.col("_ord") + F.lit(base + 1 + max(n_shared, 0)))
               .withColumn("guid", hash_guid(seed, "domain", "id"))
               .select("id", "guid", F.concat(F.lit(f"{prefix}-private-domain-"), "guid").alias("name"),
                       "owning_organization_id"))
    return shared.unionByName(private)


def isolation_segments(spark: SparkSession, n_segments: int, seed: int = SEED, prefix: str = DEFAULT_PREFIX,
                       batch: str = "") -> DataFrame:
    """``n_segments`` segments numbered by ``_slot`` from 0; another ``batch`` has other guids."""
    return (spark.range(max(n_segments, 0)).select(F.col("id").alias("_slot"))
            .withColumn("segment_guid", hash_guid(seed, "isolation_segment", F.lit(batch), "_slot"))
            .withColumn("segment_name", F.concat(F.lit(f"{prefix}-isolation-segment-"), "segment_guid")))


def assign_isolation_segments(spark: SparkSession, orgs: DataFrame, n_segments: int, n_orgs: int, seed: int = SEED,
                              prefix: str = DEFAULT_PREFIX, batch: str = "") -> DataFrame:
    """``n_segments`` segments; ``min(n_orgs, N)`` distinct prefixed orgs each linked to one, with replacement."""
    segments = isolation_segments(spark, n_segments, seed, prefix, batch)
    chosen = sample_exact(orgs.select(F.col("id").alias("organization_id"), "name"), n_orgs, seed,
                          "organization_id", "segment-orgs", has_prefix("name", prefix)).select("organization_id")
    if n_segments <= 0:
        return chosen.select("organization_id", F.lit(None).cast("string").alias("segment_guid"),
                             F.lit(None).cast("string").alias("segment_name")).limit(0)
    picked = chosen.withColumn("_slot", F.pmod(hash_rank(seed, "segment-pick", "organization_id"), F.lit(n_segments)))
    return picked.join(segments, "_slot").select(
        "organization_id", "segment_guid", "segment_name")


# ---------------------------------------------------------------- service catalog, instances and keys


def generate_service_catalog(spark: SparkSession, selected: DataFrame, n_services: int, broker_name: str,
                             n_plans: int, public: bool, n_orgs: int, padded: bool, first_service_id: int = 1,
                             first_plan_id: int = 1, seed: int = SEED,
                             prefix: str = DEFAULT_PREFIX) -> tuple[DataFrame, DataFrame]:
    """Bindable services with ``n_plans`` free plans each, and plan visibility to selected orgs.

    Returns (plans, visibility).  ``plans`` has the columns of the
    ``service_plans`` table; ``visibility`` has one row per (plan, org), or
    one row with a null org per plan when ``n_orgs`` is 0.
    """
    services = (_numbered(spark, n_services, first_service_id, seed, "service")
                .select(F.col("id").alias("service_id"), F.col("guid").alias("service_guid")))
    plans = _fan_out(services, n_plans, "_p").withColumn(
        "id", F.lit(first_plan_id) + (F.col("service_id") - F.lit(first_service_id)) * F.lit(max(n_plans, 0))
        + F.col("_p"))
    plans = plans.withColumn("guid", hash_guid(seed, "service_plan", "id"))
    pad = F.lit((PLAN_PADDING_PHRASE * (PLAN_PADDING_CHARS // len(PLAN_PADDING_PHRASE) + 1))[:PLAN_PADDING_CHARS]) \
        if padded else F.lit("")
    plans = plans.select(
        "id", "guid", F.concat(F.lit(f"{prefix}-service-plan-"), "guid").alias("name"),
        F.concat(F.lit(f"{prefix}-service-plan-description-"), "guid", pad).alias("description"),
        F.lit(True).alias("free"), F.lit(public).alias("public"), F.lit(True).alias("active"),
        F.concat(F.lit("unique-"), "guid").alias("unique_id"), "service_guid",
        F.concat(F.lit(f"{prefix}-service-"), "service_guid").alias("service_label"),
        F.lit(True).alias("service_bindable"), F.lit(broker_name).alias("broker_name"),
        F.lit('{"shareable": true}').alias("extra"), pad.alias("create_instance_schema"),
        pad.alias("update_instance_schema"), pad.alias("create_binding_schema"))
    if n_orgs <= 0:
        visibility = plans.select("service_guid", F.col("guid").alias("plan_guid"), "public",
                                  F.lit(None).cast("bigint").alias("organization_id"))
        return plans, visibility
    picks = sample_per_group(plans.select(F.col("guid").alias("plan_guid")), "plan_guid",
                             selected.select("organization_id"), "organization_id", n_orgs, seed,
                             salt="plan-visibility")
    visibility = picks.join(plans.select(F.col("guid").alias("plan_guid"), "service_guid", "public"), "plan_guid")
    return plans, visibility.select("service_guid", "plan_guid", "public", "organization_id")


def generate_service_instances(spaces: DataFrame, plans: DataFrame, instances: DataFrame, n_spaces: int | None,
                               n_plans: int, per_pair: int, shares_per_space: int, seed: int = SEED,
                               prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """``per_pair`` instances for every pair of the first ``n_spaces`` prefixed spaces and first
    ``n_plans`` prefixed plans by id; the first ``shares_per_space`` new instances of each space are
    shared into one random other space of the grid.

    The grid is built without a cross join: each space fans out to
    ``plans x per_pair`` rows and joins the plan list on its ordinal.  ``n_spaces=None`` takes every prefixed space.
    """
    base = max_id(instances)
    grid_spaces = with_ordinal(spaces.where(has_prefix("name", prefix)).select(
        F.col("id").alias("space_id"), F.col("guid").alias("space_guid")), ["space_id"], "_s")
    if n_spaces is not None:
        grid_spaces = grid_spaces.where(F.col("_s") < n_spaces)
    n_s = count_rows(grid_spaces)
    grid_plans = with_ordinal(plans.where(has_prefix("name", prefix)).select(F.col("id").alias("service_plan_id")),
                              ["service_plan_id"], "_p").where(F.col("_p") < n_plans)
    width = count_rows(grid_plans) * max(per_pair, 0)
    rows = _fan_out(grid_spaces, width, "_j").withColumn("_p", F.floor(F.col("_j") / F.lit(max(per_pair, 1))))
    rows = rows.join(grid_plans, "_p")
    rows = (rows.withColumn("id", F.lit(base + 1) + F.col("_s") * F.lit(width) + F.col("_j"))
            .withColumn("guid", hash_guid(seed, "service_instance", "id")))
    if n_s >= 2 and shares_per_space > 0:
        target = F.pmod(F.col("_s") + F.lit(1) + F.pmod(hash_rank(seed, "share", "id"), F.lit(n_s - 1)), F.lit(n_s))
        shares = (rows.where(F.col("_j") < shares_per_space).select("id", target.alias("_t"))
                  .join(grid_spaces.select(F.col("_s").alias("_t"), F.col("space_id").alias("shared_space_id"),
                                           F.col("space_guid").alias("shared_space_guid")), "_t")
                  .drop("_t"))
        rows = rows.join(shares, "id", "left")
    else:
        rows = (rows.withColumn("shared_space_id", F.lit(None).cast("bigint"))
                .withColumn("shared_space_guid", F.lit(None).cast("string")))
    return rows.select("id", "guid", F.concat(F.lit(f"{prefix}-service-instance-"), "guid").alias("name"),
                       "space_id", "service_plan_id", "shared_space_id", "shared_space_guid")


def generate_service_keys(instances: DataFrame, keys: DataFrame, spaces: DataFrame, per_instance: int,
                          seed: int = SEED, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """``per_instance`` keys with empty credentials for every instance owned by a space in ``spaces``."""
    base = max_id(keys)
    owned = instances.select(F.col("id").alias("service_instance_id"), "space_id").join(
        spaces.select(F.col("space_id")).distinct(), "space_id", "left_semi").select("service_instance_id")
    rows = with_ordinal(_fan_out(owned, per_instance), ["service_instance_id", "_j"], "_ord")
    rows = rows.withColumn("id", F.col("_ord") + F.lit(base + 1)).withColumn("guid", hash_guid(seed, "service_key", "id"))
    return rows.select("id", "guid", F.concat(F.lit(f"{prefix}-service-key-"), "guid").alias("name"),
                       "service_instance_id", F.lit("").alias("credentials"))


# ---------------------------------------------------------------- audit events


def event_type_weights(events: DataFrame) -> DataFrame:
    """(type, count): distinct event ids per type, the distribution that event generation follows."""
    return events.groupBy("type").agg(F.countDistinct("id").alias("count"))


def generate_audit_events(weights: DataFrame, org_pool: DataFrame, space_pool: DataFrame, start: dt.datetime,
                          step_us: int, first_id: int, seed: int = SEED, prefix: str = DEFAULT_PREFIX,
                          chunk: int = EVENT_CHUNK) -> DataFrame:
    """Exactly ``count`` events of every type in ``weights``.

    Counts are cut into chunks of at most ``chunk`` rows and the chunks are
    spread over tasks before they expand, so a type with a very large count
    does not land in one task.  An event's ordinal is its dense position in
    (type, number within type) order; its id is ``first_id + ordinal`` and
    both time columns are ``start + ordinal x step``.  The organization and
    the space are drawn independently from the two pools (columns ``guid``).
    """
    w = weights.where(F.col("count") > 0)
    chunks = w.withColumn("_c", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                     F.ceil(F.col("count") / F.lit(chunk)).cast("bigint") - 1)))
    chunks = chunks.select("type", "_c", (F.col("_c") * F.lit(chunk)).alias("_lo"),
                           F.least(F.lit(chunk).cast("bigint"), F.col("count") - F.col("_c") * F.lit(chunk))
                           .alias("_len"))
    chunks = with_running_total(chunks, ["type", "_c"], "_len", "_before")
    spark = weights.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (chunks.repartition(parts, "type", "_c")
            .withColumn("_k", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_len") - 1)))
            .select("type", (F.col("_before") + F.col("_k")).alias("_ord")))
    rows = (rows.withColumn("id", F.col("_ord") + F.lit(first_id))
            .withColumn("guid", hash_guid(seed, "event", "id")))
    orgs, n_orgs = numbered_pool(org_pool, "guid")
    spaces_, n_spaces = numbered_pool(space_pool, "guid")
    rows = pick_from_pool(rows, orgs, "guid", n_orgs, seed, "event-org", "id", "organization_guid")
    rows = pick_from_pool(rows, spaces_, "guid", n_spaces, seed, "event-space", "id", "space_guid")
    at = F.timestamp_add("MICROSECOND", F.col("_ord") * F.lit(step_us), F.lit(start).cast("timestamp_ntz"))
    return rows.select(
        "id", "guid", "type",
        F.concat(F.lit(f"{prefix}-events-actor-"), "guid").alias("actor"),
        F.concat(F.lit(f"{prefix}-events-actor-type-"), "guid").alias("actor_type"),
        F.concat(F.lit(f"{prefix}-events-actee-"), "guid").alias("actee"),
        F.concat(F.lit(f"{prefix}-events-actee-type-"), "guid").alias("actee_type"),
        "organization_guid", "space_guid", at.alias("timestamp"), at.alias("created_at"))


# ---------------------------------------------------------------- routes and quotas


def generate_routes(spark: SparkSession, app_guid: str, space_id: int, domain_id: int, n: int, seed: int = SEED,
                    prefix: str = DEFAULT_PREFIX, batch: str = "") -> DataFrame:
    """``n`` routes on ``domain_id``, each mapped once to ``app_guid`` as a ``web`` process.

    Calls for the same app with another ``batch`` make other routes."""
    rows = spark.range(max(n, 0)).withColumn("route_guid", hash_guid(seed, f"route:{app_guid}", F.lit(batch), "id"))
    return rows.select("route_guid", F.concat(F.lit(f"{prefix}-"), F.substring("route_guid", 1, 13)).alias("host"),
                       F.lit(domain_id).cast("bigint").alias("domain_id"),
                       F.lit(space_id).cast("bigint").alias("space_id"), F.lit(app_guid).alias("app_guid"),
                       F.lit("web").alias("process_type"))


def unlimited_routes_for_org(quotas: DataFrame, orgs: DataFrame, org_name: str) -> DataFrame:
    """``quotas`` with ``total_routes`` = -1 on the quota of the organization named ``org_name``."""
    lifted = (orgs.where(F.col("name") == org_name).select(F.col("quota_definition_id").alias("id"))
              .where(F.col("id").isNotNull()).distinct().withColumn("total_routes", F.lit(-1).cast("bigint")))
    return update_columns(quotas, lifted, "id", ["total_routes"])


def distribute_quotas(spark: SparkSession, orgs: DataFrame, quotas: DataFrame, n: int, seed: int = SEED,
                      prefix: str = DEFAULT_PREFIX) -> tuple[DataFrame, DataFrame]:
    """``n`` unlimited quotas, and the prefixed organization of id rank ``r`` on quota rank ``r % n``.

    Returns (new quotas, assignment with organization_id, quota_rank, quota_definition_id).
    """
    if n <= 0:
        raise ValueError("quotas to distribute over must number at least one")
    first = max_id(quotas) + 1
    new_quotas = (_numbered(spark, n, first, seed, "quota")
                  .select("id", "guid", F.concat(F.lit(f"{prefix}-quota-"), "guid").alias("name"),
                          F.lit(True).alias("non_basic_services_allowed"),
                          *[F.lit(-1).cast("bigint").alias(c) for c in
                            ("total_services", "total_routes", "total_service_keys", "memory_limit_mb")]))
    ranked = with_ordinal(orgs.where(has_prefix("name", prefix)).select(F.col("id").alias("organization_id")),
                          ["organization_id"], "_rank")
    assigned = ranked.select("organization_id", F.pmod(F.col("_rank"), F.lit(n)).alias("quota_rank"))
    assigned = assigned.withColumn("quota_definition_id", F.col("quota_rank") + F.lit(first))
    return new_quotas, assigned
