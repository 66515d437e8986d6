"""Declared schemas of the platform tables.

Every table is read with one of these schemas, never by inference.  Times are
UTC wall-clock values stored without a zone, so they are ``TimestampNTZType``.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
B = T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SECURITY_GROUP_REF = T.StructType([T.StructField("guid", S, True), T.StructField("name", S, True)])
ANNOTATION = T.StructType([T.StructField("key_name", S, True), T.StructField("value", S, True)])

SCHEMAS: dict[str, T.StructType] = {
    "quota_definitions": _schema(
        ("id", L), ("guid", S), ("name", S), ("non_basic_services_allowed", B), ("total_services", L),
        ("total_routes", L), ("total_service_keys", L), ("memory_limit_mb", L), ("created_at", TS)),
    "service_plans": _schema(
        ("id", L), ("guid", S), ("name", S), ("description", S), ("free", B), ("public", B), ("active", B),
        ("unique_id", S), ("service_guid", S), ("service_label", S), ("service_bindable", B),
        ("broker_name", S), ("extra", S), ("create_instance_schema", S), ("update_instance_schema", S),
        ("create_binding_schema", S)),
    "organizations": _schema(
        ("id", L), ("guid", S), ("name", S), ("quota_definition_id", L), ("isolation_segment_guid", S),
        ("status", S), ("visible_plan_ids", T.ArrayType(L, True)), ("created_at", TS), ("updated_at", TS)),
    "spaces": _schema(
        ("id", L), ("guid", S), ("name", S), ("organization_id", L),
        ("security_groups", T.ArrayType(SECURITY_GROUP_REF, True)), ("created_at", TS)),
    "users": _schema(
        ("id", L), ("guid", S), ("username", S), ("origin", S), ("default_space_id", L), ("active", B),
        ("created_at", TS)),
    "role_grants": _schema(
        ("role", S), ("user_id", L), ("organization_id", L), ("space_id", L), ("created_at", TS)),
    "service_instances": _schema(
        ("id", L), ("guid", S), ("name", S), ("space_id", L), ("service_plan_id", L),
        ("shared_space_guids", T.ArrayType(S, True)), ("created_at", TS), ("updated_at", TS)),
    "service_keys": _schema(
        ("id", L), ("guid", S), ("name", S), ("service_instance_id", L), ("credentials", S), ("created_at", TS)),
    "domains": _schema(
        ("id", L), ("guid", S), ("name", S), ("owning_organization_id", L), ("internal", B),
        ("annotations", T.ArrayType(ANNOTATION, True)), ("created_at", TS)),
    "route_mappings": _schema(
        ("guid", S), ("route_guid", S), ("host", S), ("domain_id", L), ("space_id", L), ("app_guid", S),
        ("process_type", S), ("weight", T.IntegerType()), ("created_at", TS)),
    "audit_events": _schema(
        ("id", L), ("guid", S), ("type", S), ("actor", S), ("actor_type", S), ("actor_name", S), ("actee", S),
        ("actee_type", S), ("actee_name", S), ("organization_guid", S), ("space_guid", S), ("timestamp", TS),
        ("created_at", TS), ("metadata", S)),
    "api_calls": _schema(
        ("call_id", L), ("run_id", S), ("suite", S), ("experiment", S), ("sample_idx", L), ("started_at", TS),
        ("method", S), ("path", S), ("request_body", S), ("exit_code", T.IntegerType()), ("seconds", T.DoubleType()),
        ("response_trace", S)),
}

PLATFORM_TABLES = tuple(SCHEMAS)
