"""Typed fields from audit-event metadata JSON, with malformed metadata set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.functions.json import is_json_object


def parse_event_metadata(events: DataFrame) -> DataFrame:
    """(id, valid, request_name, request_instances, metadata) per distinct event.

    ``valid`` is true for NULL metadata and for text that parses as one
    complete JSON object.  ``request_instances`` is kept only when the JSON
    value is an integer: a decimal or a quoted number gives NULL.  The
    metadata is parsed once into a variant, and fields are read from it.
    """
    distinct = events.select("id", "metadata").dropDuplicates(["id"])
    v = F.call_function("try_parse_json", F.col("metadata"))
    instances = F.call_function("variant_get", v, F.lit("$.request.instances"))
    instances_type = F.call_function("schema_of_variant", instances)
    ok = F.col("metadata").isNull() | is_json_object(F.col("metadata"))
    name = F.call_function("try_variant_get", v, F.lit("$.request.name"), F.lit("string"))
    count = F.when(instances_type == F.lit("BIGINT"),
                   F.call_function("try_variant_get", v, F.lit("$.request.instances"), F.lit("bigint")))
    return distinct.select("id", ok.alias("valid"), F.when(ok, name).alias("request_name"),
                           F.when(ok, count).alias("request_instances"), "metadata")
