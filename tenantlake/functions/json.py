"""JSON helpers for captured API traces and request bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Split before every brace, so each piece after the first starts with '{' or '}'.
_BRACE_SPLIT = "(?=[{}])"


def _brace_scan_state() -> Column:
    zero = F.lit(0).cast("int")
    none = F.lit(None).cast("bigint")
    return F.struct(
        zero.alias("depth"), F.lit(0).cast("bigint").alias("pos"), none.alias("start"), zero.alias("found"),
        none.alias("s1"), none.alias("e1"), none.alias("s2"), none.alias("e2"))


def _brace_step(state: Column, piece: Column) -> Column:
    first = F.substring(piece, 1, 1)
    is_open = first == F.lit("{")
    is_close = first == F.lit("}")
    depth = state["depth"]
    pos = state["pos"]
    new_depth = F.when(is_open, depth + 1).when(is_close, depth - 1).otherwise(depth)
    opens_top = is_open & (depth == 0)
    start = F.when(opens_top, pos).otherwise(state["start"])
    closes_top = is_close & (depth == 1) & state["start"].isNotNull()
    found = F.when(closes_top, state["found"] + 1).otherwise(state["found"])
    first_obj = closes_top & (state["found"] == 0)
    second_obj = closes_top & (state["found"] == 1)
    return F.struct(
        new_depth.cast("int").alias("depth"),
        (pos + F.length(piece)).cast("bigint").alias("pos"),
        F.when(closes_top, F.lit(None).cast("bigint")).otherwise(start).alias("start"),
        found.cast("int").alias("found"),
        F.when(first_obj, state["start"]).otherwise(state["s1"]).alias("s1"),
        F.when(first_obj, pos).otherwise(state["e1"]).alias("e1"),
        F.when(second_obj, state["start"]).otherwise(state["s2"]).alias("s2"),
        F.when(second_obj, pos).otherwise(state["e2"]).alias("e2"),
    )


def response_body(trace: Column | str) -> Column:
    """The JSON body of a verbose client trace, found by brace balancing.

    Every brace counts, even inside JSON strings.  A top-level object runs
    from a ``{`` met at depth 0 to the ``}`` that brings the depth back to 0.
    The result is the second such object when there are several (the first
    is then the request body), else the first, else NULL.  The scan is one
    ``aggregate`` over the pieces between braces, so it stays in the JVM and
    costs one step per brace rather than per character.
    """
    t = F.col(trace) if isinstance(trace, str) else trace
    pieces = F.split(t, _BRACE_SPLIT)
    state = F.aggregate(pieces, _brace_scan_state(), _brace_step)
    # Offsets are 0-based; substring is 1-based; the end offset is the '}'.
    second = F.substring(t, (state["s2"] + 1).cast("int"), (state["e2"] - state["s2"] + 1).cast("int"))
    first = F.substring(t, (state["s1"] + 1).cast("int"), (state["e1"] - state["s1"] + 1).cast("int"))
    return (F.when(t.isNull(), F.lit(None).cast("string"))
            .when(state["found"] >= 2, second)
            .when(state["found"] == 1, first))


def is_json_object(text: Column) -> Column:
    """True when the text parses as one complete JSON object.

    ``json_object_keys`` returns NULL for malformed or non-object text and an
    array (possibly empty) for a valid object.  It stops reading where the first
    object ends, so the text must also count as one element of an array.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.call_function("json_object_keys", text).isNotNull() & F.coalesce(alone, F.lit(False))
