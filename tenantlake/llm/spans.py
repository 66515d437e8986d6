"""Marked stretches of text: ``kind`` with a start and an exclusive end in code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def of_kinds(spans: Column | str, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def written(spans: Column | str) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def counts(spans: str, kinds: list[str]) -> list[Column]:
    return [F.size(of_kinds(spans, [k])).cast("bigint").alias(f"n_{k}") for k in kinds]
