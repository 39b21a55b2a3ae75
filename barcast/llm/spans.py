"""Spans of text: where something begins and ends, in code points, and what it is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind string, start int, end int>>"


def in_order(spans: list[tuple[str, int, int]], kinds: list[str]) -> list[dict]:
    """Spans by start, then by the place of their kind in ``kinds``."""
    rank = {kind: i for i, kind in enumerate(kinds)}
    return [{"kind": k, "start": s, "end": e} for k, s, e in sorted(spans, key=lambda x: (x[1], rank[x[0]], x[2]))]


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digest(found: DataFrame, base_kinds: list[str]) -> DataFrame:
    """Counts of the base kinds, a hash of their spans, and all spans as text."""
    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(base_kinds))
    return found.select("doc_id", *map(count, base_kinds), F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
