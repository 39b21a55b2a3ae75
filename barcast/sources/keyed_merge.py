"""Keyed upserts where the newest version of a row wins."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert_newest(target: DataFrame | None, incoming: DataFrame, keys: Iterable[str], version: Column) -> DataFrame:
    """Merge ``incoming`` into ``target``: per key the row with the greatest
    ``version`` survives, so an older row never overwrites a newer one and
    applying the same rows twice changes nothing.

    ``max_by`` combines map-side, so each task ships at most one row per key.
    """
    keys = list(keys)
    rows = incoming if target is None else target.unionByName(incoming)
    values = [c for c in rows.columns if c not in keys]
    return (
        rows.withColumn("_version", version)
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(c) for c in values]), "_version").alias("_r"))
        .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])
    )
