"""Keyed profile store as immutable Parquet snapshots.

An upsert writes a new snapshot: current rows whose key is not updated, plus
the updates. Readers always see a complete snapshot, a rerun of the same
upsert yields the same store, and no snapshot is edited in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def upsert(current: DataFrame | None, updates: DataFrame, key: str) -> DataFrame:
    """New store contents: updates win over current values for their keys."""
    fresh = updates.dropDuplicates([key])
    if current is None:
        return fresh
    return current.join(fresh.select(key), key, "left_anti").unionByName(fresh)


def write_snapshot(store: DataFrame, path: str) -> str:
    store.write.mode("errorifexists").parquet(path)
    return path


def lookup(store: DataFrame, keys: DataFrame, key: str, value: str) -> DataFrame:
    """Stored ``value`` per requested key, NULL when the key is absent."""
    return keys.join(store.select(key, value), key, "left")
