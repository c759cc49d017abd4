"""Seeded, layout-independent randomness and stable string hashes.

A row's random draw depends only on the seed and its key, never on partitioning
or task order, so reruns and recomputation after a lost executor agree.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

TWO_POW_32 = 4294967296.0


def uniform(key: Column, seed: int | str) -> Column:
    """A uniform draw in [0, 1): the first 8 hex digits of md5('seed:key') over 2^32."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def stable_hash(text: Column, digits: int = 15) -> Column:
    """The first ``digits`` hex digits of the MD5 of the UTF-8 text as a
    non-negative integer; NULL text gives 0."""
    digest = F.md5(F.encode(text, "UTF-8"))
    return F.coalesce(F.conv(F.substring(digest, 1, digits), 16, 10).cast("bigint"), F.lit(0).cast("bigint"))
