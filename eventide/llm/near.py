"""Near-duplicate documents by an inverted join of MinHash signatures.

Every distinct shingle set gets a signature. Each coordinate of it is posted
with its value; documents that share a value meet in that posting list, where
their collisions over all coordinates are counted. Two prunings keep that
exact: a pair with enough collisions must share one of the first coordinates
(prefix), and it is counted only where it meets first (skip). Pairs above the
match threshold form clusters, in which the full shingle sets decide. Long
lists and clusters are cut into blocks that meet pairwise, and each task
returns a forest of its links rather than all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.llm.graph import components, forest
from eventide.llm.shingles import shingle_set
from eventide.session import cut_lineage, ship_package

COORDINATES = 64
FACTORS = np.random.default_rng(5).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest 32-bit hash of the set under each of the coordinate's hash functions."""
    return np.array([(shingles * f >> np.uint64(32)).min() for f in FACTORS]).astype("<u4")


def match_floor(similarity: float, miss: float = 1e-6) -> int:
    """The most collisions that a pair of that similarity reaches but for a chance of ``miss``."""
    below = 0.0
    for k in range(COORDINATES + 1):
        below += comb(COORDINATES, k) * similarity**k * (1 - similarity)**(COORDINATES - k)
        if below > miss:
            return max(1, k)
    return COORDINATES


def in_blocks(rows: DataFrame, key: str, count: str, block: int, bucket_rows: int) -> DataFrame:
    """Rows with a ``task`` (members to compare) and a ``bucket`` (tasks that run together).

    A key with more than ``block`` rows is cut into blocks, and each pair of
    blocks becomes a task, so that every two rows of a key meet in some task.
    A row is copied once per block of its key; buckets hold about
    ``bucket_rows`` of these copies, however large a key is."""
    blocks = F.ceil(F.col(count) / block).cast("int")
    buckets = (rows.agg(F.sum(blocks)).first()[0] or 0) // bucket_rows
    own = F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int")
    spread = (rows.withColumn("_blocks", blocks).withColumn("_own", own)
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    task = F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return (spread.withColumn("task", task).withColumn("bucket", F.pmod("task", F.lit(max(1, buckets))))
            .drop("_blocks", "_own", "_other"))


def neighbours(task: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of places within equal runs of ``task``, one distance at a time."""
    for apart in range(1, len(task)):
        left = np.flatnonzero(task[apart:] == task[:-apart])
        if not len(left):
            return
        yield left, left + apart


def links_of(ids: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """A forest that connects what ``pairs`` of places connect."""
    left, right = (np.concatenate([p[side] for p in pairs] or [np.empty(0, int)]) for side in (0, 1))
    root = forest(len(ids), left, right)
    moved = np.flatnonzero(root != np.arange(len(ids)))
    return pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})


def colliding(floor: int):
    """Links between members of a posting list with at least ``floor`` collisions."""
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("task", kind="stable")
        ids, place = rows["id"].to_numpy(), rows["place"].to_numpy()
        signs = np.frombuffer(b"".join(rows["signature"]), "<u4").reshape(len(rows), COORDINATES)
        found = []
        for left, right in neighbours(rows["task"].to_numpy()):
            same = signs[left] == signs[right]
            keep = (same.sum(axis=1) >= floor) & (same.argmax(axis=1) == place[left])
            found.append((left[keep], right[keep]))
        return links_of(ids, found)

    return count


def similar(threshold_percent: int, width: int):
    """Links between members of a cluster whose full shingle sets are similar enough."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("task", kind="stable")
        ids, task = rows["id"].to_numpy(), rows["task"].to_numpy()
        bounds = np.flatnonzero(np.concatenate(([True], task[1:] != task[:-1], [True])))
        found = []
        for begin, end in zip(bounds[:-1], bounds[1:]):
            sets = [shingle_set(t, width) for t in rows["text"].iloc[begin:end]]
            size = np.array([len(s) for s in sets], np.int64)
            member = np.repeat(np.arange(len(sets)), size)
            values, column = np.unique(np.concatenate(sets), return_inverse=True)
            order = np.argsort(column, kind="stable")
            shared = np.zeros((len(sets), len(sets)), np.float32)
            for low in range(0, len(values), 4096):  # a bounded slice of the shingles at a time
                part = order[np.searchsorted(column[order], low):np.searchsorted(column[order], low + 4096)]
                holds = np.zeros((len(sets), min(4096, len(values) - low)), np.float32)
                holds[member[part], column[part] - low] = 1
                shared += holds @ holds.T
            inter = shared.astype(np.int64)
            left, right = np.nonzero(np.triu(100 * inter >= threshold_percent * (size[:, None] + size - inter), 1))
            found.append((begin + left, begin + right))
        return links_of(ids, found)

    return compare


def near_duplicates(docs: DataFrame, threshold_percent: int = 80, width: int = 5, block: int = 512) -> DataFrame:
    """Shingle count and component of every document.

    Two documents are linked if their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``threshold_percent`` percent; a text with
    fewer words is one shingle. ``component_id`` is the smallest id reachable
    over links. Null texts and texts without words are linked with nothing.
    Rows that repeat an id count as one document if their texts are equal. Only
    ``doc_id`` and ``text`` are read; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingle_set(text, width)
                rows.append((doc_id, len(found), hashlib.md5(found.tobytes()).digest(), signature(found).tobytes())
                            if len(found) else (doc_id, 0, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "signature"])

    signed = cut_lineage(docs.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, n_shingles long, set_key binary, signature binary"), "signatures")
    # Copies share a shingle set; one of them stands for all from here on.
    classes = cut_lineage(signed.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "shingle-classes")

    floor = match_floor(threshold_percent / 100)
    prefix = COORDINATES - floor + 1
    posted = classes.select("id", F.posexplode(F.array(*[F.substring("signature", 4 * k + 1, 4) for k in range(prefix)]))
                            .alias("place", "value")).select("id", "place", F.xxhash64("place", "value").alias("list"))
    shared = posted.groupBy("list").agg(F.count("*").alias("n")).where("n > 1")
    meeting = cut_lineage(posted.join(shared, "list").join(classes.select("id", "signature"), "id"), "postings")
    candidates = (in_blocks(meeting, "list", "n", block, 20_000).select("bucket", "task", "id", "place", "signature")
                  .groupBy("bucket").applyInPandas(colliding(floor), "a long, b long"))

    clusters = components(candidates)
    members = clusters.select("id", F.col("component").alias("cluster")).union(
        clusters.select("component", "component").distinct())
    sizes = members.groupBy("cluster").agg(F.count("*").alias("n"))
    texts = cut_lineage(docs.select(F.col("doc_id").alias("id"), "text").dropDuplicates(["id"])
                        .join(members.join(sizes, "cluster"), "id"), "cluster-texts")
    verified = (in_blocks(texts, "cluster", "n", block, 2_000).select("bucket", "task", "id", "text")
                .groupBy("bucket").applyInPandas(similar(threshold_percent, width), "a long, b long"))

    linked = classes.select("set_key", "id").join(components(verified), "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component_id"))
    return signed.join(linked, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the corpus at 85 percent; the first document of each is kept."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), threshold_percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
