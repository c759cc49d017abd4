"""Benchmark passages in training documents, found by greedy string tiling.

Shared runs of five words are the seeds. Per document and test item they grow
into maximal matches, and the longest match that overlaps no earlier one is
marked again and again. The share of an item covered by these tiles does not
depend on their order, so a passage whose sentences were moved still shows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.llm.shingles import shingle_hashes, word_hashes
from eventide.session import ship_package


def tiled(doc_at: np.ndarray, item_at: np.ndarray, n_words: int, width: int) -> int:
    """Words of an item covered by tiles, from the places of equal ``width``-word runs."""
    order = np.lexsort((item_at, doc_at - item_at))
    doc_at, item_at = doc_at[order], item_at[order]
    # Neighbouring seeds on one diagonal belong to the same maximal match.
    new = np.concatenate(([True], (np.diff(doc_at) != 1) | (np.diff(item_at) != 1)))
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(doc_at))) + width - 1
    matches = sorted(zip((-lengths).tolist(), doc_at[starts].tolist(), item_at[starts].tolist()))
    used_doc: set[int] = set()
    used_item = np.zeros(n_words, bool)
    while matches:
        length, d, i = matches.pop(0)
        free = [not used_item[i + k] and d + k not in used_doc for k in range(-length)]
        if all(free):
            used_item[i:i - length] = True
            used_doc.update(range(d, d - length))
            continue
        # Earlier tiles cut this match: what is left of it queues again by length.
        edges = np.flatnonzero(np.diff(np.concatenate(([0], free, [0]))))
        left = [(a - b, d + a, i + a) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b - a >= width]
        matches = sorted(matches + left) if left else matches
    return int(used_item.sum())


def benchmark_coverage(docs: DataFrame, benchmark: DataFrame, width: int = 5, block_items: int = 20_000) -> DataFrame:
    """For every document, the test item it covers most and the covered share.

    Items are sent to the documents in blocks of ``block_items``, so any
    number of them can be tested. Items of fewer than ``width`` words are too
    short to tell and never match; null texts cover nothing (null item,
    coverage 0). Repeated rows are judged alike; other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = dict(docs.dtypes)["doc_id"]
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))  # ids may repeat

    def covered_by(items: list[tuple[int, str]]) -> DataFrame:
        words = [word_hashes(text) for _, text in items]
        seeds = [shingle_hashes(w, width) if len(w) >= width else w[:0] for w in words]
        value = np.concatenate(seeds) if seeds else np.empty(0, np.uint64)
        order = np.argsort(value, kind="stable")
        owner = np.repeat(np.arange(len(items)), [len(s) for s in seeds])[order]
        place = np.concatenate([np.arange(len(s)) for s in seeds] or [np.empty(0, int)])[order]
        sent = spark.sparkContext.broadcast((value[order], owner, place, [len(w) for w in words], [i for i, _ in items]))

        def best(text: str | None) -> tuple[int | None, float]:
            value, owner, place, n_words, names = sent.value
            found = shingle_hashes(word_hashes(text), width)
            low, high = np.searchsorted(value, found), np.searchsorted(value, found, side="right")
            hits = np.flatnonzero(high > low)
            if not len(hits):
                return None, 0.0
            repeat = (high - low)[hits]
            doc_at = np.repeat(hits, repeat)
            seed = np.repeat(low[hits], repeat) + np.arange(len(doc_at)) - np.repeat(np.cumsum(repeat) - repeat, repeat)
            shares = []
            for item in np.unique(owner[seed]):
                own = owner[seed] == item
                shares.append((tiled(doc_at[own], place[seed[own]], n_words[item], width) / n_words[item], -int(names[item])))
            share, name = max(shares)
            return -name, share

        def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [best(text) for text in batch["text"]]
                yield pd.DataFrame({"row": batch["row"], "doc_id": batch["doc_id"], "item_id": pd.array([f[0] for f in found], "Int64"),
                                    "coverage": [f[1] for f in found]})

        return rows.mapInPandas(judge, f"row long, doc_id {kind}, item_id long, coverage double")

    parts, block = [], []
    for row in benchmark.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        if len(block) == block_items:
            parts.append(covered_by(block))
            block = []
    if block or not parts:
        parts.append(covered_by(block))
    if len(parts) == 1:
        return parts[0].drop("row")
    most = F.max(F.struct("coverage", (-F.col("item_id")).alias("item"))).alias("most")
    return reduce(DataFrame.unionByName, parts).groupBy("row").agg(F.first("doc_id").alias("doc_id"), most).select(
        "doc_id", (-F.col("most.item")).alias("item_id"), F.col("most.coverage").alias("coverage"))


def contaminated_documents(spark: SparkSession, folder: str, min_coverage: float = 0.8) -> DataFrame:
    """Every document with its most covered test item; kept below ``min_coverage``."""
    found = benchmark_coverage(spark.read.parquet(f"{folder}/documents.parquet"),
                               spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.withColumn("kept", F.col("coverage") < min_coverage)
