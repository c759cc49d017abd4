"""Draws documents in proportion to how much they resemble a target corpus.

Texts are hashed to counts of word runs (one to three words) in a fixed number
of buckets. A bucket gains what it is more common in the target than in the
corpus; a document weighs the sum over its runs, and noise that depends on its
id alone turns the highest sums into a draw without replacement.

Corpora repeat many lines, so runs inside a line are hashed once for every
distinct line and count as often as the line occurs. Runs that cross lines are
hashed per document, from the two outer words at each end of its lines.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import BinaryType

from eventide.session import cut_lineage, ship_package

BUCKETS = 10_000
RUN = 3    # longest run of words
EDGE = RUN - 1
SEPARATORS = r"[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]+"  # all but line feeds


def run_buckets(words: list[bytes], places: np.ndarray, groups: np.ndarray, crossing: bool,
                buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and first word's index of each run of neighbouring words.

    Words are neighbours if ``places`` follow each other. Runs lie in one of
    the ``groups``; with ``crossing``, in more than one."""
    follow = [b" " + w for w in words]
    sums, found, firsts = list(map(crc32, words)), [], []
    for n in range(RUN):
        if n:
            sums = list(map(crc32, follow[n:], sums))
        last = np.arange(n, len(words))
        whole = (places[last] - places[last - n] == n) & ((groups[last] != groups[last - n]) == crossing)
        found.append(np.array(sums[:len(last)], np.int64)[whole] % buckets)
        firsts.append(last[whole] - n)
    return np.concatenate(found), np.concatenate(firsts)


def _packed(buckets: np.ndarray, owner: np.ndarray, owners: int) -> list[bytes]:
    """The buckets of each owner as little-endian 16-bit numbers."""
    flat = buckets[np.argsort(owner, kind="stable")].astype("<u2").tobytes()
    ends = np.append(0, 2 * np.cumsum(np.bincount(owner, minlength=owners))).tolist()
    return [flat[a:b] for a, b in zip(ends, ends[1:])]


@F.pandas_udf(BinaryType())
def inner_runs(lines: pd.Series) -> pd.Series:
    """Buckets of the runs inside each line of blank-separated words."""
    split = [line.encode().split(b" ") for line in lines]
    line = np.repeat(np.arange(len(split)), [len(w) for w in split])
    places = np.arange(len(line)) + line  # a gap after every line
    found, first = run_buckets([w for words in split for w in words], places, line, crossing=False)
    return pd.Series(_packed(found, line[first], len(split)))


@F.pandas_udf(BinaryType())
def crossing_runs(edges: pd.Series, sizes: pd.Series) -> pd.Series:
    """Buckets of the runs that cross lines: ``edges`` holds the outer words of
    a document's lines and ``sizes`` the number of words of each line."""
    words = [w for text in edges if text for w in text.encode().split(b" ")]
    size = np.concatenate([*sizes, np.empty(0)]).astype(np.int64)
    kept = np.minimum(size, 2 * EDGE)
    line = np.repeat(np.arange(len(size)), kept)
    inside = np.arange(len(line)) - np.repeat(np.cumsum(kept) - kept, kept)
    document = np.repeat(np.arange(len(sizes)), [len(s) for s in sizes])
    begin = np.cumsum(size) - size + document  # a gap after every document
    places = begin[line] + np.where(inside < EDGE, inside, inside + (size - kept)[line])
    found, first = run_buckets(words, places, line, crossing=True)
    return pd.Series(_packed(found, document[line[first]], len(sizes)))


def word_lines(text: Column) -> Column:
    """Lines with words, as lower-case words (A-Z only) with one blank between."""
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    lines = F.transform(F.split(F.regexp_replace(plain, SEPARATORS, " "), "\n"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: line != "")


def _key(line: Column) -> Column:
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))


def distinct_lines(docs: DataFrame) -> DataFrame:
    """Every distinct line once: its 128-bit key, number of copies and runs."""
    lines = docs.select(F.explode(word_lines(F.col("text"))).alias("line")).groupBy("line").agg(F.count("*").alias("copies"))
    return lines.select(_key(F.col("line")).alias("key"), "copies", inner_runs("line").alias("runs"))


def line_references(docs: DataFrame) -> DataFrame:
    """One row per document: the keys of its lines, and the runs that cross them."""
    def edge(line: Column) -> Column:
        ends = F.concat_ws(" ", F.substring_index(line, " ", EDGE), F.substring_index(line, " ", -EDGE))
        return F.when(F.size(F.split(line, " ")) > 2 * EDGE, ends).otherwise(line)

    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), word_lines(F.col("text")).alias("lines"))
    sized = rows.select("doc_id", "row", F.transform("lines", _key).alias("keys"),
                        F.transform("lines", lambda line: F.size(F.split(line, " "))).alias("sizes"),
                        F.concat_ws(" ", F.transform("lines", edge)).alias("edges"))
    return sized.select("doc_id", "row", "keys", crossing_runs("edges", "sizes").alias("runs"),
                        F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n).alias("n_words"))


def bucket_counts(*tables: DataFrame) -> np.ndarray:
    """Runs per bucket over tables of ``runs`` and ``copies``. Each partition
    sends one row per bucket at most."""
    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            copies = np.repeat(batch["copies"].to_numpy(np.int64), [len(r) // 2 for r in batch["runs"]])
            np.add.at(total, np.frombuffer(b"".join(batch["runs"]), "<u2"), copies)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counts = np.zeros(BUCKETS, np.int64)
    for table in tables:
        rows = table.select("runs", "copies").mapInPandas(tally, "bucket long, n long")
        for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():  # BUCKETS rows at most
            counts[bucket] += n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more common a bucket is in the target."""
    s, t = source.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def weigh_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (runs) and ``weight`` of every document.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other
    columns are not read. A null or empty text has no runs and weight 0.
    Repeated rows and null ids are separate documents. With an empty target
    all weights come from the corpus alone.
    """
    ship_package(docs.sparkSession)
    lines = cut_lineage(distinct_lines(docs), "distinct-lines")
    references = cut_lineage(line_references(docs), "line-references")
    one = F.lit(1).cast("long").alias("copies")
    source = bucket_counts(lines, references.select("runs", one))
    wanted = bucket_counts(distinct_lines(target), line_references(target.select(F.lit(0).alias("doc_id"), "text")).select("runs", one))
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(source, wanted))

    @F.pandas_udf("long")
    def gain(runs: pd.Series) -> pd.Series:
        sums = np.append(0, np.cumsum(gains.value[np.frombuffer(b"".join(runs), "<u2")]))
        ends = np.append(0, np.cumsum([len(r) // 2 for r in runs])).astype(np.int64)
        return pd.Series(np.diff(sums[ends]))

    # A line that very many documents hold is a skewed key that adaptive execution splits.
    inner = (references.select("row", F.explode("keys").alias("key"))
             .join(lines.select("key", gain("runs").alias("gain")), "key")
             .groupBy("row").agg(F.sum("gain").alias("inner")))
    n = F.col("n_words")
    runs = sum((F.greatest(n - k, F.lit(0)) for k in range(1, RUN)), n)
    return (references.select("row", "doc_id", "n_words", gain("runs").alias("crossing")).join(inner, "row", "left")
            .select("doc_id", "n_words", runs.alias("n_features"),
                    (F.col("crossing") + F.coalesce("inner", F.lit(0))).alias("weight")))


def resample(weighted: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Add ``score`` and ``rank`` to weighed documents.

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    those of the highest scores, ties to the smaller id; ``rank`` is null for
    all others. The noise hashes the seed and the id, so a draw can be repeated.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(float(1 << 32)))))
    able = F.col("n_words") >= least_words
    scored = weighted.withColumn("score", F.col("weight") + noise).withColumn("able", able)
    # Sorted runs of the whole order are stored with their number; their sizes give each run's first rank.
    order = [F.desc("able"), F.desc("score"), F.asc("doc_id")]
    runs = cut_lineage(scored.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "scored")
    sizes = runs.where("able").groupBy("part").agg(F.count("*").alias("size"))  # one row per run
    earlier = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(earlier, F.lit(0)).alias("before"), F.sum("size").over(Window.partitionBy()).alias("n"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    drawn = F.col("able") & (F.col("place") <= F.floor(F.col("n") * percent / 100))
    return (runs.join(F.broadcast(starts), "part", "left").withColumn("place", place)
            .withColumn("rank", F.when(drawn, F.col("place")).cast("long")).drop("part", "able", "before", "n", "place"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of every document in a draw towards the benchmark's texts."""
    docs, target = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return resample(weigh_documents(docs, target)).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
