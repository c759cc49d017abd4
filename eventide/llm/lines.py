"""Line de-duplication against a levelled store of line hashes.

The store keeps sorted runs of (line key, documents, newest document). Every
new batch is merged against the runs: keys that a run already settles are left
out by an anti-join, and the rest becomes a run of its own. When a level is
full, its runs are compacted into one run of the next level, so a key is
rewritten only once per level. All steps are DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventide.session import cut_lineage

SPACES = " \t\n\x0b\x0c\r"


def stripped(line: Column) -> Column:
    return F.btrim(line, F.lit(SPACES))


def line_key(line: Column) -> Column:
    """128-bit key of a line without outer white space, A-Z lower-cased.

    ``lower`` would also change letters beyond A-Z. Read as Latin-1, the lead
    bytes of UTF-8 fold too, but their number of following bytes still tells
    them apart, so two lines share a key only if they differ in A-Z alone."""
    return F.unhex(F.md5(F.lower(F.decode(F.encode(stripped(line), "UTF-8"), "ISO-8859-1"))))


def document_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per document and distinct line key of at least ``min_chars`` characters."""
    lines = F.filter(F.split("text", "\n"), lambda x: F.char_length(x) >= min_chars)
    long_lines = F.filter(lines, lambda x: F.char_length(stripped(x)) >= min_chars)
    return (docs.where(F.col("doc_id").isNotNull())
            .select("doc_id", F.explode(F.array_distinct(F.transform(long_lines, line_key))).alias("key")))


class LineRuns:
    """Sorted runs in levels; ``fanout`` runs of a level merge into one of the next."""

    def __init__(self, spark: SparkSession, min_docs: int, fanout: int = 4):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, keys: DataFrame) -> None:
        """Merge a batch of ``document_keys``: skip what is settled, store the rest."""
        run = keys.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("newest"))
        for old in self.runs():
            # Common already, with a newer document to keep it: nothing to add.
            settled = old.where(F.col("n_docs") >= self.min_docs).select("key", F.col("newest").alias("keeper"))
            run = run.join(settled.hint("merge"), (run["key"] == settled["key"])
                           & (settled["keeper"] >= run["newest"]), "left_anti")
        self._store(run, 0)

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(cut_lineage(run.sortWithinPartitions("key"), f"line-run-{level}"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._store(merged(full), level + 1)

    def common(self) -> DataFrame:
        """Keys found in at least ``min_docs`` documents, with the newest of them."""
        return merged(self.runs()).where(F.col("n_docs") >= self.min_docs)


def merged(runs: list[DataFrame]) -> DataFrame:
    return (reduce(DataFrame.unionByName, runs).groupBy("key")
            .agg(F.sum("n_docs").alias("n_docs"), F.max("newest").alias("newest")))


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """Remove lines that many documents share.

    A line whose key has at least ``min_chars`` characters and occurs in at
    least ``min_docs`` documents stays only in the document with the largest
    id. Documents enter the store in ``batches`` ranges of ids, newest first.
    Returns the columns of ``docs`` with the remaining ``text``, and
    ``n_lines`` (before) and ``n_dropped``, replacing columns of those names.
    A null or empty text is one empty line and comes back as an empty text;
    a row without id keeps its lines; rows that repeat an id count as
    separate documents; an empty table gives an empty result.
    """
    keys = cut_lineage(document_keys(docs, min_chars), "line-keys")
    low, high = keys.agg(F.min("doc_id"), F.max("doc_id")).first()
    store = LineRuns(docs.sparkSession, min_docs)
    if low is None:
        store.add(keys)
    else:
        width = (high - low) // batches + 1
        for start in reversed(range(low, high + 1, width)):
            store.add(keys.where(F.col("doc_id").between(start, start + width - 1)))
    drops = (keys.join(store.common(), "key").where(F.col("doc_id") < F.col("newest"))
             .groupBy("doc_id").agg(F.collect_set("key").alias("keys")))

    kept_columns = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    rows = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.struct(*kept_columns).alias("rest"))
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda x: ~F.array_contains("keys", line_key(x)) | (F.char_length(x) < min_chars))
    joined = rows.join(drops, rows["id"] == drops["doc_id"], "left")
    # inline() stores the lines once; text without common lines is passed on as it is.
    split = joined.select("rest", "text", F.size(lines).cast("long").alias("n_lines"),
                          F.inline(F.array(F.struct(F.when(F.col("keys").isNotNull(), left).alias("left")))))
    dropped = F.when(F.col("left").isNull(), 0).otherwise(F.col("n_lines") - F.size("left")).cast("long")
    text = F.when(F.col("left").isNull(), F.col("text")).otherwise(F.array_join("left", "\n"))
    out = {c: F.col("rest")[c] for c in kept_columns} | {"text": text, "n_lines": F.col("n_lines"), "n_dropped": dropped}
    order = list(docs.columns) + [c for c in ("n_lines", "n_dropped") if c not in docs.columns]
    return split.select(*[out[c].alias(c) for c in order])


def corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of the remaining text for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
