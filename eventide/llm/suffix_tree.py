"""Language-model scores from a probabilistic suffix tree.

Symbols are the most frequent words, and for all other words a class by their
ending. The tree holds contexts of no, one or two symbols: a longer context is
looked at only if it occurs often enough, and kept only if the symbols after it
differ from those after its suffix. A word's probability is that of its symbol
after the longest kept context, times that of the word within the symbol's class.

Contexts of one symbol fit a square table whose size the alphabet fixes. Those
of two symbols grow in number with the corpus. They are counted, tested and
kept in Spark tables, as word counts are: blocks of documents send what they
hold, and get the corpus figures for just that back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from eventide.llm.shingles import mixed, words_and_endings
from eventide.session import cut_lineage, ship_package

FREQUENT = 255           # words with a symbol of their own; END comes before them
CLASSES = 256
ALPHABET = 1 + FREQUENT + CLASSES
END = np.uint64(1)       # the hash that stands for the end of a text
DISCOUNT = 0.5


def tokens(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and endings of a text's words, then of its end."""
    words, endings = words_and_endings(text)
    return np.append(words, END), np.append(endings, 0)


def symbols(words: np.ndarray, endings: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The symbol of each token; ``frequent`` holds sorted hashes."""
    classes = (mixed(endings.astype(np.uint64)) % np.uint64(CLASSES)).astype(np.int64) + 1 + FREQUENT
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
        classes = np.where(frequent[place] == words, place + 1, classes)
    return np.where(words == END, 0, classes)


def contexts(seq: np.ndarray) -> np.ndarray:
    """The two symbols before each place as one number; texts start after two ends."""
    before = np.concatenate((np.zeros(2, np.int64), seq))
    return before[:len(seq)] * ALPHABET + before[1:len(seq) + 1]


def single_contexts(texts: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often each symbol follows each other one, as a square table."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(ALPHABET**2, np.int64)
        for batch in batches:
            for text in batch["text"]:
                seq = symbols(*tokens(text), frequent)
                found += np.bincount(contexts(seq) % ALPHABET * ALPHABET + seq, minlength=ALPHABET**2)
        pair = np.flatnonzero(found)
        yield pd.DataFrame({"pair": pair, "n": found[pair]})

    counts = np.zeros(ALPHABET**2)
    for r in texts.mapInPandas(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[r["pair"]] = r["n"]
    return counts.reshape(ALPHABET, ALPHABET)


def single_shares(counts: np.ndarray, least_gain: float, prior: float) -> np.ndarray:
    """Each symbol's probability after one symbol, or after none where that tells too little."""
    none = (counts.sum(axis=0) + 1) / (counts.sum() + ALPHABET)
    one = (counts + prior * none) / (counts.sum(axis=1, keepdims=True) + prior)
    keep = (counts * np.log(one / none)).sum(axis=1, keepdims=True) >= least_gain
    return np.where(keep, one, none)


def double_contexts(blocks: DataFrame, frequent: np.ndarray, counts: np.ndarray, shares: np.ndarray,
                    least_count: int, least_gain: float, prior: float) -> DataFrame:
    """How often each symbol follows each kept context of two, for the blocks that hold both.

    ``place`` is the context and the symbol as one number."""
    often = counts.ravel() >= least_count

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, rows in batch.groupby("block"):
                places, learned = [], []
                for text, apart in zip(rows["text"], rows["held_out"]):
                    seq = symbols(*tokens(text), frequent)
                    before = contexts(seq)
                    place = (before * ALPHABET + seq)[often[before]]
                    places.append(place)
                    learned.append(np.full(len(place), not apart))
                place, at = np.unique(np.concatenate(places), return_inverse=True)
                yield pd.DataFrame({"block": block, "place": place, "n": np.bincount(at, np.concatenate(learned), len(place)).astype(int)})

    place = Window.partitionBy("place")
    found = cut_lineage(blocks.mapInPandas(follow, "block long, place int, n int").select(
        "block", "place", F.sum("n").over(place).alias("times"),
        (F.row_number().over(place.orderBy("block")) == 1).alias("first")), "context-counts")
    context = F.floor(F.col("place") / ALPHABET).cast("int").alias("context")
    pairs = blocks.sparkSession.createDataFrame(pa.table({
        "pair": np.arange(ALPHABET**2, dtype=np.int32), "total": counts.ravel(), "shorter": shares.ravel()}))
    share = (F.col("times") + prior * F.col("shorter")) / (F.col("total") + prior)
    kept = (found.where("first and times > 0").select("times", context, (F.col("place") % ALPHABET**2).alias("suffix"))
            .join(F.broadcast(pairs.select(F.col("pair").alias("context"), "total")), "context")
            .join(F.broadcast(pairs.select(F.col("pair").alias("suffix"), "shorter")), "suffix")
            .groupBy("context").agg(F.sum(F.col("times") * F.ln(share / F.col("shorter"))).alias("gain"))
            .where(F.col("gain") >= least_gain).select("context"))
    # Both small tables have a row per pair of symbols at most.
    return found.select("block", "place", "times", context).join(F.broadcast(kept), "context", "left_semi").drop("context")


def held_out(doc_id: Column) -> Column:
    """One seventh of all documents, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def score_texts(docs: DataFrame, least_count: int = 100, least_gain: float = 20.0, prior: float = 50.0,
                rows_per_block: int = 5000) -> DataFrame:
    """Log10 probability of every text under the tree, and under word counts alone.

    The model learns from the documents that are not ``held_out``. A context of
    two symbols is tested if it occurs ``least_count`` times there, and any
    context is kept if it saves ``least_gain`` nats over its suffix; ``prior``
    is the weight of the suffix in its probabilities. A text is
    its words, A-Z lower-cased, and an end; a null or empty text is the end
    alone. Rows that repeat count repeatedly; a row without id is learned
    from. Only ``doc_id`` and ``text`` are read; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    blocks = cut_lineage(docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"), F.floor(
        F.monotonically_increasing_id() / rows_per_block).alias("block")), "text-blocks")

    def vocabulary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, rows in batch.groupby("block"):
                found = [tokens(t) for t in rows["text"]]
                words, first, place = np.unique(np.concatenate([w for w, _ in found]), return_index=True, return_inverse=True)
                learned = np.repeat(~rows["held_out"].to_numpy(bool), [len(w) for w, _ in found])
                yield pd.DataFrame({"block": block, "word": words.view(np.int64), "n": np.bincount(place, learned, len(words)).astype(int),
                                    "ending": np.concatenate([e for _, e in found])[first]})

    everywhere = Window.partitionBy("word")
    counted = cut_lineage(blocks.mapInPandas(vocabulary, "block long, word long, n int, ending int").select(
        "block", "word", "ending", F.sum("n").over(everywhere).alias("total"),
        (F.row_number().over(everywhere.orderBy("block")) == 1).alias("first")), "word-counts")
    words = counted.where("first and total > 0")
    top = words.where(F.col("word") != int(END)).orderBy(F.desc("total"), "word").limit(FREQUENT).select("word").collect()
    frequent = np.sort(np.array([r["word"] for r in top], np.int64).view(np.uint64))
    counts = single_contexts(blocks.where("not held_out").select("text"), frequent)
    shares = single_shares(counts, least_gain, prior)
    counts[0, 0] = counts[:, 0].sum()  # as a context: every text starts after two ends
    longer = double_contexts(blocks, frequent, counts, shares, least_count, least_gain, prior)

    # Size and vocabulary of each symbol: endings are pairs of bytes, so few rows come back.
    own = words.where(F.col("word").isin([r["word"] for r in top] + [int(END)]))
    rest = words.join(F.broadcast(own.select("word")), "word", "left_anti").groupBy("ending").agg(
        F.sum("total").alias("size"), F.count("*").alias("n"))
    sizes, kinds = np.zeros(ALPHABET), np.zeros(ALPHABET)
    for table, columns in ((own, ("word", "total", None)), (rest, (None, "size", "n"))):
        for r in table.collect():
            word = np.array([r["word"] if columns[0] else 0], np.int64).view(np.uint64)
            symbol = symbols(word, np.array([r["ending"]]), frequent)[0]
            sizes[symbol] += r[columns[1]]
            kinds[symbol] += r["n"] if columns[2] else 1
    all_tokens, all_words = int(sizes.sum()), int(kinds.sum())
    single = np.arange(ALPHABET) <= FREQUENT

    def score(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        is_word = known["is_word"].to_numpy(bool)
        words, first = np.unique(known["key"].to_numpy(np.int64)[is_word].view(np.uint64), return_index=True)
        totals = known["total"].to_numpy()[is_word][first]
        places, first = np.unique(np.append(known["key"].to_numpy(np.int64)[~is_word], -1), return_index=True)
        times = np.append(known["total"].to_numpy()[~is_word], 0)[first]
        out = []
        for doc_id, text, apart in zip(rows["doc_id"], rows["text"], rows["held_out"]):
            found, endings = tokens(text)
            n, seq = totals[np.searchsorted(words, found)], symbols(found, endings, frequent)
            before = contexts(seq)
            place = before * ALPHABET + seq
            at = np.minimum(np.searchsorted(places, place), len(places) - 1)
            after = shares[before % ALPHABET, seq]
            after = np.where(places[at] == place, (times[at] + prior * after) / (counts.ravel()[before] + prior), after)
            # Absolute discounting leaves a share of each class to words not seen before.
            size = np.maximum(sizes[seq], 1)
            within = np.where(n > 0, (n - DISCOUNT) / size, np.where(sizes[seq] > 0, DISCOUNT * kinds[seq] / size, 1.0))
            within = np.where(single[seq], 1.0, within)
            out.append((doc_id, apart, len(found), int((n > 0).sum()), all_tokens,
                        float(np.log10((n + 1) / (all_tokens + all_words + 1)).sum()),
                        float(np.log10(after * within).sum())))
        return pd.DataFrame(out, columns=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    known = counted.select("block", F.col("word").alias("key"), "total", F.lit(True).alias("is_word")).union(
        longer.select("block", F.col("place").cast("long"), "times", F.lit(False)))
    return blocks.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of the whole corpus."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))
