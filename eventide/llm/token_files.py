"""Token-id files compressed by a grammar (Re-Pair), with random access.

Documents are written in ascending id order, a few of them per block. In each
block frequent pairs of neighbouring ids become new symbols, round after
round; the block stores the rules, the remaining sequence, and the number of
ids each symbol stands for, so a document can be decoded without the rest.
Blocks are rows of a Parquet table, whose binary columns hold little-endian
integers: any store that Spark can write to will do.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventide.llm.tokens import encoder_for
from eventide.session import new_run_folder, ship_package

BLOCK_SCHEMA = ("part int, block int, doc_ids array<long>, lengths binary, n_tokens long, "
                "base long, lefts binary, rights binary, spans binary, symbols binary")


def sorted_pairs(seq: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbours in ascending order, each as one number, and their places.

    Where pair and place fit into 64 bits together, they are sorted as one number,
    which is several times faster than sorting places by their pairs."""
    width, more = symbols.bit_length(), len(seq).bit_length()
    pairs = seq[:-1] << np.uint64(width) | seq[1:]
    if 2 * width + more > 64:
        place = np.argsort(pairs)
        return pairs[place], place
    both = np.sort(pairs << np.uint64(more) | np.arange(len(pairs), dtype=np.uint64))
    return both >> np.uint64(more), (both & np.uint64((1 << more) - 1)).astype(np.int64)


@dataclass
class Grammar:
    """Symbols below ``base`` are ids; ``base + k`` stands for lefts[k] rights[k]."""

    base: int
    lefts: np.ndarray
    rights: np.ndarray
    spans: np.ndarray    # ids that each rule stands for
    symbols: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, least: int = 16, max_rules: int = 65536, gain: float = 0.004) -> Grammar:
        """Replace pairs that occur ``least`` times, the most frequent first, in
        rounds until one shortens the sequence by less than ``gain`` of its length,
        or there are ``max_rules`` rules."""
        base = int(ids.max()) + 1 if len(ids) else 0
        seq, lefts, rights = ids.astype(np.uint64), [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        known = base
        while len(seq) > 1 and known - base < max_rules:
            ordered, place = sorted_pairs(seq, known)
            starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
            counts = np.diff(np.append(starts, len(ordered)))
            often = np.flatnonzero(counts >= least)
            often = often[np.argsort(-counts[often], kind="stable")][:max_rules - (known - base)]
            if not len(often):
                break
            chosen = place[starts[often]]
            by_pair = np.full(len(counts), len(chosen))
            by_pair[often] = np.arange(len(chosen))
            rank = np.empty(len(ordered), np.int64)
            rank[place] = np.repeat(by_pair, counts)
            left, right = seq[chosen], seq[chosen + 1]
            # Of overlapping pairs the more frequent one wins, of equal ones the first.
            before, after = np.append(len(chosen), rank[:-1]), np.append(rank[1:], len(chosen))
            at = np.flatnonzero((rank < len(chosen)) & (rank < before) & (rank <= after))
            used, symbol = np.unique(rank[at], return_inverse=True)
            seq[at] = known + symbol
            size, seq = len(seq), np.delete(seq, at + 1)
            lefts.append(left[used])
            rights.append(right[used])
            known += len(used)
            if len(at) < gain * size:
                break
        left, right = np.concatenate(lefts).astype(np.int64), np.concatenate(rights).astype(np.int64)
        spans = np.ones(known, np.int64)
        done = base
        for new in lefts[1:]:  # rules only use symbols of earlier rounds
            k = np.arange(done - base, done - base + len(new))
            spans[base + k] = spans[left[k]] + spans[right[k]]
            done += len(new)
        return cls(base, left, right, spans[base:], seq.astype(np.int64))

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` to ``stop``; only symbols that reach into the range are expanded."""
        span = np.concatenate((np.ones(self.base, np.int64), self.spans))
        ends = np.cumsum(span[self.symbols])
        stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
        if start >= stop:
            return np.empty(0, np.int64)
        first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop)
        seq = self.symbols[first:last + 1]
        begin = int(ends[first] - span[seq[0]])
        while (compound := seq >= self.base).any():
            at = np.cumsum(1 + compound) - 1 - compound
            out = np.empty(len(seq) + compound.sum(), np.int64)
            out[at] = np.where(compound, self.lefts[np.maximum(seq - self.base, 0)] if len(self.lefts) else seq, seq)
            out[at[compound] + 1] = self.rights[seq[compound] - self.base]
            seq = out
        return seq[start - begin:stop - begin]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str = "word_bpe_49k.json", end_id: int = 2,
                      tokenizer_dir: str | None = None, block_tokens: int = 1_000_000) -> None:
    """Write the ids of all documents in ascending id order.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    A document is never split over blocks, so a block holds ``block_tokens``
    ids or one longer document. Repeated rows are written repeatedly, rows
    without id first; only ``doc_id`` and ``text`` are read.
    """
    encoder = encoder_for(docs.sparkSession, tokenizer_file, tokenizer_dir)
    end = end_id.to_bytes(4, "little")

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part = encoder().encode, TaskContext.get().partitionId()
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        size = count = 0

        def block() -> pd.DataFrame:
            grammar = Grammar.of(np.frombuffer(b"".join(texts), "<u4"))
            small = "<u2" if grammar.base + len(grammar.lefts) <= 65536 else "<u4"
            row = (part, count, doc_ids, np.array([len(t) // 4 for t in texts], "<u4").tobytes(), size // 4, grammar.base,
                   grammar.lefts.astype(small).tobytes(), grammar.rights.astype(small).tobytes(),
                   grammar.spans.astype("<u4").tobytes(), grammar.symbols.astype(small).tobytes())
            return pd.DataFrame([row], columns=[c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encode([t or "" for t in batch["text"]])):
                ids += end
                if texts and size + len(ids) > 4 * block_tokens:
                    yield block()
                    doc_ids, texts, size, count = [], [], 0, count + 1
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(ids)
                size += len(ids)
        if texts:
            yield block()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(blocks, BLOCK_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ids (little-endian 32-bit binary) and the ids before it in the corpus."""
    ship_package(spark)
    stored = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # one row per written part
    earlier = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(earlier, F.lit(0)).alias("part_start"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = (stored.select("part", "block", F.coalesce(inside, F.lit(0)).alias("block_start"))
              .join(starts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("start")))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples(index=False):
                small = "<u2" if b.base + len(b.spans) // 4 <= 65536 else "<u4"
                lefts, rights, symbols = (np.frombuffer(x, small).astype(np.int64) for x in (b.lefts, b.rights, b.symbols))
                ids = Grammar(b.base, lefts, rights, np.frombuffer(b.spans, "<u4").astype(np.int64), symbols).decode()
                raw = ids.astype("<u4").tobytes()
                lengths = np.frombuffer(b.lengths, "<u4").astype(np.int64)
                begins = np.cumsum(lengths) - lengths
                yield pd.DataFrame({"doc_id": pd.array(b.doc_ids, "Int64"), "start": b.start + begins, "n_tokens": lengths,
                                    "ids": [raw[4 * i:4 * (i + n)] for i, n in zip(begins, lengths)]})

    return (stored.join(blocks, ["part", "block"])
            .mapInPandas(decode, "doc_id long, start long, n_tokens long, ids binary"))


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back and sum up each document."""
    path = new_run_folder(spark, f"token-files-{uuid.uuid4().hex[:6]}")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
