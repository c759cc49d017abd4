"""Hierarchical packing of documents into training sequences of several lengths.

A document fills as many of the longest windows as it can. What remains goes
to the tier of the shortest window that holds it. Each tier is packed from the
longest down, and the gap that a piece leaves in its window is filled from the
shorter tiers, cutting the last piece where none fits. Sequences are dealt to
steps of about equal token counts, so training steps cost nearly the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.llm.tokens import encoder_for

TIERS = (1024, 512, 256, 128)
WIDTH = 4  # bytes of an id


@dataclass
class Piece:
    """Ids of one document from ``start`` on; ``total`` counts the document's ids."""

    doc_id: int
    start: int
    total: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // WIDTH

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.total, self.ids[:length * WIDTH]),
                Piece(self.doc_id, self.start + length, self.total, self.ids[length * WIDTH:]))


@dataclass
class TierPacker:
    """Collects documents and turns them into full windows."""

    tiers: tuple[int, ...] = TIERS
    pools: dict[int, list[Piece]] = field(init=False)

    def __post_init__(self) -> None:
        self.pools = {t: [] for t in self.tiers}

    def _route(self, piece: Piece) -> None:
        if len(piece):
            self.pools[min(t for t in self.tiers if t >= len(piece))].append(piece)

    def add(self, doc: Piece) -> Iterator[list[Piece]]:
        """The longest windows that the document fills alone; the rest waits."""
        longest = self.tiers[0]
        while len(doc) >= longest:
            window, doc = doc.cut(longest)
            yield [window]
        self._route(doc)

    def _take(self, gap: int) -> Piece | None:
        """A waiting piece of at most ``gap`` ids, whole if a tier promises a fit."""
        waiting = [t for t in self.tiers if self.pools[t]]
        if not waiting:
            return None
        tier = max((t for t in waiting if t <= gap), default=waiting[-1])
        piece, rest = self.pools[tier].pop().cut(gap)
        self._route(rest)
        return piece

    def pack(self, last: bool = False) -> Iterator[list[Piece]]:
        """Full windows of all tiers, longest first. One window at most stays
        unfilled: it waits for more documents, or comes as it is if ``last``."""
        for tier in self.tiers:
            while self.pools[tier]:
                window = [self.pools[tier].pop()]
                gap = tier - len(window[0])
                while gap and (piece := self._take(gap)):
                    window.append(piece)
                    gap -= len(piece)
                if gap and not last:
                    for piece in window:
                        self._route(piece)
                    return
                yield window


def pack_documents(docs: DataFrame, tokenizer_file: str = "byte_bpe_50k.json", end_id: int = 0,
                   tokenizer_dir: str | None = None, step_tokens: int = 8192) -> DataFrame:
    """Pieces of all documents with their place in packed sequences.

    Each document's ids end with ``end_id``; a null or empty text is that id
    alone. Every partition packs its own documents and leaves at most one
    sequence unfilled, so nothing is shuffled. ``sequence_id`` and ``step``
    are unique across partitions. Repeated rows are packed as separate
    documents; an empty table gives an empty result; only ``doc_id`` and
    ``text`` are read.
    """
    encoder = encoder_for(docs.sparkSession, tokenizer_file, tokenizer_dir)
    end = end_id.to_bytes(WIDTH, "little")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer, encode = TierPacker(), encoder().encode
        first = TaskContext.get().partitionId() << 40
        sequences = tokens = 0

        def table(windows: list[list[Piece]]) -> pd.DataFrame:
            nonlocal sequences, tokens
            rows = []
            # Window lengths divide the step, so longest first fills steps exactly.
            for window in sorted(windows, key=lambda w: -sum(map(len, w))):
                offset = 0
                for p in window:
                    rows.append((p.doc_id, p.start, len(p), p.ids, p.total, first + sequences, offset,
                                 first + tokens // step_tokens))
                    offset += len(p)
                sequences += 1
                tokens += offset
            return pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens",
                                               "sequence_id", "offset", "step"])

        for batch in batches:
            for at in range(0, len(batch), 1000):
                windows: list[list[Piece]] = []
                part = batch.iloc[at:at + 1000]
                for doc_id, ids in zip(part["doc_id"], encode([t or "" for t in part["text"]])):
                    ids += end
                    windows += packer.add(Piece(doc_id, 0, len(ids) // WIDTH, ids))
                yield table(windows + list(packer.pack()))
        yield table(list(packer.pack(last=True)))

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInPandas(
        pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, step long")


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The packing plan of the corpus, with a checksum of each piece's ids."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "step")
