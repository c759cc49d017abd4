"""SentencePiece ids of whole texts, and texts from ids, by vectorised merges.

Only the vocabulary is read through the sentencepiece library. Texts are cut
into words that no piece crosses; each worker merges the words it has not met
yet together, in rounds over flat arrays (see ``merges``), and keeps them.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.llm.merges import MergeTable
from eventide.llm.tokens import WordCache, slices
from eventide.session import ship_package

SPACE = "▁"  # stands for a blank in pieces
WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")  # no piece crosses words
MERGED_WORDS = 16_000    # words merged together; their arrays fit the processor's cache
CACHED_WORDS = 200_000

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


@dataclass(frozen=True)
class PieceVocabulary:
    """A byte-pair model with byte fallback, as arrays that can be sent to tasks."""

    merges: MergeTable
    symbol_ids: np.ndarray   # id of each symbol, -1 for one without a piece
    chars: np.ndarray        # code points that occur in pieces, ascending
    char_symbols: np.ndarray
    byte_ids: np.ndarray
    surfaces: list[bytes]    # what each id stands for in a text
    literal: frozenset[int]  # ids that never stand for the blank put in front
    bos: int
    eos: int

    @classmethod
    def load(cls, path: str) -> PieceVocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i)}
        as_byte = {i: int(model.id_to_piece(i)[3:-1], 16) for i in ids if model.is_byte(i)}
        pieces = {model.id_to_piece(i): i for i in ids if i not in special and i not in as_byte}
        if len(as_byte) < 256 or any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in pieces):
            raise ValueError("needs a model with byte fallback whose pieces do not cross words")
        if model.normalize("  a\tﬁ ") != f"{SPACE * 3}a\tﬁ{SPACE}":
            raise ValueError("needs a model that only marks blanks and adds one in front")

        made = sorted((p for p in pieces if len(p) > 1), key=lambda p: (-model.get_score(pieces[p]), pieces[p]))
        chars = sorted(set("".join(pieces)))
        symbols = {p: n for n, p in enumerate(made + chars)}
        pairs = [(symbols[p[:k]], symbols[p[k:]], n) for n, p in enumerate(made)
                 for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols]
        left, right, rank = np.array(pairs, np.int64).reshape(-1, 3).T
        surfaces = [b"" if i in special else bytes([as_byte[i]]) if i in as_byte
                    else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        surfaces[model.unk_id()] = " ⁇ ".encode()
        return cls(MergeTable.of(len(symbols) + 1, left, right, rank),
                   np.array([pieces.get(p, -1) for p in symbols] + [-1]),
                   np.array([ord(c) for c in chars]), np.arange(len(made), len(symbols)),
                   np.array(sorted(as_byte, key=as_byte.get)), surfaces, frozenset(as_byte) | {model.unk_id()},
                   model.bos_id(), model.eos_id())

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit bytes."""
        return [ids for k in range(0, len(words), MERGED_WORDS) for ids in self._encode(words[k:k + MERGED_WORDS])]

    def _encode(self, words: list[str]) -> list[bytes]:
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        place = np.minimum(np.searchsorted(self.chars, points), len(self.chars) - 1)
        symbols = np.where(self.chars[place] == points, self.char_symbols[place], len(self.symbol_ids) - 1)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        merged = self.merges.merge(symbols, starts)
        kept = np.flatnonzero(merged >= 0)
        ids = self.symbol_ids[merged[kept]]
        spans = np.ones(len(kept), np.int64)
        if (unknown := np.flatnonzero(ids < 0)).size:  # their UTF-8 bytes have ids of their own
            raw = [chr(c).encode() for c in points[kept[unknown]]]
            spans[unknown] = [len(b) for b in raw]
            ids = np.repeat(ids, spans)
            ids[ids < 0] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        ends = np.append(0, np.cumsum(spans))
        cuts = (4 * ends[np.searchsorted(kept, np.append(starts, len(points)))]).tolist()
        flat = ids.astype("<u4").tobytes()
        return [flat[a:b] for a, b in zip(cuts, cuts[1:])]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian 32-bit ids, without the blank put in front.

        Bytes that are not UTF-8 become replacement characters. Ids for begin
        and end are expected at the ends only."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        raw = b"".join(map(self.surfaces.__getitem__, numbers))
        first = next((i for i in numbers if self.surfaces[i]), None)
        return (raw if first in self.literal else raw.removeprefix(b" ")).decode("utf-8", "each_byte")


def load_vocabulary(file: str, folder: str | None = None) -> PieceVocabulary:
    """``file`` lies in ``folder``, by default the one TOKENIZER_DIR names."""
    return PieceVocabulary.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], file))


def encode_batches(batches: Iterator[pd.DataFrame], vocabulary: PieceVocabulary) -> Iterator[pd.DataFrame]:
    """Ids of each text, a slice of a batch at a time, so that a worker never holds those of a whole batch."""
    cache = WordCache(vocabulary.encode_words, CACHED_WORDS)
    begin, end = (i.to_bytes(4, "little") for i in (vocabulary.bos, vocabulary.eos))
    for batch in batches:
        done = 0
        for part in slices([t or "" for t in batch["text"]]):
            words = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in part]
            yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[done:done + len(part)],
                                "ids": [begin + ids + end for ids in cache.encode(words)]})
            done += len(part)


def encode_texts(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32-bit binary) of every text.

    Ids begin and end with those for begin and end; a null or empty text has
    no others. Each row is encoded by itself, so repeated rows and null ids
    stay as they are. Only ``doc_id`` and ``text`` are read.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return encode_batches(batches, sent.value)

    return docs.select("doc_id", "text").mapInPandas(encode, f"doc_id {dict(docs.dtypes)['doc_id']}, ids binary")


def decode_texts(encoded: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text that ``ids`` stand for, null for null."""
    ship_package(encoded.sparkSession)
    sent = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(sent.value.decode, na_action="ignore")

    return encoded.withColumn("decoded", decode("ids"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Size and checksums of every document's ids and of the text they decode to."""
    vocabulary = load_vocabulary("piece_bpe_32k.model")
    encoded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
    return decode_texts(encoded, vocabulary).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
