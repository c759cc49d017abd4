"""Fast token ids for running text: every distinct word is encoded once per worker."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
from pyspark.sql import SparkSession

from eventide.session import ship_package

# Both vocabularies split text between a word and the white space after it.
UNIT = re.compile(r"[ \n]*[^ \n]+|[ \n]+$")
OTHER_SPACE = re.compile(r"[^\S \n]")
# Both also split off marks that follow letters, as one piece (but not from an apostrophe on).
PLAIN_WORD = re.compile(r"([ \n]?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@]*)")
RUNS = ("  ", "\n\n", " \n", "\n ")  # of white space
CACHED_WORDS = 600_000
SLICE_CHARS = 1_000_000


def units(text: str) -> list[str]:
    """Words with the white space before them. Where that is one character each,
    cutting in front of it gives the same as the pattern, in much less time."""
    if "\0" in text or any(run in text for run in RUNS):
        return UNIT.findall(text)
    words = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
    return words if words[0] else words[1:]


class WordCache:
    """Encoded words of a worker. When it is full, words that were not used
    since half of it was filled are dropped; frequent ones stay."""

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], limit: int = CACHED_WORDS):
        self.encode_words, self.limit = encode_words, limit
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """The joined ids of each text's words; new words are encoded together."""
        if len(self.recent) > self.limit // 2:
            self.older, self.recent = self.recent, {}
        missing = set(filterfalse(self.recent.__contains__, chain.from_iterable(texts)))
        known = missing & self.older.keys()
        self.recent.update((w, self.older[w]) for w in known)
        new = list(missing - known)
        self.recent.update(zip(new, self.encode_words(new)))
        return [b"".join(map(self.recent.__getitem__, words)) for words in texts]


class WordEncoder:
    """Ids as little-endian 32-bit bytes, equal to encoding each whole text."""

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the cores with tasks
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.words = WordCache(self._word_ids, 2 * CACHED_WORDS)
        self.merge = self.tokenizer.model.tokenize
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.marks = lru_cache(maxsize=10_000)(self._piece_ids)
        # Ids and spelling that white space before letters turns into.
        self.starts = {"": (b"", ""), " ": (b"", self._spelling(" a")[:-1]), "\n": (self._ids(["\n"])[0], "")}
        self.lowers = self._spelling("A") == "a"
        self.letters = {c: self._spelling(chr(c)) for c in range(ord("À"), ord("ÿ") + 1)}

    def _spelling(self, piece: str) -> str:
        """A piece of text in the characters that the vocabulary is written in."""
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(piece) if normalizer else piece
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]

    def _piece_ids(self, piece: str) -> bytes:
        return b"".join([self.id_bytes[t.id] for t in self.merge(piece)])

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word. Letters with marks after them, which most words are,
        go straight to the vocabulary's merges; that takes a third of the time."""
        found, others = [], []
        known: dict[str, bytes] = {}  # many words differ in their marks only
        for word in words:
            if plain := PLAIN_WORD.fullmatch(word):
                space, letters, marks = plain.groups()
                if self.lowers:
                    letters = letters.lower()
                if not letters.isascii():
                    letters = letters.translate(self.letters)
                before, start = self.starts[space]
                piece = start + letters
                if piece not in known:
                    known[piece] = self._piece_ids(piece)
                found.append(before + known[piece] + (self.marks(marks) if marks else b""))
            else:
                others.append(len(found))
                found.append(b"")
        for at, ids in zip(others, self._ids([words[at] for at in others])):
            found[at] = ids
        return found

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(f.ids, "<u4").tobytes() for k in range(0, len(texts), 1000)
                for f in self.tokenizer.encode_batch_fast(texts[k:k + 1000], add_special_tokens=False)]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text in order; about SLICE_CHARS characters are cut into words at a time."""
        for part in slices(texts):
            joining = [bool(OTHER_SPACE.search(t)) for t in part]  # rare white space may join across words
            ids = self.words.encode([[] if j else units(t) for t, j in zip(part, joining)])
            yield from (self._ids([t])[0] if j else i for t, j, i in zip(part, joining, ids))


def slices(texts: list[str], chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts in order, a few at a time: about ``chars`` characters or one longer text."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


@lru_cache(maxsize=2)
def _encoder(model: str) -> WordEncoder:
    return WordEncoder(model)


def encoder_for(spark: SparkSession, file: str, folder: str | None = None):
    """A function for use in tasks that returns the worker's encoder.

    ``file`` lies in ``folder``, by default the one TOKENIZER_DIR names. The
    driver reads it once and sends it to the executors (a few megabytes)."""
    ship_package(spark)
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as source:
        model = spark.sparkContext.broadcast(source.read())
    return lambda: _encoder(model.value)
