"""Piece ids and decoded texts equal those of the sentencepiece library."""

import os
import random

import numpy as np
import pandas as pd
import pytest

from eventide.llm.merges import MergeTable
from eventide.llm.pieces import decode_texts, encode_batches, encode_texts, load_vocabulary

MODEL = "piece_bpe_32k.model"
# Made-up texts: blanks, bytes without a piece, marks of the model itself, long runs.
ODD = ["", " ", "  a ", "a\n\n b\r\n", "\x00x", "▁▁ ▁", "<s> </s><unk> <0x41>", "梦见 und über 😀é", "the" * 900, "a" * 3001, "⁇ x"]
SNIPPETS = ["a", "b", "aa", "the", "re", "he", "er", " ", "  ", "\n", "梦", "ü", "😀", "é", "ing", "th", "=", "==", "---", "0", "1"]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(MODEL)


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def single_merges(word, ranks):
    """One merge at a time: the least rank, then the leftmost."""
    parts = list(word)
    while (found := min(((ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks), default=None)):
        parts[found[1]:found[1] + 2] = [parts[found[1]] + parts[found[1] + 1]]
    return parts


def test_rounds_equal_single_merges_for_any_ranks():
    draw = random.Random(5)
    for _ in range(80):  # a longer string may rank before its parts, which no trained vocabulary does
        made = list({"".join(draw.choices("abc", k=draw.randint(2, 5))) for _ in range(14)})
        names = [*made, "a", "b", "c"]
        number = {name: n for n, name in enumerate(names)}
        pairs = [(number[m[:k]], number[m[k:]], n) for n, m in enumerate(made)
                 for k in range(1, len(m)) if m[:k] in number and m[k:] in number]
        table = MergeTable.of(len(names), *np.array(pairs, np.int64).reshape(-1, 3).T)
        words = ["".join(draw.choices("abc", k=draw.randint(1, 14))) for _ in range(30)]
        starts = np.cumsum([0, *map(len, words[:-1])])
        out = table.merge(np.array([number[c] for c in "".join(words)]), starts)
        for word, at in zip(words, starts):
            assert [names[s] for s in out[at:at + len(word)] if s >= 0] == single_merges(word, {m: n for n, m in enumerate(made)})


def test_ids_and_texts_equal_the_library(spark, vocabulary, library):
    draw = random.Random(3)
    texts = ODD + ["".join(draw.choices(SNIPPETS, k=draw.randint(0, 80))) for _ in range(400)] + [None, "twice", "twice"]
    docs = spark.createDataFrame([(n if n % 7 else None, t, "other") for n, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = decode_texts(encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    got = sorted((-1 if r.doc_id is None else r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), r.decoded) for r in rows)
    wanted = [library.encode(t or "", add_bos=True, add_eos=True) for t in texts]
    assert got == sorted((n if n % 7 else -1, tuple(ids), library.decode(ids)) for n, ids in enumerate(wanted))


def test_a_large_batch_is_returned_in_parts(vocabulary, library):
    texts = [f"{n} and on " * 60_000 for n in range(4)]
    parts = list(encode_batches(iter([pd.DataFrame({"doc_id": range(4), "text": texts})]), vocabulary))
    assert [list(p["doc_id"]) for p in parts] == [[0], [1], [2], [3]]
    for text, part in zip(texts, parts):
        assert np.frombuffer(part["ids"].iloc[0], "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)


def test_any_ids_decode_as_in_the_library(vocabulary, library):
    draw = random.Random(4)
    for _ in range(2000):
        ids = [1, *(draw.choice((0, draw.randrange(3, 259), draw.randrange(259, 32000))) for _ in range(draw.randint(0, 9))), 2]
        assert vocabulary.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def test_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_texts(encode_texts(docs, vocabulary), vocabulary).count() == 0
