"""Packing and token files: exact round trips against plain encoding."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm.packing import pack_documents
from eventide.llm.token_files import Grammar, read_token_files, sorted_pairs, write_token_files
from eventide.llm.tokens import UNIT, WordEncoder, units

# Invented rows, odd on purpose.
TEXTS = [None, "", " ", "\n\n", "word", "  two  spaces\n\n and lines \n", "tab\there  \n\nthere", "Ärger über ΣΑΣ İstanbul é é",
         "it's <|endoftext|>mid <|startoftext|> text", "a" * 5000, "The end of the road. " * 3000, "\x1c sep \x85 next"]


def model(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_like_whole_texts(name):
    with open(model(name), encoding="utf-8") as source:
        encoder = WordEncoder(source.read())
    whole = Tokenizer.from_file(model(name))
    for text in TEXTS[1:]:
        want = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(b"".join(encoder.encode([text])), "<u4").tolist() == want, text[:40]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_plain_words_need_only_the_merges(name):
    letters = [chr(c) for c in range(ord("A"), 256) if chr(c).isalpha() and chr(c) not in "ªµº"]
    marks = [chr(c) for c in range(33, 65) if not chr(c).isdigit() and chr(c) != "'"]
    words = [f"{space}{a}{b}word{mark}" for space in ("", " ", "\n") for a, b, mark in
             zip(letters, letters[::-1], ["", "".join(marks), "...", *marks] * 9)]  # made-up words
    want = [f.ids for f in Tokenizer.from_file(model(name)).encode_batch(words, add_special_tokens=False)]
    with open(model(name), encoding="utf-8") as source:
        encoder = WordEncoder(source.read())
    encoder._ids = lambda texts: [pytest.fail(f"encoded as a whole: {t!r}") for t in texts]
    assert [np.frombuffer(i, "<u4").tolist() for i in encoder.encode(words)] == want


@pytest.mark.parametrize("text", ["a b\nc", " a b", "\na", "a ", "a\n", "a  b", "a \nb", "a\n\nb", "a\0 b", "", " "])
def test_words_are_cut_like_the_pattern(text):
    assert units(text) == UNIT.findall(text)


@pytest.mark.parametrize("symbols", [300, 2**31])
def test_pairs_are_sorted_with_their_places(symbols):
    seq = np.random.default_rng(5).choice([0, 7, symbols - 1], 500).astype(np.uint64)
    ordered, place = sorted_pairs(seq, symbols)
    assert sorted(place.tolist()) == list(range(499)) and (ordered[1:] >= ordered[:-1]).all()
    pairs = list(zip(seq[place].tolist(), seq[place + 1].tolist()))
    assert pairs == sorted(pairs) and len(set(ordered.tolist())) == len(set(pairs))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s") for i, t in enumerate(TEXTS * 3)] + [(7, "again", None), (7, "again", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string")


def test_packing_holds_every_id_once(docs):
    whole = Tokenizer.from_file(model("byte_bpe_50k.json"))
    pieces = pack_documents(docs.where("doc_id <> 7").repartition(3)).collect()
    by_doc, by_seq = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_seq[p.sequence_id].append(p)
        assert len(p.ids) == 4 * p.length > 0
    for d in set(range(len(TEXTS) * 3)) - {7}:
        parts = sorted(by_doc[d], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
        assert ids == whole.encode(TEXTS[d % len(TEXTS)] or "", add_special_tokens=False).ids + [0]
        assert [p.start for p in parts] == np.cumsum([0] + [p.length for p in parts])[:-1].tolist()
        assert {p.doc_tokens for p in parts} == {len(ids)}
    unfilled = 0
    for seq in by_seq.values():
        seq.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in seq])
        assert [p.offset for p in seq] == [0, *ends[:-1]] and ends[-1] <= 1024
        unfilled += ends[-1] not in (1024, 512, 256, 128)
    assert unfilled <= 3
    assert pack_documents(docs.limit(0)).count() == 0


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(3)
    for ids in (np.empty(0, np.int64), np.zeros(1000, np.int64), rng.integers(0, 5, 4000), rng.integers(0, 70000, 3000), np.array([9])):
        g = Grammar.of(ids)
        assert g.decode().tolist() == ids.tolist()
        for start, stop in rng.integers(0, len(ids) + 1, (20, 2)):
            assert g.decode(int(start), int(stop)).tolist() == ids[start:stop].tolist()
    assert len(Grammar.of(rng.integers(0, 5, 4000)).symbols) < 2500


def test_token_files_round_trip(spark, docs, tmp_path):
    whole = Tokenizer.from_file(model("word_bpe_49k.json"))
    write_token_files(docs, str(tmp_path / "t"), block_tokens=2000)
    got = sorted(read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted(r.doc_id for r in docs.collect())
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    for r in got:
        texts = [TEXTS[r.doc_id % len(TEXTS)], "again"] if r.doc_id == 7 else [TEXTS[r.doc_id % len(TEXTS)]]
        assert np.frombuffer(r.ids, "<u4").tolist() in [whole.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    write_token_files(docs.limit(0), str(tmp_path / "e"))
    assert read_token_files(spark, str(tmp_path / "e")).count() == 0
