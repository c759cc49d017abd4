"""Removal of repeated strings against a count of every window."""

import random
from collections import Counter

import numpy as np
import pytest

from eventide.llm.substrings import deep_shallow, remove_repeats, trie_order


def test_orders_match_sorted():
    rng = random.Random(2)
    texts = [bytes(rng.choice(b"ab") for _ in range(12)) for _ in range(300)] + [b"a" * 12] * 5
    assert [texts[i] for i in trie_order(list(range(len(texts))), texts)] == sorted(texts)
    letters = np.array([[int.from_bytes(t[:8], "big")] for t in texts], np.uint64)
    assert [texts[i] for i in deep_shallow(letters, texts)] == sorted(texts)


def brute_force(rows):
    """What is left of each row by a count of all 200-byte windows."""
    raw = [(t or "").encode() for _, t, *_ in rows]
    count = Counter(r[i:i + 200] for r in raw for i in range(len(r) - 199))
    want = []
    for (d, *_), r in zip(rows, raw):
        gone = np.zeros(len(r) + 1, bool)
        for i in range(len(r) - 199):
            if count[r[i:i + 200]] > 1:
                gone[i:i + 200] = True
        want.append((d, len(r), int(gone.sum()), int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum()),
                     bytes(b for b, g in zip(r, gone) if not g)))
    return sorted(want)


@pytest.mark.parametrize("task_rows", [5000, 6, 1])
def test_matches_every_window(spark, task_rows):
    rng = random.Random(7)

    def noise(n):
        return "".join(rng.choice("abcdefgé \n") for _ in range(n))

    passage = noise(420)  # invented text that recurs in pieces of many lengths
    texts = [None, "", "short", noise(900), "z" * 1500, "And " * 200, noise(90) + "And " * 130]
    for k in range(24):
        a, b = sorted(rng.sample(range(420), 2))
        texts.append(noise(rng.randrange(200)) + passage[a:b] + noise(rng.randrange(200)) + (passage[:230 - k] if k % 3 == 0 else ""))
    texts += [texts[3], passage + passage[:250]]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (4, texts[9], "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, id string")
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(df, task_rows=task_rows).collect()]
    assert sorted(got) == brute_force(rows)
    assert remove_repeats(df.limit(0)).count() == 0


def test_short_texts_with_a_long_rule(spark):
    rng = random.Random(3)

    def noise(n):
        return "".join(rng.choice("abcdefgh \n") for _ in range(n))

    # Invented texts: a rule of one character repeats 64-byte runs, but seldom a whole 200-byte string.
    texts = [noise(a) + c * n + noise(b) for c in "~E8!" for n in (65, 130, 190, 210) for a, b in ((5, 9), (12, 3), (60, 70), (0, 14))]
    texts += [texts[1] + "x", "y" + texts[5], (noise(30) + "-" * 70) * 3]
    rows = list(enumerate(texts))
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == brute_force(rows)
