"""The suffix tree's scores: exact base counts, proper probabilities, held-out gain."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from eventide.llm.suffix_tree import ALPHABET, contexts, score_texts, symbols, tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_contexts():
    assert contexts(np.array([5, 6, 7])).tolist() == [0, 5, 5 * ALPHABET + 6]


def plain_scores(texts, learned, frequent, least_count, least_gain, prior):
    """Log10 probability of the symbols of every text, by a tree of plain dictionaries."""
    runs = [[0, 0, *symbols(*tokens(t), frequent).tolist()] for t in texts]
    after = {k: defaultdict(Counter) for k in (0, 1, 2)}
    for run, known in zip(runs, learned):
        for i in range(2, len(run)) if known else ():
            for k in after:
                after[k][tuple(run[i - k:i])][run[i]] += 1
    kept = {}

    def share(context, symbol):
        if not context:
            return (after[0][()][symbol] + 1) / (sum(after[0][()].values()) + ALPHABET)
        shorter = share(context[1:], symbol)
        return smoothed(context, symbol, shorter) if context in kept else shorter

    def smoothed(context, symbol, shorter):
        seen = after[len(context)][context]
        return (seen[symbol] + prior * shorter) / (sum(seen.values()) + prior)

    for k in (1, 2):
        for context, seen in list(after[k].items()):
            gain = sum(n * math.log(smoothed(context, s, share(context[1:], s)) / share(context[1:], s)) for s, n in seen.items())
            if gain >= least_gain and (k == 1 or sum(seen.values()) >= least_count):
                kept[context] = gain
    return [sum(math.log10(share(tuple(run[i - 2:i]), run[i])) for i in range(2, len(run))) for run in runs], kept


def test_tree_grows_and_prunes_like_a_plain_one(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(300):  # invented texts: two words decide the next one, now and then
        run = ["a", "b"]
        while len(run) < 30:
            run.append(rng.choice("abcd") if rng.random() < 0.3 else "abcd"[("abcd".index(run[-1]) * 2 + "abcd".index(run[-2])) % 4])
        texts.append(" ".join(run))
    texts += [None, ""]
    learned = [zlib.crc32(str(i).encode()) % 7 != 2 for i in range(len(texts))]
    frequent = np.unique(tokens("a b c d")[0][:-1])
    want, kept = plain_scores(texts, learned, frequent, 20, 10.0, 5.0)
    assert any(len(c) == 2 for c in kept) and len(kept) < 25
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_texts(docs, 20, 10.0, 5.0, rows_per_block=40).collect()}
    assert all(math.isclose(got[i], w, abs_tol=1e-6) for i, w in enumerate(want))


def test_scores_match_counts_and_beat_them(spark):
    rng = random.Random(4)
    nouns = {c: [f"{c}{rng.randrange(10**4)}{c}" for _ in range(200)] for c in "xy"}
    rows = []
    for i in range(700):  # invented texts: the word before tells the kind of the next
        rows.append((i, " ".join(f"{'The' if (c := rng.choice('xy')) == 'x' else 'of'} {rng.choice(nouns[c])}" for _ in range(40)), "s"))
    rows += [(900, None, "s"), (901, "", None), (902, " \n", "s"), (903, "É new", "s"), (3, rows[3][1], "s")]
    words = {i: [w.lower() if w.isascii() else w for w in WORD.findall(t or "")] + [None] for i, t, _ in rows}
    train = Counter(w for i, _, _ in rows if zlib.crc32(str(i).encode()) % 7 != 2 for w in words[i])
    n, v = sum(train.values()), len(train)
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string, block string"), rows_per_block=100).collect()
    assert len(got) == len(rows)
    for r in got:
        w = words[r.doc_id]
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(x in train for x in w), n)
        assert math.isclose(r.base_score, sum(math.log10((train[x] + 1) / (n + v + 1)) for x in w), abs_tol=1e-6)
        assert r.score < 0
    apart = [r for r in got if r.held_out and r.n_tokens > 9]
    assert sum(r.score for r in apart) > 0.9 * sum(r.base_score for r in apart)
    assert score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
