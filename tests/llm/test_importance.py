"""Weights, noise and draw against a version that counts every run of every text."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from eventide.llm.importance import resample, weigh_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def runs(text):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, least):
    found = [(i, *runs(t)) for i, t in docs]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for text in target for b in runs(text)[1])
    size, wanted = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (size + 10000) / ((s[b] + 1) * (wanted + 10000)))) for b in range(10000)]
    rows = []
    for i, n, f in found:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows.append((i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: n + 1 for n, r in enumerate(able[:percent * len(able) // 100])}
    return {r[0]: (*r[1:], ranks.get(r[0])) for r in rows}


def test_weights_and_draw_equal_brute_force(spark):
    draw = random.Random(8)
    lines = ["Same line, again and again", "x", "", " - ", "über Nacht 12", "one two", "A b C d E"]
    texts = ["\n".join(draw.choices(lines, k=draw.randint(0, 9))) for _ in range(120)]
    texts += [None, "", "\n\n", "a\nb\nc\nd", "a b\nc\n\n!\nd e f g h\ni", "word " * 3000, "éa\x7fb\r\nc", texts[0], texts[0]]
    docs, target = list(enumerate(texts)), ["one two x", None, "Nacht 12\nsame line"]
    table = spark.createDataFrame([(i, t, 1, "k") for i, t in docs], "doc_id long, text string, row int, key string").repartition(5)
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r["rank"])
           for r in resample(weigh_documents(table, aims), percent=40, least_words=5).collect()}
    assert got == expected(docs, target, 40, 5)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b"), (None, None), (None, None)], "doc_id long, text string")
    assert resample(weigh_documents(none, one)).count() == 0
    rows = resample(weigh_documents(one, none), least_words=0, percent=100).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3]
