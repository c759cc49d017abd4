"""Near duplicates and benchmark passages against brute force."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from eventide.llm.decontaminate import benchmark_coverage
from eventide.llm.graph import components
from eventide.llm.near import in_blocks, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    w = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def reach(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


@pytest.fixture(scope="module")
def texts():
    # Invented words: one original with many edited copies, so that similarities spread around the threshold.
    rng = random.Random(1)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    out = [None, "", " \n", "one two", "ONE two", "É a b c d e", "é a b c d e", "x " * 50]
    for k in range(70):
        copy = [w if rng.random() > (k % 12) / 120 else f"e{rng.randrange(9999)}" for w in base]
        out.append(" ".join(copy))
    out += [out[20], " ".join(base[60:] + base[:60])] + [" ".join(f"u{k}x{i}" for i in range(30)) for k in range(30)]
    return out


@pytest.mark.parametrize("block", [512, 16])
def test_components_match_all_pairs(spark, texts, block):
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = reach(range(len(texts)), links)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    got = near_duplicates(df, 85, block=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), want[i]) for i, s in enumerate(sets)}
    assert len(got) == len(texts)


def test_buckets_stay_small_for_a_large_group(spark):
    rows = spark.range(2000).select("id", F.lit(1).alias("key"), F.lit(2000).alias("n"))
    dealt = in_blocks(rows, "key", "n", 20, 1000)
    sizes = [r["count"] for r in dealt.groupBy("bucket").count().collect()]
    assert sum(sizes) == 2000 * 100  # each row meets all blocks
    assert max(sizes) < 3000


def test_empty_table_and_chain(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    got = {r.id: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 95: 90, 100: 90}


def test_passages_are_found_whole_and_reordered(spark):
    item = [f"w{i}" for i in range(40)]
    moved = " ".join(item[20:] + ["gap"] + item[:20]).upper()
    filler = " ".join(f"f{i}" for i in range(300))
    rows = [(0, f"{filler} {' '.join(item)} {filler}"), (1, f"{filler}\n{moved}"), (2, filler), (3, None), (4, ""),
            (5, f"{filler} {' '.join(item[:10])} {filler}"), (6, " ".join(item[:6] * 9)), (2, filler)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string")
    tests = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None), (10, "a b c d e f g")], "item_id long, text string")
    want = {0: (7, 1.0), 1: (7, 1.0), 2: (None, 0.0), 3: (None, 0.0), 4: (None, 0.0), 5: (7, 0.25), 6: (7, 0.15)}
    for size in (20_000, 1):
        got = {r.doc_id: (r.item_id, round(r.coverage, 3)) for r in benchmark_coverage(docs, tests, block_items=size).collect()}
        assert got == want
    assert benchmark_coverage(docs, tests.limit(0)).where("coverage > 0").count() == 0
    assert benchmark_coverage(docs.limit(0), tests).count() == 0
