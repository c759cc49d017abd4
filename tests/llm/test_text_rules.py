"""Quality rules, line de-duplication, URL filters and shards against plain Python."""

import re
import zlib
from collections import Counter, defaultdict

import pytest

from eventide.llm.lines import drop_common_lines
from eventide.llm.quality import judge_quality
from eventide.llm.shards import assign_shards
from eventide.llm.urls import GlobSet, judge_urls, split_url

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, keys string, size string"
CLEAN = "The end of the road is near and the birds sing to the trees in spring. "
# Invented rows, odd on purpose: null, empty, repeated, long, mixed white space.
TEXTS = [None, "", " \t\n", CLEAN, CLEAN * 30, "a b c d e f g h i a b c d e f g h j " * 3,
         "A B C D E F G H A B C D E F G H", "## $$ && ## | " * 20, "É" * 45 + "\n" + "é" * 45,
         "x\r\n x \n\n\ny", "one two three four five six seven eight nine one two three four five six seven eight nine"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "k", "s") for i, t in enumerate(TEXTS)] + [(3, CLEAN, "en", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_and_verdict(docs):
    got = judge_quality(docs).collect()
    assert len(got) == len(TEXTS) + 1
    for r in got:
        want = counts(TEXTS[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
    assert judge_quality(docs.limit(0)).count() == 0


def test_quality_rejects_symbol_soup(spark):
    clean = " ".join(f"the house{i} of and garden{i} is" for i in range(20))
    soup = " ".join(f"##{i}$$ ab&&&" for i in range(40))
    df = spark.createDataFrame([(i, clean, "en") for i in range(9)] + [(9, soup, "en")], "doc_id long, text string, lang string")
    assert {r.doc_id for r in judge_quality(df).collect() if r.kept} == set(range(9))


def test_lines_match_brute_force(spark):
    shared = ["Shared LINE with more than forty characters in it " + c for c in "ab"] + ["É" * 41, "é" * 41]
    rows = [(i, "\n".join([f"own line of document {i} with quite some characters", " " + shared[i % 4].upper() if i % 4 < 2 else shared[i % 4],
                           shared[0] + "\t", "short"]), "n") for i in range(24)] + [(50, None, "n"), (51, "", "n"), (52, "\n\n", None)]
    holders = defaultdict(set)

    def key(x):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in x.strip("\x20\t\n\x0b\x0c\r"))

    for d, t, _ in rows:
        for x in (t or "").split("\n"):
            if len(key(x)) >= 40:
                holders[key(x)].add(d)
    df = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    got = {r.doc_id: r for r in drop_common_lines(df).collect()}
    assert len(got) == len(rows)
    for d, t, _ in rows:
        lines = (t or "").split("\n")
        left = [x for x in lines if len(holders[key(x)]) < 5 or max(holders[key(x)]) == d]
        assert (got[d].text, got[d].n_lines, got[d].n_dropped) == ("\n".join(left), len(lines), len(lines) - len(left))
    assert drop_common_lines(df.limit(0)).count() == 0


def test_globs_and_site_rules(spark):
    globs = ["a*c", "a**c", "*.x/**", "", "abc" * 40, "**b"]
    texts = ["", "ac", "abc", "a/c", "q.x/", "q/.x/", "abc" * 40, "é.x/ü", "b"]
    want = [[bool(re.fullmatch(re.escape(g).replace(r"\*\*", "(?s:.*)").replace(r"\*", "[^/]*"), t)) for g in globs] for t in texts]
    assert GlobSet.of(globs).matches(texts).tolist() == want
    assert split_url("HTTPS://A.Net?x/y") == ("a.net", "") and split_url("http://É.Net/P?q#f") == ("É.net", "/P")
    rows = {"http://a.net/x": ("net/", "block"), "http://www.example.net/en/1": ("example.net/en/", "allow"),
            "http://notnet/x": (None, "allow"), "http://x.com/a.net/": (None, "allow"), None: (None, "allow"), "a.net/": (None, "allow"),
            "http://example.com/de/": ("example.com/de/", "block"), "http://a.org/fr/?x": ("org/fr/", "allow"),
            "http://adult-x.com/": (None, "block")}
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(rows)], "page_id long, url string, host string")
    assert {r.page_id: (r.rule, r.verdict) for r in judge_urls(df).collect()} == dict(enumerate(rows.values()))
    assert judge_urls(df.limit(0)).count() == 0


def test_shards_are_balanced_and_gapless(spark, docs):
    rows = [(i, "t" * (i * 37 % 1000) + str(i // 2), "s") for i in range(4000)] + [(9000 + i, "copy " * 9, "s") for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = assign_shards(df, rows_per_cell=500).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in got} == {(d, len(t.encode()) + 1, zlib.crc32(t.encode())) for d, t, _ in rows}
    load, slots = Counter(), defaultdict(list)
    for r in got:
        load[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert max(load.values()) - min(load.values()) < 0.01 * sum(load.values()) and len(load) == 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in got if r.doc_id >= 9000}) == 1
    odd = assign_shards(docs).collect()
    assert len(odd) == len(TEXTS) + 1 and min(r["size"] for r in odd) == 1
    assert assign_shards(docs.limit(0)).count() == 0
