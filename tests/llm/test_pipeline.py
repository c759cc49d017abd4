"""Every stage of the corpus pipeline on documents made up for the test, odd rows included."""

import random

import pytest
from eventide.llm.decontaminate import benchmark_coverage

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=120):
    draw = random.Random(seed)
    words = "the of and to in is that for it was on are as with his they at be this from river stone winter garden letter".split()
    lines = [" ".join(draw.choices(words, k=10)) + "." for _ in range(n // 10)]
    return "\n".join(lines)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    passage = prose(1000, 60).replace("\n", " ")
    good = {i: prose(i) for i in range(12)}
    rows = [(i, t, "en", "web", len(t)) for i, t in good.items()]
    rows += [(None, prose(50), "en", "web", 1), (3, prose(51), "en", "web", 1),       # no id, an id used twice
             (20, good[0], "en", "web", 1), (0, good[0], "en", "web", 1),             # a copy and a repeated row
             (None, prose(52) + "\n" + passage, "en", "web", 1),                      # a leak without id
             (30, None, "en", None, None), (31, "", None, "web", 0), (32, "## $$ " * 40, "en", "web", 1)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).coalesce(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, good, passage


def test_items_in_several_blocks_judge_each_row(spark, stored):
    folder, _, passage = stored
    items = spark.createDataFrame([(1, passage), (2, prose(77)), (3, prose(78))], "item_id long, text string")
    docs = spark.createDataFrame([(None, passage), (None, prose(5)), (7, prose(77)), (7, prose(5)), (7, None)], "doc_id long, text string")
    whole, cut = (sorted(map(str, benchmark_coverage(docs, items, block_items=n).collect())) for n in (100, 1))
    assert len(cut) == 5 and whole == cut
