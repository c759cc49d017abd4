"""Quality rules: does a text look like the language it should be in?

Each document becomes two small histograms: its characters by class, and its
words by common function word. The corpus-wide histogram of each language is
the reference; a document whose Jensen-Shannon distance to every reference is
large is noise: tables, symbol soup, shouting, word salad. All steps are
DataFrame functions; the text itself never leaves its scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventide.session import cut_lineage, use_utc

SPACE = r"[\x20\x09-\x0D]"

# Frequent function words of four languages.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is"],
    "de": ["der", "die", "und", "von", "zu", "mit"],
    "fr": ["le", "la", "les", "et", "des", "est"],
    "es": ["el", "los", "que", "y", "en", "del"],
}
VOCABULARY = sorted({word for words in COMMON_WORDS.values() for word in words})


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    for mark in "\t\n\x0b\x0c\r":  # plain replacing and splitting is faster than a pattern
        text = F.replace(text, F.lit(mark), F.lit(" "))
    return F.filter(F.split(text, " "), lambda w: w != "")


def repeated_words(words: Column, width: int) -> Column:
    """How many words lie in a window of ``width`` words that occurs twice or more."""
    def covered(starts: Column) -> Column:
        gaps = F.zip_with(F.slice(starts, 2, F.size(starts)), starts,
                          lambda b, a: F.when(b.isNull(), width).otherwise(F.least(b - a, F.lit(width))))
        return F.when(F.size(starts) == 0, 0).otherwise(F.aggregate(gaps, F.lit(0), lambda s, x: s + x))

    def repeats(hashes: Column) -> Column:
        # Equal windows become neighbours once sorted by (hash, position).
        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        both = let(ranked, lambda r: F.flatten(F.zip_with(
            F.slice(r, 1, F.size(r) - 1), F.slice(r, 2, F.size(r)),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))))
        return let(F.array_sort(F.array_distinct(both)), covered)

    def windows(h: Column) -> Column:
        return F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, width)]))

    hashes = let(F.transform(words, lambda w: F.xxhash64(w)), windows)
    found = let(F.slice(hashes, 1, F.size(words) - (width - 1)),
                lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(repeats(h)))
    return F.when(F.size(words) <= width, 0).otherwise(found).cast("long")


def word_histogram(words: Column) -> Column:
    """Occurrences of each common word (as written or capitalised), then of all other words."""
    common = F.filter(words, lambda w: w.isin(VOCABULARY + [v.capitalize() for v in VOCABULARY]))

    def occurrences(found: Column, word: str) -> Column:
        return F.size(F.filter(found, lambda x: (x == word) | (x == word.capitalize())))

    return let(common, lambda c: F.concat(
        F.array(*[occurrences(c, w) for w in VOCABULARY]),
        F.array(F.size(words) - F.size(c))))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of equal length."""
    def shares(h: Column) -> Column:
        return let(F.aggregate(h, F.lit(0.0), lambda s, x: s + x),
                   lambda t: F.transform(h, lambda x: x / F.greatest(t, F.lit(1e-9))))

    def term(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = let(F.struct(shares(p).alias("p"), shares(q).alias("q")),
                lambda s: F.zip_with(s["p"], s["q"], lambda a, b: (term(a, b) + term(b, a)) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x), F.lit(0.0)))


def text_features(docs: DataFrame, window: int = 8) -> DataFrame:
    """One row of counts and histograms per document; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    # inline() keeps the word list a stored column instead of a repeated split.
    split = docs.select("doc_id", F.col("lang").alias("lang"), text.alias("_text"),
                        F.inline(F.array(F.struct(words_of(text).alias("_words")))))
    with_word = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        "doc_id", "lang",
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words"), window).alias("n_repeat_words"),
        F.char_length("_text").alias("_chars"),
        F.char_length(F.regexp_replace("_text", "[^A-Z]+", "")).alias("_capitals"),
        word_histogram(F.col("_words")).alias("common"))
    # Character classes: white space, symbols, capitals, and all the rest.
    return counted.withColumn("chars", F.array(
        F.col("_chars") - F.col("word_chars"), F.col("n_symbols"), F.col("_capitals"),
        F.col("word_chars") - F.col("n_symbols") - F.col("_capitals"))).drop("_chars", "_capitals")


def language_references(features: DataFrame) -> DataFrame:
    """One row holding, per known language, the summed histograms of its documents."""
    def total(column: str, bins: int) -> Column:
        return F.array(*[F.sum(F.col(column)[i].cast("double") / F.col("n_words")) for i in range(bins)])

    sums = (features.where(F.col("lang").isin(list(COMMON_WORDS)) & (F.col("n_words") > 0))
            .groupBy("lang").agg(total("chars", 4).alias("chars"),
                                 total("common", len(VOCABULARY) + 1).alias("common")))
    return sums.agg(F.collect_list(F.struct("chars", "common")).alias("refs"))


def judge_quality(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30,
                  max_char_distance: float = 0.2, max_word_distance: float = 0.21,
                  word_guard: int = 150) -> DataFrame:
    """Counts and verdict for every document.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in repeated 8-word windows.
    ``kept``: not ``base_failed``, and the character histogram lies within
    ``max_char_distance`` of some language; texts of at least ``word_guard``
    words must also lie within ``max_word_distance`` by their common words
    (shorter ones hold too few to tell). Null and empty texts fail; rows that
    repeat are judged alike; an empty table gives an empty result. Only
    ``doc_id``, ``text`` and ``lang`` are read, so other columns may have any name.
    """
    use_utc(docs.sparkSession)
    features = cut_lineage(text_features(docs), "text-features")
    refs = language_references(features)  # one row: four languages at most

    def nearest(column: str) -> Column:
        found = F.array_min(F.transform("refs", lambda r: jensen_shannon(F.col(column), r[column])))
        return F.coalesce(found, F.lit(0.0))

    judged = (features.crossJoin(F.broadcast(refs))
              .withColumn("char_distance", nearest("chars"))
              .withColumn("word_distance", nearest("common"))
              .withColumn("base_failed", (F.col("n_words") < min_words)
                          | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))))
    alike = ((F.col("char_distance") <= max_char_distance)
             & ((F.col("n_words") < word_guard) | (F.col("word_distance") <= max_word_distance)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & alike).alias("kept"),
                         "char_distance", "word_distance")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document of the corpus."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
