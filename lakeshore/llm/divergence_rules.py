"""Quality rules that compare a document's histograms with those of its language.

Two histograms describe a document: its characters by class, and its words by
which of the language's most common words they are.  The references are the
same histograms over all documents of the language.  A document whose
Jensen-Shannon distance to a reference is too large is rejected; short
documents, whose histograms say little, are not judged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import fresh_path, read_table

SYMBOLS = "[#*$%&|<>]"
BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 8


@dataclass(frozen=True)
class Limits:
    """When a document is rejected.

    Distances lie between 0 and 1.  ``*_words`` are the least numbers of words
    for which a distance counts.  ``word_share`` is a share of the distance that
    a text without any common word has in its language, as that depends on how
    much of the language its common words make up.  Where they are rare, a text
    is judged only if ``expected_common`` of them are to be expected in it.
    The reference of a language holds ``common_words`` words.
    """

    class_distance: float = 0.28
    class_words: int = 50
    word_share: float = 0.85
    word_words: int = 100
    expected_common: int = 15
    common_words: int = 24


def words_of(text: Column) -> Column:
    """Runs of characters other than white space."""
    return F.array_remove(F.split(text, BLANKS), "")


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, lang, text) with word and repetition counts.

    Adds hashes (of the words), n_words, word_chars, n_symbols, n_dup_lines (lines with a word
    that equal an earlier line) and n_repeat_words (words inside windows of
    eight words that occur at least twice).  A null text has no words.
    """
    def widened(windows: str, by: int) -> Column:
        """Hashes of windows joined with those that start ``by`` words later."""
        return F.zip_with(windows, F.slice(windows, by + 1, F.size(windows)), lambda a, b: F.xxhash64(a, b))

    lines = F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    base = (docs.withColumn("body", F.coalesce("text", F.lit("")))
            .withColumns({"words": words_of(F.col("body")), "lines": lines})
            .withColumns({
                "n_words": F.size("words").cast("long"),
                "word_chars": F.length(F.array_join("words", "")).cast("long"),
                "n_symbols": F.regexp_count("body", F.lit(SYMBOLS)).cast("long"),
                "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                "hashes": F.transform("words", lambda word: F.xxhash64(word))})
            .withColumn("windows", widened("hashes", 1))
            .withColumn("windows", widened("windows", 2))
            .withColumn("windows", widened("windows", 4))
            # the last seven reach beyond the text
            .withColumn("windows", F.when(F.col("n_words") > WINDOW, F.slice(
                "windows", 1, F.greatest(F.size("words") - WINDOW + 1, F.lit(0))))))
    # Only texts that repeat a window are looked at more closely: sorting brings equal
    # windows together, and each repeated one covers the words up to the next.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    return (base.withColumn("ordered", F.when(repeats, F.array_sort(F.transform(
                "windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))))
            .withColumn("repeated", F.array_sort(F.transform(F.filter(
                "ordered", lambda x, i: F.coalesce(F.get("ordered", i - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get("ordered", i + 1)["h"] == x["h"], F.lit(False))),
                lambda x: x["at"])))
            .withColumn("n_repeat_words", F.coalesce(F.aggregate(
                F.transform("repeated", lambda at, i: F.least(
                    F.lit(WINDOW), F.coalesce(F.get("repeated", i + 1) - at, F.lit(WINDOW)))),
                F.lit(0), lambda total, covered: total + covered), F.lit(0)).cast("long"))
            .drop("words", "lines", "windows", "ordered", "repeated"))


def class_counts(text: Column, word_chars: Column) -> Column:
    """Characters by class: capitals, digits, white space, full stops and commas, signs, others."""
    capitals = F.regexp_count(text, F.lit(r"\p{Lu}"))
    digits = F.regexp_count(text, F.lit(r"\p{Nd}"))
    signs = F.regexp_count(text, F.lit(r"[^a-z\s.,\p{L}\p{M}\p{Nd}]"))
    blanks = F.length(text) - word_chars
    stops = 2 * F.length(text) - F.length(F.replace(text, F.lit("."))) - F.length(F.replace(text, F.lit(",")))
    others = word_chars - capitals - digits - signs - stops
    return F.transform(F.array(capitals, digits, blanks, stops, signs, others),
                       lambda n: n.cast("double"))


def divergence(counts: str, reference: str) -> Column:
    """Jensen-Shannon distance (base 2) of two columns of counts; null if one is empty.

    The columns are read once per class, so they should be stored, not computed on the way.
    """
    def shares(histogram: str) -> Column:
        total = F.aggregate(histogram, F.lit(0.0), lambda a, b: a + b)
        return F.when(total > 0, F.transform(histogram, lambda n: n / total))

    def term(p: Column, q: Column) -> Column:
        def part(x: Column) -> Column:
            return F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
        return part(p) + part(q)

    total = F.aggregate(F.zip_with(shares(counts), shares(reference), term), F.lit(0.0),
                        lambda a, b: a + b)
    return F.sqrt(F.greatest(total, F.lit(0.0)) / 2)


def common_words(docs: DataFrame, limits: Limits) -> DataFrame:
    """One row per language: hashes of its most common words, over all texts."""
    words = docs.select(F.coalesce("lang", F.lit("")).alias("language"), F.explode(words_of(F.col("text"))).alias("word"))
    # words with other characters than letters are counted together, as null
    top = words.groupBy("language").agg(F.expr(
        f"approx_top_k(CASE WHEN word RLIKE '^\\\\p{{L}}+$' THEN word END, {limits.common_words + 1}, 4096)").alias("top"))
    return top.select("language", F.transform(F.filter("top", lambda t: t["item"].isNotNull()),
                                              lambda t: F.xxhash64(t["item"])).alias("common"))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` read back from the shared folder, so that joins know their size and broadcast only small ones."""
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def histograms(docs: DataFrame, limits: Limits) -> DataFrame:
    """``docs`` with the counts of ``text_measures``, language, own_classes and own_words.

    The last two are null for languages without words.  own_words
    counts each common word of the language, and then all other words.
    """
    spoken = F.filter("hashes", lambda h: F.array_contains("common", h))
    found = F.transform("common", lambda w: F.size("spoken") - F.size(F.array_remove("spoken", w)))
    own_words = F.concat(found, F.array(F.size("hashes") - F.size("spoken")))
    return (text_measures(docs).withColumn("language", F.coalesce("lang", F.lit("")))
            .join(stored(common_words(docs, limits), "common_words"), "language", "left")
            .withColumn("spoken", spoken)
            .withColumns({"own_classes": F.when(F.col("common").isNotNull(),
                                                class_counts(F.col("body"), F.col("word_chars"))),
                          "own_words": F.transform(own_words, lambda n: n.cast("double"))})
            .drop("body", "hashes", "common", "spoken"))


def judge(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``docs`` (text, lang and other columns) with measures and a verdict.

    Adds the counts of ``text_measures``, class_distance, word_distance,
    base_failed (under 20 words, or over 30 % of them repeated) and kept, and
    leaves out text and lang.  A null language is a language of its own.
    Other columns are kept; if their names may clash with those added here,
    pass them packed in a struct.  Rows are judged one by one, so repeated
    rows get equal verdicts.  The histograms are stored in the shared folder,
    as they are needed twice: added up as references, and one by one.
    """
    measured = stored(histograms(docs, limits).drop("text", "lang"), "histograms")

    def added_up(histogram: str, size: int) -> Column:
        return F.filter(F.array(*(F.sum(F.get(histogram, F.lit(i))) for i in range(size))), lambda n: n.isNotNull())

    references = measured.where(F.col("own_classes").isNotNull()).groupBy("language").agg(
        added_up("own_classes", 6).alias("classes"),
        added_up("own_words", limits.common_words + 2).alias("words"))
    # the last count is that of all other words
    references = references.withColumns({
        "no_common": F.transform("words", lambda n, i: (i == F.size("words") - 1).cast("double")),
        "common_part": 1 - F.element_at("words", -1) / F.aggregate("words", F.lit(0.0), lambda a, b: a + b),
    }).withColumn("farthest", divergence("no_common", "words")).drop("no_common")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    strange = (((F.col("n_words") >= limits.class_words)
                & (F.col("class_distance") > limits.class_distance))
               | ((F.col("n_words") >= limits.word_words)
                  & (F.col("n_words") * F.col("common_part") >= limits.expected_common)
                  & (F.col("word_distance") > limits.word_share * F.col("farthest"))))
    return (measured.join(stored(references, "references"), "language", "left")
            .withColumns({"class_distance": divergence("own_classes", "classes"),
                          "word_distance": divergence("own_words", "words"),
                          "base_failed": failed})
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(strange, F.lit(False)))
            .drop("language", "own_classes", "own_words", "classes", "words",
                  "common_part", "farthest"))


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                              "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance")
