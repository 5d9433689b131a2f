"""Quality rules: counts of a text's words, lines and symbols, and how far its
distributions of character classes and common words lie from its language's reference.

A document is kept unless it fails a base rule (too few words, or too many words in
repeated five-word windows) or its Jensen-Shannon distance to the reference of its
language is above a threshold.  The references are gathered from the whole corpus:
every source counts the same, so one source that holds much of the rows does not set
them.  All other words have a bin of their own beside the common ones, so a text that
lacks its language's common words lies far from the reference.  Texts under ``MIN_WORDS``
words are too short to be judged by distance; documents in a language without a word list
have no reference.  Both are kept when the base rules keep them.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import drop_rows, map_rows, read_table, stored

# The most frequent function words of each supported language, lower case.
COMMON_WORDS = {
    "en": "the of and to in a is that for it was on are as with at be this have from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas au avec".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al".split(),
}
N_COMMON = 20
LEAST_LANGUAGE = 1000
MIN_WORDS = 50
MAX_CLASS_DISTANCE = 0.18
MAX_WORD_DISTANCE = 0.16
WORD_SPREAD = 4.8  # chance in a short text's few words adds this to the squared distance, divided by their number

WHITE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"

# Class of each UTF-8 byte; continuation bytes have none, so each character counts once.
CLASSES = ("lower", "upper", "digit", "white", "sentence mark", "symbol", "other mark", "beyond ASCII")


def _class_table() -> np.ndarray:
    table = np.zeros((256, len(CLASSES)), dtype=np.int64)
    for byte in range(256):
        char = chr(byte)
        if byte >= 0x80:
            if byte >= 0xC0:
                table[byte, 7] = 1
        elif char.islower():
            table[byte, 0] = 1
        elif char.isupper():
            table[byte, 1] = 1
        elif char.isdigit():
            table[byte, 2] = 1
        elif byte in WHITE:
            table[byte, 3] = 1
        elif char in ".,;:!?'\"-()":
            table[byte, 4] = 1
        elif byte in SYMBOLS:
            table[byte, 5] = 1
        else:
            table[byte, 6] = 1
    return table


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """How many words lie in a window of ``size`` words that occurs twice or more."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + size - max(start, end)
            end = start + size
    return covered


def _profiler():
    classes = _class_table()
    places = {lang: {w.encode(): i for i, w in enumerate(words)} for lang, words in COMMON_WORDS.items()}

    def profile(text: bytes | None, lang: str | None) -> tuple:
        text = text or b""
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        found = [0] * (N_COMMON + 1)
        if common := places.get(lang):
            for word, n in Counter(text.lower().split()).items():
                if (i := common.get(word.rstrip(b".,;:!?"))) is not None:
                    found[i] += n
            found[N_COMMON] = len(words) - sum(found)
        by_byte = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
        in_words = len(text.translate(None, WHITE)) - int(by_byte[0x80:0xC0].sum())
        return (len(words), in_words, int(by_byte[list(SYMBOLS)].sum()), len(lines) - len(set(lines)),
                repeated_words(words), (by_byte @ classes).tolist(), found)

    return profile


def profiles(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
             source_col: str = "source") -> DataFrame:
    """Counts and histograms of each whole text, with its language and source."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"),
                       F.col(source_col).alias("source"), F.col(text_col).cast("binary").alias("text"),
                       F.col(lang_col).alias("text_lang"))
    return map_rows(rows, 3, _profiler,
                    "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                    "n_repeat_words long, classes array<long>, common array<long>")


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(counts, lambda x: F.when(total > 0, x / total).otherwise(F.lit(0.0)))


def language_references(profiled: DataFrame) -> DataFrame:
    """One row per language: its typical histograms, over all documents.

    A language needs a document in ``LEAST_LANGUAGE``, so there are no more of them than that.  One without a
    list of common words is judged by its characters alone.

    Character classes take each source's median document, so a minority of junk does
    not shift them; common words take each source's totals.  Both are then averaged
    over the sources.
    """
    typical = F.array(*[F.percentile_approx(F.col("shares")[i], 0.5) for i in range(len(CLASSES))])
    totals = F.array(*[F.sum(F.col("common")[i]).cast("double") for i in range(N_COMMON + 1)])

    def mean(column: str, n: int) -> Column:
        return F.array(*[F.avg(F.col(column)[i]) for i in range(n)])

    long_texts = profiled.where(F.col("lang").isNotNull() & (F.col("n_words") >= MIN_WORDS))
    by_source = (long_texts
                 .withColumn("shares", _shares(F.col("classes")))
                 .groupBy("lang", "source").agg(typical.alias("classes"), totals.alias("common"), F.count("*").alias("n"))
                 .select("lang", "n", _shares(F.col("classes")).alias("classes"),
                         _shares(F.col("common")).alias("common")))
    return by_source.groupBy("lang").agg(
        F.sum("n").alias("n"), mean("classes", len(CLASSES)).alias("ref_classes"),
        mean("common", N_COMMON + 1).alias("ref_common")).where(F.col("n") * LEAST_LANGUAGE >= long_texts.count()).drop("n")


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance of two distributions held as arrays: 0 when equal, 1 when disjoint."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def judge_quality(docs: DataFrame, references: DataFrame | None = None, max_class_distance: float = MAX_CLASS_DISTANCE,
                  max_word_distance: float = MAX_WORD_DISTANCE, **columns: str) -> DataFrame:
    """One row per document: its counts, its distances (null where not judged) and ``kept``.

    A null text counts as empty.  Equal texts of one language get equal verdicts.
    ``references`` (from ``language_references``) may come from another corpus.
    """
    profiled = stored(profiles(docs, **columns))
    references = references or language_references(profiled)
    long_enough = (F.col("n_words") >= MIN_WORDS) & F.col("ref_classes").isNotNull()
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    word_limit = F.sqrt(max_word_distance ** 2 + WORD_SPREAD / F.col("n_words"))
    # The references have at most ``LEAST_LANGUAGE`` rows, so they always fit a broadcast.
    return (profiled.join(F.broadcast(references), "lang", "left")
            .withColumn("class_distance", F.when(
                long_enough, jensen_shannon(_shares(F.col("classes")), F.col("ref_classes"))))
            .withColumn("word_distance", F.when(
                long_enough, jensen_shannon(_shares(F.col("common")), F.col("ref_common"))))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"),
                    (~failed & (F.coalesce("class_distance", F.lit(0.0)) <= max_class_distance)
                     & (F.coalesce("word_distance", F.lit(0.0)) <= word_limit)).alias("kept"),
                    "class_distance", "word_distance"))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that the quality rules keep."""
    return drop_rows(docs, lambda rows, key: judge_quality(rows, id_col=key).where(~F.col("kept")))


def quality_rules_report(spark: SparkSession, folder: str) -> DataFrame:
    return judge_quality(read_table(spark, folder, "documents"))
