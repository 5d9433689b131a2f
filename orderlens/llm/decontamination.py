"""Benchmark decontamination: find the passages of test items in training texts.

Texts are normalised to lower-case words (runs of ASCII letters, digits and anything
beyond ASCII).  The n-grams of all test items form a hash set that is broadcast; each
training text is scanned once, and a window is looked up only where all its words occur
in the test items.  A hit compares the whole n-gram, so hash collisions cannot match.

The set is broadcast in slices of at most ``SLICE_BYTES`` of test text.  A larger test
collection means more passes over the training texts, each adding its hits to those of
the passes before, so memory stays bounded and nothing is left out.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import drop_rows, map_rows, read_table, stored

WINDOW = 13
SLICE_BYTES = 16 << 20

# Every ASCII byte but letters and digits parts words; capitals become small letters.
NORMALISE = bytes(ord(chr(b).lower()) if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(128)) + bytes(
    range(128, 256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(NORMALISE).split()


def windows_of(words: list[bytes], size: int = WINDOW) -> set[bytes]:
    """The n-grams of a test item; one shorter than ``size`` is a single window."""
    return {b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


class WindowIndex:
    """The test n-grams of some items, by length in words, with the items that hold each."""

    def __init__(self, items: list[tuple[object, bytes | None]], size: int = WINDOW):
        self.by_length: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
        self.vocabulary: set[bytes] = set()
        for item, text in items:
            words = words_of(text)
            for window in windows_of(words, size):
                self.by_length[min(size, len(words))][window].add(item)
            self.vocabulary.update(words)
        self.by_length = {length: dict(windows) for length, windows in self.by_length.items()}

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Maximal runs of hit words (start, end) and the items found."""
        known, found, items = self.vocabulary, [], set()
        start = 0
        for end, word in enumerate([*words, None]):
            if word in known:
                continue
            for length, windows in self.by_length.items():
                for i in range(start, end - length + 1):
                    if (holders := windows.get(b" ".join(words[i:i + length]))) is not None:
                        found.append((i, i + length))
                        items |= holders
            start = end + 1
        return merged(found), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of spans as sorted runs without overlap."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs


def _slices(benchmark: DataFrame) -> list[DataFrame]:
    """The test items cut into groups whose text fits the bound of one broadcast."""
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Twice as many slices as the mean needs, as items differ in length.
    n = 1 if total <= SLICE_BYTES else 2 * -(-total // SLICE_BYTES)
    return [benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i) for i in range(n)]


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document: words, hit runs (``spans``, in words) and the test items found.

    A null or empty text has no words and no hits.  Repeated test items count once for
    each distinct id; an item without words matches nothing.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                             F.col("text").cast("binary").alias("text"))
    found = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"),
        F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"))
    slices = _slices(items)
    for number, part in enumerate(slices):
        index = docs.sparkSession.sparkContext.broadcast(
            WindowIndex([(row.item_id, row.text and bytes(row.text)) for row in part.collect()]))

        def scanner(index=index):
            def scan(text, spans, items) -> tuple:
                words = words_of(text)
                runs, new = index.value.hits(words)
                runs = merged([*((s["start"], s["end"]) for s in spans), *runs])
                return len(words), [{"start": a, "end": b} for a, b in runs], sorted({*items, *(new - {None})})

            return scan

        last = number == len(slices) - 1
        again = found if last else found.withColumn("_text", F.col("text"))
        again = again if last else again.select("doc_id", "_text", "text", "spans", "items")
        found = map_rows(again, 1 if last else 2, scanner,
                         "n_words long, spans array<struct<start:int,end:int>>, items array<string>")
        if not last:  # each pass starts from stored rows, so one broadcast is in memory at a time
            found = stored(found).select("doc_id", F.col("_text").alias("text"), "spans", "items")
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, **columns: str) -> DataFrame:
    """Counts per document; contaminated when a twentieth of its words or more are hit."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    return (find_contamination(docs, benchmark, **columns)
            .withColumn("n_hit", n_hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that are contaminated."""
    return drop_rows(docs, lambda rows, key: contamination(rows, benchmark, id_col=key).where("contaminated"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per document of the corpus, with a digest of the test items found."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
