"""Quality classifier: perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over pairs of words.  It counts
every word and every pair of all trusted documents, so it grows with the corpus and never
lies in one place:

1. Documents are packed into blocks: the different words of a block as hashes, and its texts as
   places in that list.  Later steps read the blocks and not the texts.
2. Each block sends, by hash range, its different pairs and how often its trusted texts hold
   them.  A range adds up all blocks and answers each in the order that it asked.
3. From these counts come those of single words: how many words each one follows, and
   how often and how evenly others follow it.  They are added up by hash range in the same way.
4. Each block then holds all that its documents need, and their log-probabilities are sums over it.

What is sent are sorted hashes as differences, a few bytes for each different pair of a block.

A trusted document is scored as if its own words had not been counted.  Otherwise it would
find all its rare words in the model, and its perplexity would say nothing about new text.

A few insults in a long fluent text hardly move its perplexity.  So a document is also
rejected for a word that marks rejected documents: one that stands in several documents labelled as
bad or toxic and is rare in trusted text.  Each document's ``marked`` tells which of the two it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import ROWS_AT_ONCE, read_table, short_lived_shuffles, stored

QUANTILE = 0.99
LEAST_TRUSTED = 20  # trusted documents that a length needs for a threshold of its own
MARKING_DOCS = 5  # rejected documents that a marking word stands in, at least,
MARKING_SHARE = 0.01  # and their share of all rejected ones; copies spread a rare word a little
MARKING_RATIO = 10  # how much more common it is there than in trusted documents

BLOCK_WORDS = 3 << 19
RANGE_WORDS = 2 << 20  # words of the corpus whose pairs go to one hash range
WORD_BITS = 48  # of a word's hash in a block; enough for 2 ** 39 different words with as few shared hashes as below
LEAST_BITS = 40
SPARE_BITS = 9  # a hash has so many bits more than it takes to number all words, so few in a thousand are shared
TRUSTED, REJECTED = 1, 2

EDGE = np.uint64(0x9E3779B97F4A7C15)  # stands before and after each text
TURN = 21  # bits by which the first word of a pair is rotated
SPACE, LETTER, SINGLE = 0, 1, 2
# Code points from scripts without spaces between words, and signs: each is a word of its own.
SINGLES = ((0x21, 0x30), (0x3A, 0x41), (0x5B, 0x61), (0x7B, 0x7F), (0xA1, 0xAA), (0xAB, 0xB5), (0xB6, 0xBA), (0xBB, 0xC0),
           (0xE00, 0x10A0), (0x1780, 0x1800), (0x2010, 0x2028), (0x2030, 0x205F), (0x20A0, 0x2C00), (0x2E00, 0x3000),
           (0x3001, 0xAC00), (0xF900, 0xFB00), (0xFE30, 0x110000))
SPACES = ((0, 0x21), (0x7F, 0xA1), (0x1680, 0x1681), (0x2000, 0x2010), (0x2028, 0x2030), (0x205F, 0x2070), (0x3000, 0x3001))


def _kinds() -> np.ndarray:
    kinds = np.full(0x110000, LETTER, dtype=np.uint8)
    for kind, ranges in ((SINGLE, SINGLES), (SPACE, SPACES)):
        for start, end in ranges:
            kinds[start:end] = kind
    return kinds


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(texts: list[str | None], kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of each word of the texts in lower case, an ``EDGE`` after each text, and the text's place."""
    lowered = [(text or "").lower() for text in texts]
    chars = np.frombuffer(" ".join([*lowered, ""]).encode("utf-32-le"), dtype=np.uint32)
    kind = kinds[chars]
    first = kind == SINGLE
    first[1:] |= (kind[1:] == LETTER) & (kind[:-1] != LETTER)
    first[:1] |= kind[:1] == LETTER
    inside = np.flatnonzero(kind != SPACE)
    starts = np.flatnonzero(first[inside])
    ends = np.cumsum([len(text) + 1 for text in lowered])
    owners = np.searchsorted(ends, inside[starts], side="right")
    words = np.zeros(0, dtype=np.uint64)
    if len(starts):
        lengths = np.diff(starts, append=len(inside))
        powers = np.cumprod(np.full(lengths.max(), 0xD6E8FEB86659FD93, dtype=np.uint64))
        places = np.arange(len(inside)) - np.repeat(starts, lengths)
        words = _mixed(np.add.reduceat(_mixed(chars[inside].astype(np.uint64) + np.uint64(1)) * powers[places], starts))
    sizes = np.bincount(owners, minlength=len(texts))
    return np.insert(words, np.cumsum(sizes), EDGE), np.repeat(np.arange(len(texts)), sizes + 1)


BLOCK = "block long, ids array<long>, langs array<string>, chars array<long>, sizes array<int>, words binary, places binary"


def _packed(values: np.ndarray) -> bytes:
    """Numbers, byte by byte of their size, compressed."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def _packed_bits(values: np.ndarray) -> bytes:
    """Small numbers, bit by bit of their size, compressed; for what is sent between tasks."""
    bits = np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize), axis=1, bitorder="little")
    return len(values).to_bytes(4, "little") + zstandard.ZstdCompressor(level=1).compress(np.packbits(bits.T, axis=1).tobytes())


def _unpacked_bits(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[4:]), dtype=np.uint8).reshape(8 * np.dtype(kind).itemsize, -1)
    bits = np.unpackbits(planes, axis=1, count=int.from_bytes(data[:4], "little"))
    return np.packbits(bits.T, axis=1, bitorder="little").reshape(-1).view(kind)


def _packed_keys(keys: np.ndarray) -> bytes:
    """Hashes as differences, which are small where they are sorted."""
    return _packed_bits(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked_bits(data, np.uint64), dtype=np.uint64)


def pack_blocks(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Blocks of whole documents, from ``doc_id``, ``lang`` and ``text``.

    ``sizes`` counts each document's words and the edge after it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, number, held = _kinds(), TaskContext.get().partitionId() << 32, []

        def packed() -> pa.RecordBatch:
            words, places, counts = np.unique(np.concatenate([part[3] for part in held]) >> np.uint64(64 - WORD_BITS),
                                              return_inverse=True, return_counts=True)
            # Frequent words get small numbers, which compress well; equally frequent ones stay sorted, so their differences are small.
            order = np.argsort(-counts, kind="stable")
            rank = np.empty(len(order), dtype=np.uint32)
            rank[order] = np.arange(len(order), dtype=np.uint32)
            columns = [[value for part in held for value in part[i]] for i in range(3)]
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([columns[0]], pa.list_(pa.int64())), pa.array([columns[1]], pa.list_(pa.string())),
                 pa.array([columns[2]], pa.list_(pa.int64())), pa.array([np.concatenate([part[4] for part in held])], pa.list_(pa.int32())),
                 pa.array([_packed_keys(words[order])]), pa.array([_packed(rank[places])])],
                ["block", "ids", "langs", "chars", "sizes", "words", "places"])

        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE // 5):
                part = batch.slice(start, ROWS_AT_ONCE // 5)
                ids, langs, texts = (column.to_pylist() for column in part.columns)
                words, owners = word_hashes(texts, kinds)
                held.append((ids, langs, [len(text or "") for text in texts], words,
                             np.bincount(owners, minlength=len(texts)).astype(np.int32)))
                if sum(len(piece[3]) for piece in held) >= block_words:
                    yield packed()
                    held, number = [], number + 1
        if held:
            yield packed()

    return docs.mapInArrow(run, BLOCK)


class Block:
    """The words and pairs of one block's documents."""

    def __init__(self, row: dict, bits: int):
        self.hashes = _unpacked_keys(row["words"]) << np.uint64(64 - WORD_BITS)
        self.words = _unpacked(row["places"], np.uint32).astype(np.int64)
        sizes = np.array(row["sizes"], dtype=np.int64)
        self.n_docs, self.sizes = len(sizes), sizes
        self.docs = np.repeat(np.arange(len(sizes)), sizes)
        edge = self.words[-1]  # each document ends in one
        self.before = np.concatenate([[edge], self.words[:-1]])
        self.said = sizes[self.docs] > 1  # a document without words has its edge only
        v, w = self.hashes[self.before], self.hashes[self.words]
        turned = v << np.uint64(21) | v >> np.uint64(43)
        self.keys, self.first, self.pairs = np.unique(_mixed(turned ^ w) >> np.uint64(64 - bits), return_index=True, return_inverse=True)
        labels = np.zeros(len(sizes), dtype=np.int8)
        for label in row.get("labels") or []:
            labels[label["place"]] = label["label"]
        self.labels = labels

    def in_docs(self, label: int) -> np.ndarray:
        return (self.labels == label)[self.docs] & self.said

    def once_per_doc(self, items: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different (document, item) among the chosen words: their code, how often, and each word's place in them."""
        codes, places, counts = np.unique(self.docs[chosen] * (int(items.max(initial=0)) + 1) + items[chosen],
                                          return_inverse=True, return_counts=True)
        return codes % (int(items.max(initial=0)) + 1), counts, places


def _one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows as Python values, so that one block at a time is in memory."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _by_range(block: int, keys: np.ndarray, values: np.ndarray, ranges: int, bits: int) -> pa.RecordBatch:
    """What a block sends: its sorted ``keys`` and a row of ``values`` for each, cut by hash range."""
    bounds = np.array([-(-(i << bits) // ranges) for i in range(1, ranges)], dtype=np.uint64)
    cuts = np.searchsorted(keys, bounds)
    rows = [(place, block, _packed_keys(part), _packed_bits(value.astype(np.int32).reshape(-1)))
            for place, (part, value) in enumerate(zip(np.split(keys, cuts), np.split(values, cuts, axis=1))) if len(part)]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
        zip(*rows), [pa.int64(), pa.int64(), pa.binary(), pa.binary()])], ["range", "block", "keys", "values"])


ASKED = "range long, block long, keys binary, values binary"


def _totals(group: pd.DataFrame) -> pd.DataFrame:
    """For each key that a block sent, the sums of all blocks' values, and whether this block is the first to have it.

    Rare keys may share a hash, also within a block; they get the same sums.

    ``spread`` tells once per range how many keys have 1, 2, 3 and 4 as their first sum, how many have any, and their total.
    """
    keys = [_unpacked_keys(data) for data in group["keys"]]
    values = np.concatenate([_unpacked_bits(data, np.int32).reshape(-1, len(part)) for data, part in zip(group["values"], keys)], axis=1)
    cuts, every = np.cumsum([len(part) for part in keys])[:-1], np.concatenate(keys)
    order = np.argsort(every, kind="stable")
    heads = np.concatenate([[True], every[order][1:] != every[order][:-1]])
    sums = np.add.reduceat(values[:, order].astype(np.int64), np.flatnonzero(heads), axis=1)
    back = np.empty(len(order), dtype=np.int64)
    back[order] = np.cumsum(heads) - 1
    first = np.zeros(len(order), dtype=bool)
    leading = sums[0]
    first[order[heads]] = leading > 0  # who has a key first matters only if it counts
    spread = [*(int((leading == n).sum()) for n in (1, 2, 3, 4)), int((leading > 0).sum()), int(leading.sum())]
    return pd.DataFrame({
        "block": group["block"], "range": group["range"],
        "sums": [_packed_bits(part.reshape(-1)) for part in np.split(sums[:, back], cuts, axis=1)],
        "first": [_packed_bits(part.view(np.uint8)) for part in np.split(first, cuts)],
        "spread": [spread, *[None] * (len(group) - 1)]})


def _answered(asked: DataFrame, name: str) -> tuple[DataFrame, list[int]]:
    """The answers per block as the column ``name``, and the spread over all ranges."""
    sums = stored(asked.groupBy("range").applyInPandas(_totals, "block long, range long, sums binary, first binary, spread array<long>"))
    spread = sums.where(F.col("spread").isNotNull()).agg(*[F.sum(F.col("spread")[i]) for i in range(6)]).first()
    return sums.groupBy("block").agg(F.collect_list(F.struct("range", "sums", "first")).alias(name)), [n or 0 for n in spread]


def _read_answer(answers: list[dict], columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums and first flags in the order of the block's keys."""
    answers = sorted(answers, key=lambda answer: answer["range"])
    return (np.concatenate([_unpacked_bits(answer["sums"], np.int64).reshape(columns, -1) for answer in answers], axis=1),
            np.concatenate([_unpacked_bits(answer["first"], np.uint8) for answer in answers]).astype(bool))


class Discounts:
    """What is taken off a count of 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""

    def __init__(self, spread: list[int]):
        n1, n2, n3, n4, self.n, self.total = spread
        share = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
        found = [k - (k + 1) * share * more / here if here and more else 0.5 * k for k, here, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        self.values = np.array([0.0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1))])
        self.left = float(self.values[1:] @ [n1, n2, self.n - n1 - n2])

    def off(self, counts: np.ndarray) -> np.ndarray:
        counts = np.maximum(0, counts)
        return counts - self.values[np.minimum(counts, 3)]


WORD_COLUMNS = 6  # words before it, times followed, by followers seen once, twice, more often; rejected documents


def _word_values(block: Block, totals: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The block's share of each word's counts; a pair counts in the first block that has it."""
    owned = np.flatnonzero(first)
    v, w, n = block.before[block.first[owned]], block.words[block.first[owned]], totals[owned]
    size = len(block.hashes)
    rejected, _, _ = block.once_per_doc(block.words, block.in_docs(REJECTED))
    return np.stack([np.bincount(w, minlength=size), np.bincount(v, weights=n, minlength=size).astype(np.int64),
                     *(np.bincount(v[chosen], minlength=size) for chosen in (n == 1, n == 2, n >= 3)), np.bincount(rejected, minlength=size)])


def log_probabilities(block: Block, totals: np.ndarray, words: np.ndarray, pairs: Discounts, single: Discounts) -> np.ndarray:
    """Of each word of the block after the word before it; without what its own document counts, if that is trusted."""
    kinds, followed, once, twice, more, _ = words
    counts, times = totals[block.pairs], followed[block.before]
    follows = kinds[block.words]
    trusted = block.in_docs(TRUSTED)
    if trusted.any():
        _, own, places = block.once_per_doc(block.pairs, trusted)
        # Pairs that no other document has do not speak for their second word.
        alone = own[places] == counts[trusted]
        _, heads = np.unique(places, return_index=True)
        _, _, of_word = block.once_per_doc(block.words, trusted)
        lost = np.bincount(of_word[heads], weights=alone[heads], minlength=int(of_word.max()) + 1).astype(np.int64)
        _, own_before, before = block.once_per_doc(block.before, trusted)
        counts[trusted] -= own[places]
        times[trusted] -= own_before[before]
        follows[trusted] -= lost[of_word]
    unknown = single.left / max(1, single.total) / (single.n + 1) if single.n else 1.0
    alone = single.off(follows) / max(1, single.total) + unknown
    every = np.maximum(1, followed[block.before])
    spared = (pairs.values[1] * once + pairs.values[2] * twice + pairs.values[3] * more)[block.before] / every
    together = pairs.off(counts) / np.maximum(1, times) + spared * alone
    return np.log(np.where(times > 0, together, alone))


def perplexities(docs: DataFrame, labels: DataFrame, block_words: int = BLOCK_WORDS, range_words: int = RANGE_WORDS) -> DataFrame:
    """``doc_id``, ``lang``, ``n_chars``, ``size``, ``trusted``, ``marked`` and ``perplexity`` (null without words) of whole texts.

    ``labels`` holds ``doc_id`` and ``label``, one row each.
    """
    spark, name = docs.sparkSession, f"word_blocks_{uuid.uuid4().hex}"
    packed = pack_blocks(docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string")), block_words)
    # Answers are joined to the blocks again and again; as a bucketed table, these stay where they are.
    packed.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").sortBy("block").saveAsTable(name)
    try:
        with short_lived_shuffles(spark):
            return stored(_scored_blocks(spark.table(name), labels, range_words))
    finally:
        spark.sql(f"DROP TABLE {name}")


def _scored_blocks(blocks: DataFrame, labels: DataFrame, range_words: int) -> DataFrame:
    n_words = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0
    ranges, bits = 1 + n_words // range_words, min(64, max(LEAST_BITS, SPARE_BITS + n_words.bit_length()))
    # Labels grow with the corpus, so they are merged and not broadcast, whatever their size.
    placed = blocks.select("block", F.posexplode("ids").alias("place", "doc_id")).join(labels.hint("merge"), "doc_id")
    found = stored(placed.groupBy("block").agg(F.collect_list(F.struct("place", "label")).alias("labels")))
    texts = blocks.join(found.hint("merge"), "block", "left")

    def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _one_by_one(batches):
            block = Block(row, bits)
            counts = np.bincount(block.pairs[block.in_docs(TRUSTED)], minlength=len(block.keys))
            yield _by_range(row["block"], block.keys, counts[None, :], ranges, bits)

    pair_answers, pair_spread = _answered(texts.mapInArrow(ask_pairs, ASKED), "pairs")
    texts = texts.join(pair_answers.hint("merge"), "block")

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _one_by_one(batches):
            block = Block(row, bits)
            sums, first = _read_answer(row["pairs"], 1)
            order = np.argsort(block.hashes)
            yield _by_range(row["block"], block.hashes[order] >> np.uint64(64 - bits), _word_values(block, sums[0], first)[:, order], ranges, bits)

    word_answers, word_spread = _answered(texts.mapInArrow(ask_words, ASKED), "singles")
    pairs, single = Discounts(pair_spread), Discounts(word_spread)
    n_trusted, n_rejected = (labels.where(F.col("label") == label).count() for label in (TRUSTED, REJECTED))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _one_by_one(batches):
            block = Block(row, bits)
            sums, order = _read_answer(row["singles"], WORD_COLUMNS)[0], np.argsort(block.hashes)
            words = np.empty_like(sums)
            words[:, order] = sums
            logs = log_probabilities(block, _read_answer(row["pairs"], 1)[0][0], words, pairs, single)
            # A word is followed by another or by an edge, so that is how often trusted texts hold it.
            marks = (words[5] >= max(MARKING_DOCS, MARKING_SHARE * n_rejected)) & (words[5] * n_trusted > MARKING_RATIO * (1 + words[1]) * n_rejected)
            said = block.sizes > 1
            mean = np.bincount(block.docs, weights=logs, minlength=block.n_docs) / block.sizes
            marked = np.bincount(block.docs, weights=marks[block.words] & block.said, minlength=block.n_docs) > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), pa.array(row["langs"], pa.string()), pa.array(row["chars"], pa.int64()),
                 pa.array(np.where(said, np.log2(np.maximum(1, block.sizes)), 0).astype(np.int32)), pa.array(block.labels == TRUSTED),
                 pa.array(marked), pa.array(np.exp(-mean), mask=~said)],
                ["doc_id", "lang", "n_chars", "size", "trusted", "marked", "perplexity"])

    return texts.join(word_answers.hint("merge"), "block").mapInArrow(
        score, "doc_id long, lang string, n_chars long, size int, trusted boolean, marked boolean, perplexity double")


def classify_quality(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Perplexity, threshold, ``marked`` and ``kept`` per document.

    Trusted are the labelled documents of good quality that are not toxic.  The perplexity
    of short texts varies more, so each length of a language has its own threshold.  Lengths
    with few trusted documents take the threshold of the language, and languages without
    any that of all.  Texts without words are kept, and without trusted documents there is
    no threshold.  A document labelled twice counts as rejected if one label says so; an empty
    table gives no rows.
    """
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    label = F.when(bad, REJECTED).when(good, TRUSTED)
    known = stored(labels.where(label.isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label")))
    scored = perplexities(docs, known)
    reached = scored.where(F.col("trusted") & F.col("perplexity").isNotNull())
    limit = F.percentile_approx("perplexity", quantile, 10_000)
    overall = reached.agg(limit).first()[0]
    # A row per language, or per language and length; stored on their own, so that Spark can
    # split the joins at a language that holds most documents.
    by_lang = stored(reached.where(F.col("lang").isNotNull()).groupBy("lang").agg(limit.alias("of_lang")))
    by_size = stored(reached.where(F.col("lang").isNotNull()).groupBy("lang", "size").agg(
        limit.alias("of_size"), F.count("*").alias("n")).where(F.col("n") >= LEAST_TRUSTED).drop("n"))
    threshold = F.coalesce("of_size", "of_lang", F.lit(overall).cast("double"))
    return scored.join(by_size, ["lang", "size"], "left").join(by_lang, "lang", "left").select(
        "doc_id", "lang", "n_chars", "perplexity", threshold.alias("threshold"), "marked",
        (~F.col("marked") & F.coalesce(F.col("perplexity") <= threshold, F.lit(True))).alias("kept"))


def ngram_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return classify_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
