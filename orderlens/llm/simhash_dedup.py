"""SimHash near-duplicates: 64-bit fingerprints linked at a few differing bits.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.  It is cut
into two 32-bit segments: of up to three differing bits, one segment holds at most one.
Each segment is therefore indexed 32 times, with another bit wiped out each time, and two
fingerprints that may link share at least one such key.  An equality shuffle on the keys
brings them together, where all bits are compared.

Equal fingerprints are one node, whatever the number of copies.  Keys that many different
fingerprints share are counted first and cut again: the other segment is halved and
indexed in the same way, which leaves at most 18 free bits, hence at most 2^18 different
fingerprints to a key.  Within a key only links that join two groups are kept, so their
number grows with the fingerprints and not with the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import drop_rows, map_rows, read_table, stored

SHINGLE_WORDS = 3
MAX_BITS = 3  # what two segments with one wildcard bit can find
HASH_SEED = 42
FULL_KEY = 2000  # different fingerprints to a key before it is cut again
SHORT_RUN = 16  # up to here, comparing all fingerprints of a key costs less than a search

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """Bitwise majority of the XXH64 of each run of ``size`` words; 0 without words."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    size = min(size, len(words))
    starts = [0, *(ends[:len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[size - 1:].tolist())], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer."""
    def maker():
        return lambda text: ((v := fingerprint(text, shingle_words)) - ((v >> 63) << 64),)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return map_rows(rows, 1, maker, "bits long")


def _wildcards(value: Column, width: int) -> Column:
    """``value`` (``width`` bits) with each of its bits wiped out in turn."""
    every = (1 << width) - 1
    return F.array(*[value.bitwiseAND(F.lit(every ^ (1 << bit)).cast("long")) for bit in range(width)])


def _keyed(nodes: DataFrame) -> DataFrame:
    """64 rows per fingerprint: ``key`` holds the segment, the wildcard bit and the other bits."""
    high, low = F.shiftrightunsigned("bits", 32), F.col("bits").bitwiseAND(F.lit((1 << 32) - 1))
    return (nodes.select("bits", F.posexplode(F.concat(_wildcards(high, 32), _wildcards(low, 32))))
            .select("bits", (F.col("pos").cast("long") * (1 << 32) + F.col("col")).alias("key")))


def _keyed_again(rows: DataFrame) -> DataFrame:
    """32 finer keys per row: the segment outside ``key``, in halves with a wildcard bit each."""
    other = F.when(F.col("key") < (32 << 32), F.col("bits").bitwiseAND(F.lit((1 << 32) - 1))).otherwise(
        F.shiftrightunsigned("bits", 32))
    halves = F.concat(_wildcards(F.shiftrightunsigned(other, 16), 16),
                      _wildcards(other.bitwiseAND(F.lit((1 << 16) - 1)), 16))
    return (rows.select("bits", "key", F.posexplode(halves))
            .select("bits", "key", (F.col("pos").cast("long") * (1 << 16) + F.col("col")).alias("part")))


def links_within(values: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Pairs (first, member) that join what is linked among different fingerprints."""
    links, rest = [], np.sort(values)
    while len(rest):
        first, waiting, rest = rest[0], [rest[0]], rest[1:]
        while waiting and len(rest):
            near = np.bitwise_count((rest ^ waiting.pop()).view(np.uint64)) <= max_bits
            if near.any():
                found = rest[near]
                links += [(first, member) for member in found]
                waiting += list(found)
                rest = rest[~near]
    return links


def _run_links(keys: list[np.ndarray], bits: np.ndarray) -> np.ndarray:
    """Links among rows that share all ``keys``; the rows come sorted by them."""
    changed = np.zeros(max(0, len(bits) - 1), dtype=bool)
    for key in keys:
        changed |= key[1:] != key[:-1]
    starts = np.concatenate([[0], np.flatnonzero(changed) + 1])
    lengths = np.diff(np.concatenate([starts, [len(bits)]]))
    short = (lengths > 1) & (lengths <= SHORT_RUN)
    links = []
    for lag in range(1, int(lengths[short].max(initial=1))):
        runs = short & (lengths > lag)
        counts = lengths[runs] - lag
        # Places in runs that have a row ``lag`` places on in the same run.
        first = np.repeat(starts[runs] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        a, b = bits[first], bits[first + lag]
        near = np.bitwise_count((a ^ b).view(np.uint64)) <= MAX_BITS
        links.append(np.stack([np.minimum(a, b)[near], np.maximum(a, b)[near]], axis=1))
    for start, length in zip(starts[lengths > SHORT_RUN], lengths[lengths > SHORT_RUN]):
        if found := links_within(bits[start:start + length]):
            links.append(np.array(found))
    return np.concatenate(links) if links else np.empty((0, 2), dtype=np.int64)


def _key_links(rows: DataFrame, *keys: str) -> DataFrame:
    """Links (``a`` < ``b``) among the fingerprints that share a key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _then_none(batches):
            if batch is not None:
                columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
                held = columns if held is None else [np.concatenate(pair) for pair in zip(held, columns)]
            if held is None or not len(held[0]):
                continue
            # The last key may go on in the next batch.
            last = np.ones(len(held[0]), dtype=bool)
            for key in held[1:]:
                last &= key == key[-1]
            end = len(last) if batch is None else len(last) - int(last.sum())
            if end:
                found = _run_links([key[:end] for key in held[1:]], held[0][:end])
                held = [column[end:] for column in held]
                if len(found):
                    found = np.unique(found, axis=0)
                    yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    ordered = rows.select("bits", *keys).repartition(*keys).sortWithinPartitions(*keys)
    return ordered.mapInArrow(run, "a long, b long")


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def fingerprint_links(nodes: DataFrame, full_key: int = FULL_KEY) -> DataFrame:
    """Links that connect all ``bits`` within ``MAX_BITS`` of each other, directly or by others."""
    keyed = _keyed(nodes)
    full = stored(keyed.groupBy("key").count().where(F.col("count") > full_key).select("key"))
    usual = _key_links(keyed.join(full, "key", "left_anti"), "key")
    crowded = _key_links(_keyed_again(keyed.join(full, "key", "left_semi")), "key", "part")
    return usual.unionByName(crowded).distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every linked node that isn't a root.

    Each turn hangs the neighbours of a node on the smallest of them, first the greater
    ones, then the others, until every link points at a root.  The turns needed grow with
    the logarithm of the longest path.
    """
    def hang(pairs: DataFrame, greater: bool) -> DataFrame:
        around = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if greater else (
            pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Stored on its own, so that Spark can split the join where a node has very many links.
        least = stored(around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
        moved = around.join(least, "a")
        if greater:
            moved = moved.where(F.col("b") > F.col("a")).select(F.col("least").alias("a"), "b")
        else:
            moved = moved.select(F.col("least").alias("a"), "b").unionByName(least.select(F.col("least").alias("a"), F.col("a").alias("b")))
        return stored(moved.where(F.col("a") != F.col("b")).distinct())

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = stored(links)
    before = None
    while (now := state(links)) != before:
        before, links = now, hang(hang(links, True), False)
    return links.select(F.col("b").alias("node"), F.col("a").alias("root"))


def near_duplicates(docs: DataFrame, **columns: str) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id of its group.

    Null texts and texts without words have fingerprint zero and are linked like any
    other.  A row without an id is a member of its group but never names it.
    """
    prints = stored(fingerprints(docs, **columns))
    nodes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first")))
    roots = connected(fingerprint_links(nodes.select("bits")))
    member = nodes.join(roots, nodes["bits"] == roots["node"], "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root"))
    named = member.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = stored(member.join(named, "root").select("bits", "component_id"))
    return prints.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group: the one with the smallest id, or any one if none has an id."""
    return drop_rows(docs, lambda rows, key: near_duplicates(rows, id_col=key).where(F.col("doc_id") != F.col("component_id")))


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(read_table(spark, folder, "documents"))
