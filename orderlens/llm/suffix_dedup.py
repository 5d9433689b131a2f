"""Suffix-array dedup: remove each byte covered by a 50-byte string of an earlier document.

Building one suffix array over all documents a symbol at a time would take as many rounds
as the longest document has bytes.  Documents are therefore cut into short strings that
line up: in every 50 bytes, the 16-byte string with the smallest hash is an anchor, so two
equal 50-byte strings have the same anchor at the same place.  Only the 84 bytes around an
anchor matter to the 50-byte strings that hold it.

1. Documents are packed into blocks, stored compressed in the checkpoint folder and read
   from there in sequence by every later step.
2. Each block asks, by hash range, which of its anchors occur in other blocks.
3. The strings around shared anchors are gathered by hash range.  There their collection
   Burrows-Wheeler order is built column by column: each round inserts one symbol of every
   string before its suffix, keeps the suffixes sorted and updates the common prefixes of
   neighbours.  Neighbours that share 50 bytes form a class, and whatever lies in a class
   with an earlier document is a repeat.
4. Each block joins its answers and cuts the covered bytes.

Within a block, of equal strings only the earliest document's is sent on, so thousands of
copies cost one string per block.  Hash ranges grow in number with the input and not in size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import read_table, stored

LENGTH = 50
ANCHOR = 16
PLACES = LENGTH - ANCHOR + 1  # places of an anchor in a string, and strings around an anchor
AROUND = LENGTH + PLACES - 1
BLOCK_BYTES = 2 << 20
RANGE_BYTES = 16 << 20  # text whose anchors go to one hash range, on average
PIECE = 1 << 16  # bytes hashed at a time; fits the processor's cache
LAST = np.iinfo(np.int64).max

BLOCK = "block long, ids array<long>, sizes array<long>, text binary"


def pack_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Blocks of whole documents, from ``doc_id`` and ``text`` (bytes)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        packer = zstandard.ZstdCompressor(level=3)
        ids, texts = [], []

        def packed() -> pa.RecordBatch:
            long = pa.list_(pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([ids], long), pa.array([[len(t) for t in texts]], long),
                 pa.array([packer.compress(b"".join(texts))])], ["block", "ids", "sizes", "text"])

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                texts.append(text.as_py() or b"")
                held += len(texts[-1])
                if held >= block_bytes:
                    yield packed()
                    ids, texts, held, number = [], [], 0, number + 1
        if ids:
            yield packed()

    return docs.mapInArrow(run, BLOCK)


def _one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows as Python values, so that one block at a time is in memory."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _unpacked(text: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(text), dtype=np.uint8)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of the ``length`` bytes from each place on; ``length`` is a power of two."""
    hashes, factor, size = _mixed(np.arange(1, 257, dtype=np.uint64))[data], 0x9E3779B97F4A7C15, 1
    while size < length:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        factor, size = factor * factor % (1 << 64), 2 * size
    return _mixed(hashes)


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``size`` neighbours."""
    reach = 1
    while 2 * reach <= size:
        values, reach = pick(values[:-reach], values[reach:]), 2 * reach
    return pick(values[:len(values) - (size - reach)], values[size - reach:])


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the strings that have the smallest hash in some 50 bytes."""
    found_places, found_hashes = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.uint64)]
    for begin in range(0, len(data), PIECE):
        # What lies ``PLACES`` before and after decides too.
        first = max(0, begin - PLACES)
        piece = data[first:begin + PIECE + PLACES + ANCHOR]
        if len(piece) < LENGTH:
            continue
        hashes = string_hashes(piece, ANCHOR)
        edge = np.zeros(PLACES - 1, dtype=np.uint64)
        least = np.concatenate([edge, _sliding(hashes, PLACES, np.minimum), edge])
        places = np.flatnonzero(_sliding(least, PLACES, np.maximum) == hashes)
        places = places[(places >= begin - first) & (places < begin - first + PIECE)]
        found_places.append(places + first)
        found_hashes.append(hashes[places])
    return np.concatenate(found_places), np.concatenate(found_hashes)


def _ranged(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Hash range in the upper 32 bits, and 32 other bits of the hash.

    Anchors have the smallest hashes around, so these are mixed again: ranges by the plain hash would put most
    anchors into the first few.
    """
    hashes = _mixed(hashes)
    place = ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    return (place << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def _by_range(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges in sorted ``values`` and where each begins."""
    return np.unique(values >> np.uint64(32), return_index=True)


def _asked(blocks: DataFrame, ranges: int) -> DataFrame:
    """Per block and hash range, its different anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = np.unique(_ranged(anchors(_unpacked(text.as_py()))[1], ranges))
                places, starts = _by_range(values)
                parts = np.split(values.astype(np.uint32), starts[1:]) if len(places) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array(places.astype(np.int64)), pa.array([block] * len(places), pa.int64()),
                     pa.array([part.tobytes() for part in parts], pa.binary())], ["range", "block", "anchors"])

    return blocks.select("block", "text").mapInArrow(run, "range long, block long, anchors binary")


def _shared(group: pd.DataFrame) -> pd.DataFrame:
    """For each anchor of each block, whether another block has it too."""
    parts = [np.frombuffer(part, dtype=np.uint32) for part in group["anchors"]]
    values = np.concatenate(parts)
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    found = np.empty(len(values), dtype=bool)
    found[order] = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    flags = np.split(found, np.cumsum([len(part) for part in parts])[:-1])
    return pd.DataFrame({"block": group["block"], "range": group["range"], "flags": [f.tobytes() for f in flags]})


STRINGS = "range long, block long, starts binary, which binary, docs binary, bounds binary, strings binary, repeats binary"


def _strings(blocks: DataFrame, ranges: int) -> DataFrame:
    """The strings around shared anchors, by hash range.

    ``starts``: places in the block; ``which``: the number of the string at each; and for each
    string ``docs``: its earliest document's id, and ``bounds``: first and end number of the
    50-byte strings that lie within the document.  What repeats an earlier document
    of the same block is known here: it goes to a range of its own with ``repeats`` filled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for row in _one_by_one(batches):
            data = _unpacked(row["text"])
            places, hashes = anchors(data)
            values, inverse, counts = np.unique(_ranged(hashes, ranges), return_inverse=True, return_counts=True)
            flags = b"".join(answer["flags"] for answer in sorted(row["answers"] or [], key=lambda a: a["range"]))
            shared = (np.frombuffer(flags, dtype=bool) | (counts > 1))[inverse]
            starts, values = places[shared] - (PLACES - 1), values[inverse][shared]
            # Bounds within the document that holds the anchor.
            ends = np.cumsum(row["sizes"])
            doc = np.searchsorted(ends, starts + PLACES - 1, side="right")
            first = np.maximum(0, ends[doc] - np.array(row["sizes"])[doc] - starts)
            end = np.minimum(PLACES, ends[doc] - LENGTH + 1 - starts)
            valid = end > first
            starts, values, doc, first, end = (a[valid] for a in (starts, values, doc, first, end))
            if not len(starts):
                continue
            ids = np.array([LAST if i is None else i for i in row["ids"]], dtype=np.int64)[doc]
            edge = np.zeros(PLACES - 1, dtype=np.uint8)
            strings = np.lib.stride_tricks.sliding_window_view(
                np.concatenate([edge, data, edge]), AROUND)[starts + PLACES - 1]
            bounds = np.stack([first, end], axis=1).astype(np.uint8)
            # Equal strings side by side, the earliest document first.
            whole = np.ascontiguousarray(np.concatenate([strings, bounds], axis=1))
            key = _mixed(whole[:, :80].view(np.uint64) @ _mixed(np.arange(7, 17, dtype=np.uint64))) + values
            order = np.lexsort((ids, key))
            heads = np.concatenate([[True], key[order][1:] != key[order][:-1]])
            head = np.empty(len(order), dtype=np.int64)
            head[order] = order[np.maximum.accumulate(np.where(heads, np.arange(len(order)), 0))]
            head = np.where((whole[head] == whole).all(axis=1), head, np.arange(len(order)))
            repeat = ids[head] < ids
            masks = (np.uint64(1) << end.astype(np.uint64)) - (np.uint64(1) << first.astype(np.uint64))
            rows = [(ranges + row["block"], row["block"], starts[repeat].astype(np.int32).tobytes(), b"", b"", b"", b"",
                     masks[repeat].tobytes())] if repeat.any() else []
            asked = np.flatnonzero(~repeat)
            asked = asked[np.argsort(values[asked] >> np.uint64(32), kind="stable")]
            numbers, begins = _by_range(values[asked])
            for number, chosen in zip(numbers.tolist(), np.split(asked, begins[1:])):
                sent, which = np.unique(head[chosen], return_inverse=True)
                rows.append((number, row["block"], starts[chosen].astype(np.int32).tobytes(),
                             which.astype(np.int32).tobytes(), ids[sent].tobytes(), bounds[sent].tobytes(),
                             packer.compress(strings[sent].T.tobytes()), b""))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * 2 + [pa.binary()] * 6)],
                ["range", "block", "starts", "which", "docs", "bounds", "strings", "repeats"])

    return blocks.mapInArrow(run, STRINGS)


def repeated_strings(columns: np.ndarray, docs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which of the 50-byte strings in each row an earlier document has at the same place, as bits.

    ``columns`` holds one row per symbol place, one column per string.  From the last place
    on, each round puts one symbol before every suffix: a stable sort by that symbol keeps
    the suffixes in order, and the common prefix of new neighbours is one more than the least
    among those between them.
    """
    order = np.arange(columns.shape[1])
    common = np.zeros(len(order) + 1, dtype=np.uint8)  # with the suffix before; one spare at the end
    found = np.zeros(len(order), dtype=np.uint64)
    for place in range(len(columns) - 1, -1, -1):
        symbols = columns[place][order]
        moved = np.argsort(symbols, kind="stable")
        between = np.repeat(moved, 2)[1:-1] + 1
        least = np.minimum.reduceat(common, between)[::2] if len(between) else between[:0]
        same = symbols[moved[1:]] == symbols[moved[:-1]]
        common[0], common[1:-1] = 0, np.where(same, least + 1, 0)
        order = order[moved]
        if place < PLACES:
            heads = common[:-1] < LENGTH
            inside = (bounds[order, 0] <= place) & (place < bounds[order, 1])
            earliest = np.minimum.reduceat(np.where(inside, docs[order], LAST), np.flatnonzero(heads))
            repeated = inside & (earliest[np.cumsum(heads) - 1] < docs[order])
            found[order[repeated]] |= np.uint64(1 << place)
    return found


def _repeats(group: pd.DataFrame) -> pd.DataFrame:
    """Repeated strings of one hash range, per block."""
    if group["repeats"].iloc[0]:
        return group[["block", "starts", "repeats"]]
    unpacker = zstandard.ZstdDecompressor()
    columns = np.concatenate([np.frombuffer(unpacker.decompress(part), dtype=np.uint8).reshape(AROUND, -1)
                              for part in group["strings"]], axis=1)
    docs = np.frombuffer(b"".join(group["docs"]), dtype=np.int64)
    bounds = np.frombuffer(b"".join(group["bounds"]), dtype=np.uint8).reshape(-1, 2)
    found = repeated_strings(columns, docs, bounds)
    parts = np.split(found, np.cumsum([len(docs) // 8 for docs in group["docs"]])[:-1])
    repeats = [part[np.frombuffer(which, dtype=np.int32)].tobytes() for part, which in zip(parts, group["which"])]
    return pd.DataFrame({"block": group["block"], "starts": group["starts"], "repeats": repeats})


def _cut(blocks: DataFrame) -> DataFrame:
    """Each document without its covered bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _one_by_one(batches):
            data = _unpacked(row["text"])
            change = np.zeros(len(data) + 1, dtype=np.int32)
            answers = row["answers"] or []
            starts = np.frombuffer(b"".join(answer["starts"] for answer in answers), dtype=np.int32)
            repeats = np.frombuffer(b"".join(answer["repeats"] for answer in answers), dtype=np.uint64)
            for place in range(PLACES):
                covered = starts[(repeats >> np.uint64(place)) & np.uint64(1) == 1] + place
                np.add.at(change, covered, 1)
                np.add.at(change, covered + LENGTH, -1)
            gone = np.cumsum(change[:-1]) > 0
            rows, end = [], 0
            for doc_id, size in zip(row["ids"], row["sizes"]):
                start, end = end, end + size
                removed = gone[start:end]
                spans = int(removed[:1].sum()) + int((removed[1:] & ~removed[:-1]).sum())
                rows.append((doc_id, size, int(removed.sum()), spans, data[start:end][~removed].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return blocks.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   block_bytes: int = BLOCK_BYTES, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per document with the bytes it keeps (``kept``) and counts of those removed.

    Null and empty texts have no bytes.  Rows with the same id are not earlier than one
    another; rows without an id come last.
    """
    blocks = stored(pack_blocks(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                            F.col(text_col).cast("binary").alias("text")),
                                block_bytes))
    n_bytes = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    ranges = 1 + n_bytes // range_bytes
    shared = _asked(blocks, ranges).groupBy("range").applyInPandas(_shared, "block long, range long, flags binary")
    flags = shared.groupBy("block").agg(F.collect_list(F.struct("range", "flags")).alias("answers"))
    strings = _strings(blocks.join(flags, "block", "left"), ranges)
    repeats = strings.groupBy("range").applyInPandas(_repeats, "block long, starts binary, repeats binary")
    answers = repeats.groupBy("block").agg(F.collect_list(F.struct("starts", "repeats")).alias("answers"))
    return _cut(blocks.join(answers, "block", "left"))


def repeated_bytes_report(spark: SparkSession, folder: str) -> DataFrame:
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
