"""SentencePiece encoding and decoding for merge-type vocabularies.

A text is a row of characters that are merged pairwise.  All adjacent pairs that form a
vocabulary piece wait in an agenda; the best score, then the leftmost pair, is merged
first, and the new symbol's pairs join the agenda.  Characters left without a piece are
written as bytes.

The short words of a batch are merged together: their agendas are the rows of one array, and
each turn merges the best pair of every row.  A long word has a heap of its own.  Both merge
in the same order.

No piece of such a vocabulary has a word mark after another character, so a text is the
sum of its words.  Each worker remembers the words it has merged.  All words that it
merges are also encoded by the sentencepiece library, and a difference stops the job.
"""

from __future__ import annotations

import heapq
import os
import re
import sys
from array import array
from bisect import bisect_right
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import map_rows, read_table

MARK = "▁"  # stands for a space
WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
REMEMBERED = 400_000  # words that a worker keeps
SHORT = 40  # characters
ROWS = 4096  # short words merged together
NEVER = np.iinfo(np.int32).max
MODEL = "piece_bpe_32k.model"


class PieceTokenizer:
    """Encoder and decoder of one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.begin, self.end = lib.bos_id(), lib.eos_id()
        self.pieces: dict[str, tuple[float, int]] = {}
        self.byte_ids = [0] * 256
        self.bytes_of: list[bytes] = []
        for i in range(lib.get_piece_size()):
            piece = lib.id_to_piece(i)
            if lib.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.bytes_of.append(bytes([int(piece[1:-1], 16)]))
            elif lib.is_control(i) or lib.is_unknown(i):
                self.bytes_of.append(b"")
            else:
                self.pieces[piece] = (-lib.get_score(i), i)
                self.bytes_of.append(piece.replace(MARK, " ").encode())
        if any(MARK in piece.lstrip(MARK) for piece in self.pieces):
            raise ValueError("the vocabulary has pieces that go over the end of a word")
        self.pairs = _Pairs(self.pieces, self.byte_ids)
        self.known = _Words(self)

    def merge(self, word: str) -> list[int]:
        """Ids of one word, its word mark included."""
        ids = []
        for symbol in self._merge_long(word):
            if found := self.pieces.get(symbol):
                ids.append(found[1])
            else:
                ids += [self.byte_ids[b] for b in symbol.encode()]
        return ids

    def _merge_long(self, word: str) -> list[str]:
        pieces = self.pieces
        symbols: list[str | None] = list(word)
        size = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = []
        for i in range(size - 1):
            if pair := pieces.get(word[i:i + 2]):
                agenda.append((pair[0], i, 2))
        heapq.heapify(agenda)
        while agenda:
            _, left, length = heapq.heappop(agenda)
            # A pair is out of date once either side was merged with something else.
            if symbols[left] is None or (right := after[left]) >= size or (
                    len(symbols[left]) + len(symbols[right]) != length):
                continue
            joined = symbols[left] + symbols[right]
            symbols[left], symbols[right] = joined, None
            after[left] = following = after[right]
            if following < size:
                before[following] = left
                if pair := pieces.get(joined + symbols[following]):
                    heapq.heappush(agenda, (pair[0], left, length + len(symbols[following])))
            if (previous := before[left]) >= 0 and (pair := pieces.get(symbols[previous] + joined)):
                heapq.heappush(agenda, (pair[0], previous, length + len(symbols[previous])))
        return [symbol for symbol in symbols if symbol is not None]

    def decode(self, ids: Iterable[int]) -> bytes:
        """UTF-8 text of ids, with the space that encoding puts in front."""
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Per text its ids between begin and end id, as little-endian 32-bit integers, and their text."""
        split = [words_of(text) for text in texts]
        self.known.learn(set().union(*split))
        begin, end = array("I", [self.begin]).tobytes(), array("I", [self.end]).tobytes()
        packed = [b"".join([begin, *map(self.known.ids.__getitem__, words), end]) for words in split]
        return [(ids, self.decode(memoryview(ids).cast("I"))[1:]) for ids in packed]


def words_of(text: str) -> list[str]:
    """The words of a text, each without the mark in front of it."""
    if not text:
        return []
    if "  " in text or MARK in text or text[0] == " " or text[-1] == " ":
        return [word[1:] for word in WORDS.findall(MARK + text.replace(" ", MARK))]
    return text.split(" ")


class _Pairs:
    """The pairs of symbols that form a piece, and the merging of many short words by them.

    The symbol of a piece is its id; a character that isn't a piece comes after all ids.
    """

    def __init__(self, pieces: dict[str, tuple[float, int]], byte_ids: list[int]):
        self.byte_ids = byte_ids
        self.first = 1 + max((i for _, i in pieces.values()), default=0)
        self.size = self.first + sys.maxunicode + 1
        self.symbols = np.arange(self.first, self.size)
        for piece, (_, i) in pieces.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i

        def symbol(text: str) -> int | None:
            return pieces[text][1] if text in pieces else self.first + ord(text) if len(text) == 1 else None

        # Places in the order of scores; equal scores share one, so the leftmost of them goes first.
        places = {score: place for place, score in enumerate(sorted({score for score, _ in pieces.values()}))}
        found = [(np.iinfo(np.int64).max, NEVER, 0)]
        for piece, (score, i) in pieces.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    found.append((left * self.size + right, places[score], i))
        keys, order, joined = zip(*sorted(found))
        self.keys, self.order, self.joined = np.array(keys), np.array(order, dtype=np.int32), np.array(joined)

    def _find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the order of scores (``NEVER`` if not a piece) and piece of each pair."""
        wanted = left * self.size + right
        at = np.searchsorted(self.keys, wanted)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), self.order[at], NEVER), self.joined[at]

    def merge(self, words: list[str]) -> list[bytes]:
        """Packed ids of words, a word mark put before each; a turn merges the best pair of every word."""
        lengths = np.array([len(word) for word in words]) + 1
        # One more column than the longest word needs: -1 ends every row.
        symbols = np.full((len(words), int(lengths.max()) + 2), -1)
        symbols[np.arange(symbols.shape[1]) < lengths[:, None]] = self.symbols[
            np.frombuffer((MARK + MARK.join(words)).encode("utf-32-le"), dtype="<u4")]
        agenda, _ = self._find(symbols[:, :-1], symbols[:, 1:])
        merged = symbols.copy()
        open_rows = np.arange(len(words))
        while True:
            best = agenda.argmin(axis=1)
            more = agenda[np.arange(len(best)), best] != NEVER
            if not more.all():
                merged[open_rows[~more], :symbols.shape[1]] = symbols[~more]
                merged[open_rows[~more], symbols.shape[1]:] = -1
                symbols, agenda, best, open_rows = symbols[more], agenda[more], best[more], open_rows[more]
            if not len(open_rows):
                break
            rows = np.arange(len(best))
            _, joined = self._find(symbols[rows, best], symbols[rows, best + 1])
            # What stands right of the pair moves one place to the left.
            places = np.arange(symbols.shape[1] - 1)
            symbols = np.where(places > best[:, None], symbols[:, 1:], symbols[:, :-1])
            agenda = np.where(places[:-1] > best[:, None], agenda[:, 1:], agenda[:, :-1])
            symbols[rows, best] = joined
            agenda[rows, best], _ = self._find(joined, symbols[rows, best + 1])
            inner = best > 0
            rows, best = rows[inner], best[inner]
            agenda[rows, best - 1], _ = self._find(symbols[rows, best - 1], symbols[rows, best])
        filled = merged >= 0
        ends = np.cumsum(filled.sum(axis=1)).tolist()
        packed = merged[filled].astype("<u4").tobytes()
        results = [packed[4 * start:4 * end] for start, end in zip([0, *ends], ends)]
        for row in np.flatnonzero((merged >= self.first).any(axis=1)).tolist():
            results[row] = array("I", self._with_bytes(merged[row, filled[row]].tolist())).tobytes()
        return results

    def _with_bytes(self, symbols: list[int]) -> Iterable[int]:
        for symbol in symbols:
            if symbol < self.first:
                yield symbol
            else:
                yield from (self.byte_ids[b] for b in chr(symbol - self.first).encode())


class _Words:
    """Packed ids of the words merged so far."""

    def __init__(self, tokenizer: PieceTokenizer):
        self.tokenizer, self.ids = tokenizer, {}

    def learn(self, words: set[str]) -> None:
        """Merge the new ones of ``words`` and compare them with the library.

        When there are too many words, all are forgotten first.
        """
        if len(self.ids) > REMEMBERED:
            self.ids.clear()
        new = sorted(words.difference(self.ids), key=len)
        n_short = bisect_right(new, SHORT, key=len)
        for start in range(0, n_short, ROWS):
            part = new[start:min(start + ROWS, n_short)]
            self.ids.update(zip(part, self.tokenizer.pairs.merge(part)))
        for word in new[n_short:]:
            self.ids[word] = array("I", self.tokenizer.merge(MARK + word)).tobytes()
        new = [word for word in new if word]  # the library has no text of a mark alone
        for word, expected in zip(new, self.tokenizer.library.encode(new, num_threads=1)):
            if self.ids[word] != array("I", expected).tobytes():
                raise ValueError(f"encoding differs from the library's for {word[:100]!r}")


@lru_cache(maxsize=1)
def tokenizer_of(model: bytes) -> PieceTokenizer:
    """The tokenizer of a model, built once in each Python worker, which keeps its words from task to task."""
    return PieceTokenizer(model)


def tokenize(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``n_tokens``, ``token_ids`` (packed little-endian 32-bit integers) and ``decoded`` per document.

    Null and empty texts have the begin and end id only.  The model file is read on the
    driver and sent to the executors; by default it is the one in ``TOKENIZER_DIR``.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def maker():
        tokenizer = tokenizer_of(model.value)

        def encode(texts: list[str | None]) -> list[tuple]:
            return [(len(ids) // 4, ids, decoded.decode())
                    for ids, decoded in tokenizer.encode([text or "" for text in texts])]

        return encode

    return map_rows(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), 1, maker,
                    "n_tokens long, token_ids binary, decoded string", together=True)


def tokens_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the corpus, with digests of the ids and of the decoded text."""
    return tokenize(read_table(spark, folder, "documents")).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
