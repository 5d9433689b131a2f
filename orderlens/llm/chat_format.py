"""Chat formatting: conversations as token ids with a mask of what the model learns to say.

A turn reads ``<turn>``, role, ``<text>``, text, ``</turn>``.  These three marks are reserved
ids after the vocabulary.  Roles and texts are encoded each by themselves, so no token
spans a mark, and the marks are spliced between them.  The places of all segments follow
from the running sum of their lengths, and so does the mask.

Where a text holds a mark itself, a backslash goes in after its ``<``.  If backslashes
stand there already, one more is added, so taking one away gives the text back.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tables import map_rows

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONGEST = 50_000  # characters encoded at a time; a longer text is encoded in pieces
MARKS = ("<turn>", "<text>", "</turn>")
LEARNED = "assistant"

PLAIN_MARK = re.compile(r"<(\\*)(turn>|text>|/turn>)")
ESCAPED_MARK = re.compile(r"<\\(\\*)(turn>|text>|/turn>)")


def escape(text: str) -> str:
    return PLAIN_MARK.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    return ESCAPED_MARK.sub(r"<\1\2", text)


class ChatTokenizer:
    """Byte-level tokens of any text, and one reserved id for each mark."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.first_mark = max(ranks.values()) + 1

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for start in range(0, len(text), LONGEST):
            ids += self.encoding.encode_ordinary(text[start:start + LONGEST])
        return ids

    def format(self, turns: list[dict], learn_end: bool = False) -> tuple[str, np.ndarray, np.ndarray]:
        """The text, the ids and the mask of one conversation."""
        pieces, segments = [], []
        for turn in turns:
            role, text = escape(turn["role"]), escape(turn["text"])
            pieces += [MARKS[0], role, MARKS[1], text, MARKS[2]]
            segments += [[self.first_mark], self.encode(role), [self.first_mark + 1], self.encode(text),
                         [self.first_mark + 2]]
        ends = np.cumsum([len(segment) for segment in segments], dtype=np.int64).reshape(-1, 5)
        learned = np.array([turn["role"] == LEARNED for turn in turns], dtype=bool)
        change = np.zeros(int(ends[-1, -1]) + 1 if len(ends) else 1, dtype=np.int64)
        np.add.at(change, ends[learned, 2], 1)
        np.add.at(change, ends[learned, 4 if learn_end else 3], -1)
        ids = np.fromiter((i for segment in segments for i in segment), dtype=np.int32, count=len(change) - 1)
        return "".join(pieces), ids, np.cumsum(change[:-1]) > 0

    def read(self, ids: list[int]) -> list[str]:
        """What stands between the marks, with its escapes taken back."""
        values = np.array(ids, dtype=np.int64)
        marks = np.flatnonzero(values >= self.first_mark).tolist()
        return [unescape(self.encoding.decode_bytes(ids[start:end]).decode())
                for start, end in zip([0, *(mark + 1 for mark in marks)], [*marks, len(ids)])]

    def turns(self, ids: list[int]) -> list[tuple[str, str]]:
        """Role and text of each turn, read back from the ids."""
        between = self.read(ids)  # before the turn, role, text, then the next turn
        return list(zip(between[1::3], between[2::3]))

    def learned(self, ids: list[int], mask: list[bool]) -> list[str]:
        """The text of each run of ids under the mask, without marks."""
        edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8))).tolist()
        return ["".join(self.read(ids[start:end])) for start, end in zip(edges[::2], edges[1::2])]


@lru_cache(maxsize=1)
def _tokenizer_of(vocabulary: bytes) -> ChatTokenizer:
    """The tokenizer of a vocabulary, built once in each Python worker."""
    return ChatTokenizer(vocabulary)


def _sent(frame: DataFrame, vocabulary_file: str | None):
    """The vocabulary, read on the driver and sent to the executors."""
    with open(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return frame.sparkSession.sparkContext.broadcast(file.read())


def format_chats(turns: DataFrame, learn_end: bool = False, vocabulary_file: str | None = None) -> DataFrame:
    """``conv_id``, ``formatted``, ``ids`` and ``loss_mask`` of each conversation.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``.  The mask covers what the
    assistant says, and with ``learn_end`` also the mark that ends its turn.  Null roles and
    texts are empty.  Turns without a number come first; equal numbers go by role and text,
    and repeated rows are turns like any others.  A conversation is one training example
    and thus one row, so it must fit into a task's memory.
    """
    vocabulary = _sent(turns, vocabulary_file)
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def maker():
        tokenizer = _tokenizer_of(vocabulary.value)
        return lambda said: tokenizer.format(said, learn_end)

    return map_rows(chats, 1, maker, "formatted string, ids array<int>, loss_mask array<boolean>")


def read_chats(formatted: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """``conv_id``, ``formatted``, ``turns`` and ``learned`` texts, read back from ids and mask."""
    vocabulary = _sent(formatted, vocabulary_file)

    def maker():
        tokenizer = _tokenizer_of(vocabulary.value)

        def read(ids: list[int], mask: list[bool]) -> tuple:
            return [{"role": role, "text": text} for role, text in tokenizer.turns(ids)], tokenizer.learned(ids, mask)

        return read

    return map_rows(formatted.select("conv_id", "formatted", "ids", "loss_mask"), 2, maker,
                    "turns array<struct<role:string,text:string>>, learned array<string>")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of the formatted conversations, all read back from their ids."""
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    learned = F.concat_ws("", "learned")
    return read_chats(format_chats(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
