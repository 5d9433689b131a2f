"""Spelling variants: words one edit apart, found by walking a trie of all words.

The trie is a table of edges, dealt out over the cluster by node.  A node is kept where
words part or end; what lies between two nodes is the label of one edge, so long words
take few steps.  Each word walks the trie as states (word, position, node), which begin with
one edit: where another word parts from it, a letter is left out or replaced.  Each turn joins
all states with the edges of their nodes, whose labels must agree with the next letters of
the word.  A state that ends where a word ends has found a neighbour.

Near its root a trie branches at every letter.  There are thus two tries, of the words and
of the words reversed, and a walk starts behind the middle of its own word.  Whatever
differs lies there in one of the two.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tables import ROWS_AT_ONCE, stored

RUNS = re.compile("[a-zÀ-ÿ]+")
LEAST_LETTERS = 6
LEAST_COUNT = 5
TIMES = 5  # how much more often a form occurs than its variant
HELD_WORDS = 200_000  # different words that a task counts before it passes them on


def lowered(text: str | None) -> str:
    """The text with A-Z in lower case; other capitals stay."""
    return (text or "").encode().lower().decode()


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each run of Latin letters occurs in all whole texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                for text in batch.column(0).slice(start, ROWS_AT_ONCE):
                    counts.update(RUNS.findall(lowered(text.as_py())))
                    if len(counts) > HELD_WORDS:
                        yield counted()
                        counts.clear()
        yield counted()

    return docs.select(text_col).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(start: Column | int, n: Column | int) -> Column:
    """``n`` letters of ``text`` from place ``start`` on, counted from 0."""
    return F.substring("text", F.lit(start) + 1, F.lit(n))


def _middle(length: Column) -> Column:
    return F.floor((length - 1) / 2).cast("int")


def trie_paths(words: DataFrame) -> DataFrame:
    """The way of each word (``text``, ``backward``) through the trie, from its middle on.

    ``path`` holds the depth of each node, the node and the letters that follow it; ``ends``
    tells that a word ends there.
    """
    length = F.length("text")
    prefixes = (words.withColumn("depth", F.explode(F.sequence(_middle(length), length)))
                .select("text", "backward", "depth", F.xxhash64("backward", _letters(0, F.col("depth"))).alias("node"),
                        _letters(F.col("depth"), 1).alias("letter"), (F.col("depth") == _middle(length)).alias("starts")))
    # Words part where different letters follow; after the last letter comes the empty one.
    kept = (prefixes.groupBy("node").agg(F.collect_set("letter").alias("letters"), F.max("starts").alias("starts"))
            .select("node", "starts", F.array_join("letters", "").alias("letters"), F.size("letters").alias("ways"),
                    F.array_contains("letters", "").alias("ends"))
            .where((F.col("ways") > 1) | F.col("ends") | F.col("starts")))
    return (prefixes.select("text", "backward", "depth", "node").join(kept, "node").groupBy("text", "backward")
            .agg(F.sort_array(F.collect_list(F.struct("depth", "node", "letters", "ends"))).alias("path")))


def trie_edges(paths: DataFrame) -> DataFrame:
    """``node``, ``letter`` and ``label`` of each edge, and its ``child`` with the letters that follow and the word that ends there."""
    steps = paths.withColumn("place", F.explode(F.sequence(F.lit(2), F.size("path")))).where(F.col("place") <= F.size("path"))
    here, then = F.element_at("path", F.col("place") - 1), F.element_at("path", F.col("place"))
    return (steps.select(here["node"].alias("node"), _letters(here["depth"], 1).alias("letter"),
                         _letters(here["depth"], then["depth"] - here["depth"]).alias("label"), then["node"].alias("child"),
                         then["letters"].alias("letters"), F.when(then["ends"], _letters(0, then["depth"])).alias("found"))
            .dropDuplicates(["node", "letter"]))


def _arrived(moved: DataFrame) -> DataFrame:
    """The states that can go on from their new node, and those that end where a word ends."""
    rest = _letters(F.col("position"), 1)
    return stored(moved.where(F.when(rest == "", F.col("found").isNotNull()).otherwise(F.contains("letters", rest)))
                  .select("text", "backward", F.col("child").alias("node"), "position", F.when(rest == "", F.col("found")).alias("found")))


def _with_one_edit(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """The states right after an edit: a letter left out, or a greater one in its place.

    Where two words part, one of them has the greater letter or is the longer one, so each
    pair is found from one side.
    """
    size, depth = F.length("label"), F.col("depth")
    replaced = (F.col("letter") > F.col("own")) & (_letters(depth + 1, size - 1) == F.substring("label", F.lit(2), size - 1))
    left_out = _letters(depth + 1, size) == F.col("label")
    return _arrived(
        paths.select("text", "backward", F.explode("path").alias("at")).select("text", "backward", "at.depth", "at.node")
        .withColumn("own", _letters(depth, 1)).where(F.col("own") != "")
        .join(edges, "node").where((F.col("letter") != F.col("own")) & (replaced | left_out))
        .withColumn("position", F.explode(F.concat(F.when(replaced, F.array(depth + size)).otherwise(F.array()),
                                                   F.when(left_out, F.array(depth + 1 + size)).otherwise(F.array())))))


def neighbours(words: DataFrame) -> DataFrame:
    """``word`` and ``near``: all pairs of different words that are one edit apart, in both directions."""
    both = words.select(F.explode(F.array(
        F.struct(F.col("word").alias("text"), F.lit(False).alias("backward")),
        F.struct(F.reverse("word").alias("text"), F.lit(True).alias("backward")))).alias("way")).select("way.*")
    paths = stored(trie_paths(both))
    edges = stored(trie_edges(paths))
    # Without its last letter, a word may be another one on its own way.
    before = F.element_at("path", -2)
    pairs = paths.where((F.size("path") > 1) & before["ends"] & (before["depth"] == F.length("text") - 1)).select(
        "text", "backward", _letters(0, before["depth"]).alias("found"))
    states = _with_one_edit(paths, edges)
    while not states.isEmpty():
        pairs = pairs.unionByName(states.where(F.col("found").isNotNull()).select("text", "backward", "found"))
        # What follows the edit has to be the same.
        size = F.length("label")
        waiting = states.where(F.col("found").isNull()).drop("found").withColumn("letter", _letters(F.col("position"), 1))
        states = _arrived(waiting.join(edges, ["node", "letter"]).where(_letters(F.col("position"), size) == F.col("label"))
                          .withColumn("position", F.col("position") + size))
    plain = [F.when(F.col("backward"), F.reverse(name)).otherwise(F.col(name)) for name in ("text", "found")]
    # Nodes are hashes, so the words are compared once more.
    found = pairs.select(plain[0].alias("word"), plain[1].alias("near")).where(F.levenshtein("word", "near", 1) == 1).distinct()
    return found.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"))))
                        .alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the last of the forms that follow from each word that has one.

    Each turn doubles the steps taken, and every step multiplies the count, so there are few.
    """
    found = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = found.join(found.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        further = stored(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        found = further.drop("moved")
        if further.where("moved").isEmpty():
            return found


def group_spellings(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS,
                    least_count: int = LEAST_COUNT, times: int = TIMES) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of each word of the corpus.

    Words have ``least_letters`` letters and occur ``least_count`` times or more.  A word's
    form is the most frequent word one edit away, if that is ``times`` as frequent; of equally
    frequent ones it is the first in code-point order.  Null and empty texts have no words.
    """
    words = stored(count_words(docs, text_col).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)))
    near = neighbours(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    frequent = -F.col("best.rank") >= times * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.rank")).alias("form_n")))
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
