"""Merkle manifest: one digest for a data set, and a proof for each of its documents.

The documents of each language form a tree in the order of their ids, and the roots of
these trees form one more tree.  ``FANOUT`` neighbours are hashed into their parent; the
last parent of a level may have fewer children.

Leaves are packed into aligned blocks of a bounded size, so a language with most of the
documents is many blocks.  Above the blocks, their nodes climb by a butterfly exchange: in
each round, the blocks that stand at the same place in neighbouring subtrees send each
other the roots of these subtrees, and each hashes the common parent for itself.  After
the last round, every block holds its upper proof, and nothing has to be sent back down.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tables import map_rows, stored
from orderlens.operators.ranking import rank_within_groups

FANOUT = 2
BLOCK_LEVELS = 12  # levels of a tree that lie within one block
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

PROOF = "array<struct<before:string,after:string>>"  # the joined digests on both sides of a node, from the leaf up


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each with its length in bytes; a null is ``-``."""
    values = [value.cast("string") for value in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
                             for value in values]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def _parents(nodes: list[str], fanout: int) -> list[str]:
    return [sha256("".join(nodes[i:i + fanout]).encode()).hexdigest() for i in range(0, len(nodes), fanout)]


def _beside(nodes: list[str], place: int, fanout: int) -> dict[str, str]:
    first = place - place % fanout
    return {"before": "".join(nodes[first:place]), "after": "".join(nodes[place + 1:first + fanout])}


def _levels(leaves: list[str], height: int, fanout: int) -> list[list[str]]:
    """The nodes of a block from its leaves up to the one at ``height``."""
    levels = [leaves]
    for _ in range(height):
        levels.append(_parents(levels[-1], fanout))
    return levels


def _exchange(blocks: DataFrame, span: int, fanout: int) -> DataFrame:
    """One round: subtrees of ``span`` blocks swap their roots with their neighbours.

    Each block's partner in a neighbouring subtree has the same place there.  The last
    subtree may have fewer blocks; these serve the missing places in turn.
    """
    subtree, place = F.floor(F.col("block") / span), F.col("block") % span
    members = F.least(F.lit(span), F.col("n_blocks") - subtree * span)
    first = subtree - subtree % fanout
    last = F.least(first + (fanout - 1), F.floor((F.col("n_blocks") - 1) / span))
    sent = (blocks.withColumn("subtree", subtree)
            .withColumn("place", F.explode(F.sequence(place, F.lit(span - 1), members)))
            .withColumn("target", F.explode(F.sequence(first, last)))
            .withColumn("to", F.col("target") * span + F.col("place"))
            .where(F.col("to") < F.col("n_blocks")))
    own = F.col("to") == F.col("block")
    met = sent.groupBy("tree", F.col("to").alias("block"), "n_blocks").agg(
        F.sort_array(F.collect_list(F.struct("subtree", "node"))).alias("nodes"),
        F.max(F.when(own, F.col("proof"))).alias("proof"))
    here = F.floor(F.col("block") / span)

    def joined(nodes: Column) -> Column:
        return F.array_join(F.transform(nodes, lambda n: n["node"]), "")

    beside = F.struct(joined(F.filter("nodes", lambda n: n["subtree"] < here)).alias("before"),
                      joined(F.filter("nodes", lambda n: n["subtree"] > here)).alias("after"))
    # A finished tree has one subtree and stays as it is.
    done = F.col("n_blocks") <= span
    return met.select("tree", "block", "n_blocks",
                      F.when(done, F.element_at("nodes", 1)["node"]).otherwise(F.sha2(joined(F.col("nodes")), 256)).alias("node"),
                      F.when(done, F.col("proof")).otherwise(F.concat("proof", F.array(beside))).cast(PROOF).alias("proof"))


def prove(leaves: DataFrame, order: str, fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> tuple[DataFrame, DataFrame]:
    """Blocks of leaves, and each block's upper proof.

    ``leaves`` is a stored table of ``tree``, the column ``order``, ``leaf`` and any others.  The blocks hold
    ``tree``, ``block``, ``height`` and ``leaves`` (all columns of each leaf).  The proofs hold ``tree``, ``block``,
    ``node`` (the root of the tree) and ``proof``.  Leaves of equal order go by their digest.
    """
    # The row's own number tells equal rows apart, so that no two share a rank.
    ranked = rank_within_groups(
        leaves.withColumn("number", F.monotonically_increasing_id()).withColumn("key", F.struct(order, "leaf", "number")),
        ["tree"], "key", "number", descending=False, rank="position", size="n_leaves")
    size = fanout ** block_levels
    placed = ranked.withColumn("position", F.col("position") - 1)
    rows = F.struct("position", *leaves.drop("tree").columns)
    # Trees of one block end where a single node is left.
    height = F.size(F.filter(F.array(*[F.lit(fanout ** level) for level in range(block_levels)]),
                             lambda width: width < F.col("n_leaves")))
    blocks = stored(placed.groupBy("tree", F.floor(F.col("position") / size).alias("block"), "n_leaves")
                    .agg(F.sort_array(F.collect_list(rows)).alias("leaves"))
                    .select("tree", "block", F.ceil(F.col("n_leaves") / size).alias("n_blocks"), height.alias("height"), "leaves"))

    def maker():
        return lambda nodes, levels: (_levels(nodes, levels, fanout)[-1][0],)

    tops = map_rows(blocks.select("tree", "block", "n_blocks", F.col("leaves.leaf").alias("nodes"), "height"), 3, maker, "node string")
    tops = stored(tops.withColumn("proof", F.array().cast(PROOF)))
    most, span = tops.agg(F.max("n_blocks")).first()[0] or 0, 1
    while span < most:
        tops, span = _exchange(tops, span, fanout), span * fanout
    return blocks, tops.select("tree", "block", "node", "proof")


def _with_proofs(blocks: DataFrame, fanout: int) -> DataFrame:
    """One row per leaf: its columns, and its proof up to the root of all.  ``blocks`` has ``upper``."""
    def maker():
        def lower(nodes: list[str], height: int) -> tuple:
            levels = _levels(nodes, height, fanout)[:-1]
            return ([[_beside(level, place // fanout ** up, fanout) for up, level in enumerate(levels)]
                     for place in range(len(nodes))],)

        return lower

    found = map_rows(blocks.select("subroot", "root", "upper", "leaves", F.col("leaves.leaf").alias("nodes"), "height"),
                     4, maker, f"lower array<{PROOF}>")
    return (found.select("subroot", "root", "upper", F.explode(F.arrays_zip("leaves", "lower")).alias("row"))
            .select("row.leaves.*", "subroot", "root", F.concat("row.lower", "upper").alias("proof")).drop("position"))


def add_proofs(leaves: DataFrame, group: str, order: str, fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The rows of ``leaves`` with ``subroot``, ``root`` and ``proof``.

    Rows of equal ``group`` form a tree in the order of ``order``; the groups' roots form the
    upper tree, the null group first.  ``leaf`` holds each row's digest.
    """
    # An empty text is a group of its own, after the null one.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    # Stored, as sorting by ranges reads the rows twice and the digests cost the most.
    blocks, proofs = prove(stored(leaves.withColumn("tree", tree)), order, fanout, block_levels)
    proofs = stored(proofs)
    groups = stored(proofs.where(F.col("block") == 0).select(
        F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("node").alias("leaf")))
    upper_blocks, upper_proofs = prove(groups, "name", fanout, block_levels)
    above = stored(_with_proofs(
        upper_blocks.join(upper_proofs.select("tree", "block", F.col("node").alias("root"), F.col("proof").alias("upper")), ["tree", "block"])
        .withColumn("subroot", F.lit(None).cast("string")), fanout)).select(
            F.col("name").alias("tree"), F.col("leaf").alias("subroot"), "root", F.col("proof").alias("over"))
    joined = (proofs.join(above, "tree").select("tree", "block", "subroot", "root", F.concat("proof", "over").alias("upper")))
    return _with_proofs(blocks.join(joined, ["tree", "block"]), fanout)


def check_documents(docs: DataFrame, received: dict[str, str]) -> DataFrame:
    """The manifest of ``docs``, and whether what was received of each document is still the same.

    ``received`` names, for a field of the documents, the column that holds its value as
    received; all other fields count as unchanged.  A document is verified when its leaf as
    received leads to the root by the proof of the original.  Rows with the same id are leaves
    of their own; rows without an id come first.
    """
    leaves = docs.select("doc_id", "lang", leaf_digest(*[F.col(name) for name in FIELDS]).alias("leaf"),
                         leaf_digest(*[F.col(received.get(name, name)) for name in FIELDS]).alias("received"))
    folded = folded_root(F.col("received"), F.col("proof"))
    return (add_proofs(leaves, "lang", "doc_id").withColumn("folded_root", folded)
            .select("doc_id", "leaf", "subroot", "root",
                    F.sha2(F.array_join(F.transform("proof", lambda p: F.concat(p["before"], p["after"])), ""), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
