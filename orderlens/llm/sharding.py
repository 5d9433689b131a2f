"""Shards of nearly equal size by sampled splitters.

Records are ordered by a key: the hash of their text, then their id, so equal texts lie
side by side.  A size-weighted sample of keys gives splitters at its quantiles, which cut
the records into more ranges than there are shards.  Ranges found to hold too many bytes
are sampled again and subdivided.  Running totals within each range, added to the totals
of the ranges before it, then place every record exactly: a shard is an equal share of all
bytes, and a group of copies larger than a shard spreads over several.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import read_table, stored

SHARDS = 40
ROW_BYTES = 16  # what a record takes beside its text
RANGES_PER_SHARD = 4
SAMPLES_PER_RANGE = 50
MOST_SUBDIVISIONS = 4
SAMPLE_SEED = 7


def _in_range(splitters: list) -> Column:
    """Number of splitters at or below the record's key."""
    if not splitters:
        return F.lit(0)
    bounds = F.array(*[F.struct(F.lit(row.key).cast("long").alias("key"), F.lit(row.doc_id).alias("doc_id"))
                       for row in splitters])
    return F.size(F.filter(bounds, lambda bound: bound <= F.struct("key", "doc_id")))


def _sampled(keyed: DataFrame, n_bytes: int, n_ranges: int, seed: int) -> list:
    """Quantiles of a sample in which each record's chance is in proportion to its size."""
    chance = F.col("size") * (n_ranges * SAMPLES_PER_RANGE / max(1, n_bytes))
    drawn = keyed.where(F.rand(seed) < chance).select("key", "doc_id").orderBy("key", "doc_id").collect()
    return drawn[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]


def splitters(keyed: DataFrame, n_ranges: int) -> list:
    """Keys that cut ``keyed`` into ranges of bounded size; at most a few times ``n_ranges``."""
    total = keyed.agg(F.sum("size")).first()[0] or 0
    most = 2 * total / n_ranges
    found = _sampled(keyed, total, n_ranges, SAMPLE_SEED)
    for turn in range(1, MOST_SUBDIVISIONS):
        ranged = keyed.withColumn("range", _in_range(found))
        full = [(row["range"], row.bytes) for row in ranged.groupBy("range").agg(
            F.sum("size").alias("bytes"), F.countDistinct("key", "doc_id").alias("keys")).where(
            (F.col("bytes") > most) & (F.col("keys") > 1)).collect()]
        if not full:
            break
        n_bytes = sum(size for _, size in full)
        more = _sampled(ranged.where(F.col("range").isin([place for place, _ in full])), n_bytes,
                        max(2, round(4 * n_bytes / most)), SAMPLE_SEED + turn)
        found = sorted({*found, *more}, key=lambda row: (row.key, row.doc_id is not None, row.doc_id))
    return found


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per record with its ``shard`` and its ``slot`` in it, counted from 0.

    Shards differ in bytes by the size of one record at most.  A null text has no bytes.
    Repeated rows are placed like any others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = stored(docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")))
    ranged = keyed.withColumn("range", _in_range(splitters(keyed, shards * RANGES_PER_SHARD)))
    # A row per range, so one task can add them up.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
              .select("range", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                      F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
                      F.sum("bytes").over(Window.orderBy(F.lit(1)).rowsBetween(
                          Window.unboundedPreceding, Window.unboundedFollowing)).alias("total")))
    inside = Window.partitionBy("range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    middle = 2 * (F.col("bytes_before") + F.col("bytes_here")) - F.col("size")
    placed = stored(
        ranged.withColumn("bytes_here", F.sum("size").over(inside)).withColumn("row_here", F.count("*").over(inside))
        .join(starts, "range")
        .select("doc_id", "size", "text_crc32",
                (F.col("rows_before") + F.col("row_here")).alias("row"),
                F.floor(middle * shards / (2 * F.col("total"))).cast("int").alias("shard")))
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(firsts, "shard").select("doc_id", "size", "text_crc32", "shard",
                                               (F.col("row") - F.col("first")).alias("slot"))


def shards_report(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus in 40 shards of nearly equal bytes; the number of shards can't grow in place."""
    return assign_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
