"""Ranking operators that stay distributed.

``rank_within_groups`` is SQL's RANK within groups computed the same way,
so one very large group does not end up in a single window task.

``equal_count_buckets`` is an exact NTILE over a whole table without putting
every row into one window partition: rows are range-partitioned on the sort
key, each partition is numbered locally, and partition offsets (one row per
partition, so a proven size bound) are broadcast back.

``top_per_group`` keeps the best rows per group with ``rank``; Spark plans it
as a partial ``WindowGroupLimit`` before the shuffle, so a hot group sends at
most ``k`` tied rows per map task across the network.

``tied_favourites`` finds, per key, every label reaching the largest total and
joins them alphabetically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import checkpoint_dir

_ID_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _order_exprs(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def global_positions(df: DataFrame, order: Sequence[str | Column], position: str = "position",
                     total: str = "total", num_partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in ``order`` and the row count.

    ``order`` must be a total order (end it with a unique key) for the result
    to be repeatable.  The range-partitioned, locally sorted rows are written
    to the checkpoint folder once, so the partition ids and local row numbers
    used for the offsets and for the final join are the same rows.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _order_exprs(order)
    ranged = (df.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    pid = F.shiftright(F.col("_mid"), _ID_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ID_BITS) - 1))
    ranged = ranged.withColumn("_pid", pid).withColumn("_local", local)
    per_partition = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per range partition: a window without partitioning is fine here.
    offsets = per_partition.select(
        "_pid",
        F.coalesce(F.sum("_rows").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias(total),
    )
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(position, F.col("_offset") + F.col("_local"))
            .drop("_mid", "_pid", "_local", "_offset"))


def bucket_of(position: str | Column, total: str | Column, buckets: int) -> Column:
    """NTILE bucket (1-based) of a 0-based position among ``total`` rows.

    Buckets are consecutive, differ in size by at most one, and the larger
    ones come first, exactly as SQL's NTILE assigns them.
    """
    i = F.col(position) if isinstance(position, str) else position
    n = F.col(total) if isinstance(total, str) else total
    q = F.floor(n / buckets).cast("long")
    r = (n - q * buckets).cast("long")
    big = q + 1
    head = r * big
    return (F.when(i < head, F.floor(i / big) + 1)
            .otherwise(r + F.floor((i - head) / F.greatest(q, F.lit(1))) + 1)
            .cast("int"))


def equal_count_buckets(df: DataFrame, order: Sequence[str | Column], buckets: int,
                        name: str = "bucket", num_partitions: int | None = None) -> DataFrame:
    """Exact NTILE(``buckets``) over all rows of ``df`` in ``order``."""
    ranked = global_positions(df, order, "_pos", "_n", num_partitions)
    return ranked.withColumn(name, bucket_of("_pos", "_n", buckets)).drop("_pos", "_n")


def equal_count_buckets_per_group(df: DataFrame, group: str, order: Sequence[str], buckets: int,
                                  name: str = "bucket", num_partitions: int | None = None) -> DataFrame:
    """Exact NTILE(``buckets``) in ``order`` within each value of ``group``.

    For few groups of any size: rows are numbered over the whole table, and each group's first
    number and size (one row per group) are joined back.  ``group`` must not be null.
    """
    ranked = global_positions(df, [group, *order], "_pos", "_n", num_partitions).drop("_n")
    sizes = ranked.groupBy(group).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_size"))
    return (ranked.join(sizes, group)
            .withColumn(name, bucket_of(F.col("_pos") - F.col("_start"), "_size", buckets))
            .drop("_pos", "_start", "_size"))


def rank_within_groups(df: DataFrame, group: Sequence[str], value: str, tie: str,
                       descending: bool = True, rank: str = "rank", size: str = "group_size",
                       total: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """SQL ``RANK()`` of ``value`` within each group, plus the group's row count.

    Equivalent to ``rank().over(Window.partitionBy(group).orderBy(value))``
    and ``count().over(Window.partitionBy(group))``, but a large group is
    spread over many tasks: rows are range-partitioned on (group, value,
    tie), numbered locally, and shifted by the counts of the same group in
    earlier partitions (a table with at most one row per partition and
    group).  Tied values share the position of their first row.  Null group
    values form one group.  ``tie`` must make the order total; with
    ``total`` the group's sum of ``value`` is added too.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    val = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    keys = [F.col(g).asc_nulls_first() for g in group] + [val, F.col(tie).asc()]
    ranged = (df.withColumn("_g", F.struct(*group))
              .repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True)
              .withColumn("_pid", F.shiftright(F.col("_mid"), _ID_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _ID_BITS) - 1))))
    aggs = [F.count(F.lit(1)).alias("_c"), F.min("_local").alias("_first_local")]
    if total:
        aggs.append(F.sum(value).alias("_s"))
    parts = ranged.groupBy("_pid", "_g").agg(*aggs)
    # At most one row per (range partition, group) reaches these windows.
    earlier = Window.partitionBy("_g").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("_g")
    cols = [F.col("_pid"), F.col("_g"), F.col("_first_local"),
            F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_before"),
            F.sum("_c").over(whole).alias(size)]
    if total:
        cols.append(F.sum("_s").over(whole).alias(total))
    positioned = (ranged.join(parts.select(*cols), ["_pid", "_g"])
                  .withColumn("_pos", F.col("_before") + F.col("_local") - F.col("_first_local"))
                  .withColumn("_gv", F.struct("_g", F.col(value))))
    # A run of tied values starts at its smallest position.
    runs = positioned.groupBy("_gv").agg(F.min("_pos").alias("_run_first"))
    return (positioned.join(runs, "_gv")
            .withColumn(rank, F.col("_run_first") + 1)
            .drop("_g", "_gv", "_mid", "_pid", "_local", "_first_local", "_before", "_pos",
                  "_run_first"))


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """Rows whose rank in their group is at most ``k``; ties are kept."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).filter(F.col(rank_col) <= k)


def tied_favourites(totals: DataFrame, key: str, label: str, amount: str,
                    sep: str = ", ") -> DataFrame:
    """Per ``key``: the largest ``amount`` and every ``label`` reaching it.

    ``totals`` holds one row per (key, label).  Only the tied leaders survive
    the partial rank limit, so the collected list per key is the tie itself.
    Returns ``key, labels, top_amount, tied``.
    """
    leaders = top_per_group(totals, [key], [F.col(amount).desc()], 1, "_r")
    return leaders.groupBy(key).agg(
        F.array_join(F.array_sort(F.collect_list(label)), sep).alias("labels"),
        F.max(amount).alias("top_amount"),
        (F.count(F.lit(1)) > 1).alias("tied"),
    )


def percentiles_within_groups(df: DataFrame, group: Sequence[str], value: str, fractions: dict[str, float]) -> DataFrame:
    """Exact percentiles of ``value`` per group, interpolated between neighbours; one column per name.

    Of n sorted values counted from 0, percentile p lies at p * (n - 1).  The values are
    ranked by :func:`rank_within_groups`, so a group of any size is spread over many tasks and only the
    values beside each percentile are gathered.  Rows with a null value must be left out before.
    """
    numbered = df.select(*group, value).withColumn("_row", F.monotonically_increasing_id()) \
        .withColumn("_key", F.struct(value, "_row"))
    ranked = rank_within_groups(numbered, group, "_key", "_row", descending=False, rank="_rank", size="_size")
    place = F.col("_rank") - 1
    found = []
    for name, fraction in fractions.items():
        at = F.lit(float(fraction)) * (F.col("_size") - 1)
        low = F.floor(at)
        lower, upper = F.max(F.when(place == low, F.col(value))), F.max(F.when(place == low + 1, F.col(value)))
        found.append((lower + F.coalesce((upper - lower) * F.max(at - low), F.lit(0))).alias(name))
    return ranked.groupBy(*group).agg(*found)
