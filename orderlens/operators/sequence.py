"""The previous row of each row within a key, ordered by time.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to
one task, which stalls when one key (a reseller account, say) holds a large
share of all rows.  Here the window is split by calendar day: ``lag`` runs
over ``(key, day)`` chunks, and the first row of each chunk takes the last
row of the key's previous active day, found from a per-(key, day) summary
that has at most one row per key and day.

With ``split="range"`` even one key's rows on one day are spread over many
tasks: rows are range-partitioned on (key, time, tie) and numbered, and each
row is joined to the row numbered just before it.  That costs a sampled range
shuffle, a checkpoint and a join on the row number, so it is for data where
a single key crowds single days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import checkpoint_dir

_ID_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def previous_row(df: DataFrame, key: str, ts: str, tie: str, carry: Sequence[str],
                 prefix: str = "prev_", split: str = "day") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``, taken from the previous row of the key.

    Rows are ordered by ``ts`` then ``tie`` (unique within a key); the first
    row of a key gets nulls.  Rows with a null ``key`` or ``ts`` get nulls
    and do not take part in any sequence.  ``split`` is ``"day"`` (windows
    per key and calendar day) or ``"range"`` (range partitions, for keys that
    crowd single days).
    """
    if split == "range":
        return _previous_row_by_range(df, key, ts, tie, carry, prefix)
    if split != "day":
        raise ValueError(f"split must be 'day' or 'range', not {split!r}")
    fields = list(dict.fromkeys([ts, tie, *carry]))
    valid = F.col(key).isNotNull() & F.col(ts).isNotNull()
    keyed = df.withColumn("_day", F.when(valid, F.to_date(ts)))
    packed = F.struct(*[F.col(c) for c in fields])
    order = F.struct(F.col(ts), F.col(tie))

    in_day = Window.partitionBy(key, "_day").orderBy(ts, tie)
    within = keyed.withColumn("_prev", F.when(valid, F.lag(packed).over(in_day)))

    day_last = (keyed.filter(valid)
                .groupBy(key, "_day")
                .agg(F.max_by(packed, order).alias("_last")))
    # At most one row per key and calendar day reaches this window.
    by_day = Window.partitionBy(key).orderBy("_day")
    prev_day = day_last.select(key, "_day", F.lag("_last").over(by_day).alias("_prev_day"))

    joined = within.join(prev_day, [key, "_day"], "left")
    prev = F.coalesce(F.col("_prev"), F.when(valid, F.col("_prev_day")))
    out = joined
    for c in carry:
        out = out.withColumn(prefix + c, prev[c])
    return out.drop("_day", "_prev", "_prev_day")


def _previous_row_by_range(df: DataFrame, key: str, ts: str, tie: str, carry: Sequence[str],
                           prefix: str, num_partitions: int | None = None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    valid = F.col(key).isNotNull() & F.col(ts).isNotNull()
    order = [F.col(key).asc(), F.col(ts).asc(), F.col(tie).asc()]
    # Numbered once and stored, so the numbers seen by both sides of the join agree.
    ranged = (df.filter(valid).repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    packed = F.struct(F.col(key).alias("_k"),
                      F.struct(*[F.col(c) for c in dict.fromkeys(carry)]).alias("_v"))
    # Row m is offered to row m + 1 of the same partition; the first row of a
    # partition takes the last row of the nearest earlier non-empty partition.
    within = ranged.select((F.col("_mid") + 1).alias("_mid"), packed.alias("_from"))
    ends = ranged.groupBy(F.shiftright("_mid", _ID_BITS).alias("_pid")).agg(
        F.min("_mid").alias("_first"), F.max_by(packed, F.col("_mid")).alias("_last"))
    # One row per non-empty partition reaches this window.
    across = ends.select(F.col("_first").alias("_mid"),
                         F.lag("_last").over(Window.orderBy("_pid")).alias("_from")) \
        .filter(F.col("_from").isNotNull())
    linked = ranged.join(within.unionByName(across), "_mid", "left")
    same_key = F.col("_from._k") == F.col(key)
    columns = [F.col(c) for c in df.columns]
    with_prev = linked.select(*columns, *[F.when(same_key, F.col(f"_from._v.{c}")).alias(prefix + c)
                                          for c in carry])
    types = {f.name: f.dataType for f in df.schema.fields}
    unordered = df.filter(~valid).select(
        *columns, *[F.lit(None).cast(types[c]).alias(prefix + c) for c in carry])
    return with_prev.unionByName(unordered)
