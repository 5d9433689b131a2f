"""Distributed operators against Spark's own single-partition windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.operators import (date_spine, equal_count_buckets, equal_count_buckets_per_group, global_positions,
                                 rank_within_groups, tied_favourites)
from orderlens.operators.sequence import previous_row
from tests.compare import assert_same_rows, spark_rows


def _rows(seed, n, groups, values):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # A third of the rows fall into one group, with many tied values.
        g = "hot" if rnd.random() < 0.34 else rnd.choice(groups)
        out.append((i, g, rnd.choice(values)))
    return out


def test_rank_within_groups_matches_window(spark):
    rows = _rows(1, 3000, ["a", "b", None, "c "], [0, 0, 1, 2, 3, 5, 8, 13])
    df = spark.createDataFrame(rows, "id long, g string, v long").repartition(7)
    got = rank_within_groups(df, ["g"], "v", "id", rank="r", size="n", total="t",
                             num_partitions=5).select("id", "r", "n", "t")
    w = Window.partitionBy("g")
    want = df.select("id", F.rank().over(w.orderBy(F.col("v").desc())).alias("r"),
                     F.count(F.lit(1)).over(w).alias("n"), F.sum("v").over(w).alias("t"))
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_equal_count_buckets_matches_ntile_and_ignores_partitioning(spark):
    rows = [(i, random.Random(i).choice([0, 0, 0, 5, 7, 9])) for i in range(1, 1234)]
    df = spark.createDataFrame(rows, "id long, v long")
    want = df.select("id", F.ntile(5).over(Window.orderBy("v", "id")).alias("b"))
    for parts in (1, 3, 11):
        got = equal_count_buckets(df.repartition(parts), ["v", "id"], 5, "b", num_partitions=parts)
        assert_same_rows(spark_rows(got.select("id", "b")), spark_rows(want))
    sizes = sorted(r[1] for r in got.groupBy("b").count().collect())
    assert sizes[-1] - sizes[0] <= 1


def test_bucket_edges_small_counts(spark):
    for n in (1, 2, 4, 5, 6, 11):
        df = spark.range(n).withColumnRenamed("id", "k")
        got = equal_count_buckets(df, ["k"], 5, "b", num_partitions=3)
        want = df.select("k", F.ntile(5).over(Window.orderBy("k")).alias("b"))
        assert_same_rows(spark_rows(got.select("k", "b")), spark_rows(want))


def test_global_positions_are_dense(spark):
    df = spark.range(500).select((F.col("id") * 7 % 500).alias("k"))
    got = global_positions(df, ["k"], "p", "n", num_partitions=4)
    assert sorted(r["p"] for r in got.collect()) == list(range(500))
    assert {r["n"] for r in got.collect()} == {500}


@pytest.mark.parametrize("split", ["day", "range"])
def test_previous_row_matches_lag(spark, split):
    rnd = random.Random(3)
    base = 1_700_000_000
    rows = []
    for i in range(2000):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 40)
        ts = base + rnd.randint(0, 3600 * 24 * 20)
        rows.append((i, key if rnd.random() > 0.02 else None, ts))
    df = spark.createDataFrame(rows, "id long, k long, s long") \
        .withColumn("ts", F.timestamp_seconds("s").cast("timestamp_ntz")).drop("s")
    got = previous_row(df, "k", "ts", "id", ["id", "ts"], split=split) \
        .select("id", "prev_id", "prev_ts")
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.select("id", F.when(F.col("k").isNotNull(), F.lag("id").over(w)).alias("prev_id"),
                     F.when(F.col("k").isNotNull(), F.lag("ts").over(w)).alias("prev_ts"))
    assert_same_rows(spark_rows(got), spark_rows(want))


@pytest.mark.parametrize("split", ["day", "range"])
def test_previous_row_with_one_key_crowding_one_day(spark, split):
    rnd = random.Random(5)
    base = 1_700_000_000
    rows = []
    for i in range(3000):
        hot = rnd.random() < 0.5
        # The busy key's rows share one day and often the same second.
        ts = base + (rnd.randint(0, 40) if hot else rnd.randint(0, 3600 * 24 * 5))
        rows.append((i, 1 if hot else rnd.randint(2, 30), None if rnd.random() < 0.01 else ts))
    df = spark.createDataFrame(rows, "id long, k long, s long") \
        .withColumn("ts", F.timestamp_seconds("s").cast("timestamp_ntz")).drop("s")
    got = previous_row(df, "k", "ts", "id", ["id"], split=split).select("id", "prev_id")
    w = Window.partitionBy("k", F.col("ts").isNull()).orderBy("ts", "id")
    want = df.select("id", F.when(F.col("ts").isNotNull(), F.lag("id").over(w)).alias("prev_id"))
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_tied_favourites(spark):
    df = spark.createDataFrame(
        [(1, "b", 5), (1, "a", 5), (1, "c", 1), (2, "x", 3), (3, None, 9), (3, "z", 2)],
        "k long, label string, amount long")
    got = {r["k"]: (r["labels"], r["top_amount"], r["tied"]) for r in
           tied_favourites(df, "k", "label", "amount").collect()}
    assert got[1] == ("a, b", 5, True)
    assert got[2] == ("x", 3, False)


def test_date_spine(spark):
    import datetime as dt
    days = [r[0] for r in date_spine(spark, dt.date(2024, 2, 27), dt.date(2024, 3, 2)).collect()]
    assert days == [dt.date(2024, 2, 27), dt.date(2024, 2, 28), dt.date(2024, 2, 29),
                    dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    assert date_spine(spark, dt.date(2024, 3, 2), dt.date(2024, 3, 1)).count() == 0


def test_buckets_per_group_equal_ntile(spark):
    rows = [(g, (n * 7919) % 13, n) for g, size in (("a", 23), ("b", 3), ("c", 1), ("d", 50)) for n in range(size)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = equal_count_buckets_per_group(df, "g", ["v", "id"], 5, "bucket", num_partitions=4)
    ntile = F.ntile(5).over(Window.partitionBy("g").orderBy("v", "id"))
    assert got.filter(F.col("bucket").isNull()).count() == 0
    assert {tuple(r) for r in got.select("g", "id", "bucket").collect()} == \
        {tuple(r) for r in df.select("g", "id", ntile).collect()}
