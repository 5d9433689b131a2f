"""Calendar operators: a gap-free day spine and zero-filling against it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: _dt.date, end: _dt.date, name: str = "day") -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included.

    The spine has one row per day of the requested range, so its size is
    fixed by the range, not by the data.
    """
    if end < start:
        return spark.range(0).select(F.lit(start).alias(name)).limit(0)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias(name))


def fill_gaps(spine: DataFrame, daily: DataFrame, on: str, zeros: dict[str, object]) -> DataFrame:
    """Left-join per-day values onto a spine and replace missing values with zeros.

    ``daily`` must hold at most one row per ``on`` value (an aggregate), so the
    join never multiplies spine rows.  Adaptive execution turns the join into
    a broadcast once it sees how small the per-day aggregate is.
    """
    joined = spine.join(daily, on, "left")
    out = [F.col(on)]
    for c in daily.columns:
        if c == on:
            continue
        if c in zeros:
            out.append(F.coalesce(F.col(c), F.lit(zeros[c])).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
