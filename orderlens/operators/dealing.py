"""Shuffles whose tasks hold a bounded number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

TASK_ROWS = 1 << 20


def deal_out(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` partitioned by ``keys`` for ``rows`` rows in all, about ``TASK_ROWS`` to a task.

    Spark sizes the tasks after its own shuffles by compressed bytes.  Rows of a few ids shrink so
    well that such a task may sort or group many millions of them, and its memory grows with the table.
    """
    least = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(least, -(-rows // TASK_ROWS)), *keys)
