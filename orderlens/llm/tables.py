"""Reading corpus tables, cutting lineage and running Python over rows in Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlens.session import checkpoint_dir

# Rows turned into Python objects at a time; keeps the worker's memory small when texts are long.
ROWS_AT_ONCE = 500

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(frame: DataFrame) -> DataFrame:
    """The same rows from the shared checkpoint folder: computed once, safe when executors are lost."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of each query run inside as soon as the query ends.

    Otherwise they stay until the driver happens to collect garbage, and a job of several large steps
    holds those of all steps at once.  A frame that is run twice inside shuffles its rows again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def map_rows(frame: DataFrame, keep: int, make: Callable[[], Callable[..., tuple]],
             outputs: str, together: bool = False) -> DataFrame:
    """Carry the first ``keep`` columns as they are and compute ``outputs`` (DDL) from the others.

    ``make()`` runs once per task and returns the function that is called with the
    other columns' values of each row.  With ``together`` it gets these columns as lists,
    some hundred rows at a time, and returns one tuple for each row.
    """
    added = StructType.fromDDL(outputs)
    schema = StructType([*frame.schema.fields[:keep], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, target = make(), to_arrow_schema(schema)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                values = [column.to_pylist() for column in part.columns[keep:]]
                results = zip(*(work(*values) if together else [work(*row) for row in zip(*values)]))
                arrays = [pa.array(column, target.field(keep + i).type)
                          for i, column in enumerate(results)]
                kept = [column.cast(target.field(i).type)
                        for i, column in enumerate(part.columns[:keep])]
                yield pa.RecordBatch.from_arrays([*kept, *arrays], schema=target)

    return frame.mapInArrow(run, schema)


def rewrite_column(frame: DataFrame, column: str,
                   make: Callable[[], Callable[[str | None], str | None]]) -> DataFrame:
    """The frame with one text column replaced by a function of it; all else stays."""
    place = frame.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                new = [work(value) for value in part.column(place).to_pylist()]
                yield part.set_column(place, part.schema.field(place),
                                      pa.array(new, part.schema.field(place).type))

    return frame.mapInArrow(run, frame.schema)


def with_row_key(docs: DataFrame, name: str = "row_key") -> DataFrame:
    """The documents with a key of their own for each row, which sorts by ``doc_id``; rows without an id come last.

    Rows read from Parquet are told apart by their file and place in it.  Others are stored first, as
    a number given on the fly could change when a task is run again.
    """
    no_id = F.col("doc_id").isNull().alias("no_id")
    try:
        return docs.withColumn(name, F.struct(no_id, "doc_id", F.xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index"))
    except AnalysisException:
        return stored(docs.withColumn(name, F.struct(no_id, "doc_id", F.monotonically_increasing_id().alias("number"))))


def drop_rows(docs: DataFrame, rejected: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The documents without the rejected ones; repeated rows and rows without an id are judged like all others.

    ``rejected`` gets the documents and the name of their key column, and returns the keys to drop
    as its first column.
    """
    key = f"row_key_{uuid.uuid4().hex}"
    keyed = with_row_key(docs, key)
    gone = rejected(keyed, key)
    return keyed.join(gone.select(F.col(gone.columns[0]).alias(key)), key, "left_anti").select(*docs.columns)
