"""Lenient reads of CSV or JSON files: keep going past undecodable rows.

Files are read with a fixed schema in ``PERMISSIVE`` mode with a corrupt-record
column, so a row that does not parse keeps its raw text instead of stopping the
job.  Every column is parsed before the split (the corrupt-record column is
only filled for columns Spark actually decodes), and the parsed rows are
checkpointed once, so the good and rejected outputs come from the same read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.session import checkpoint_dir

CORRUPT = "_corrupt_record"


def read_lenient(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv",
                 options: dict[str, object] | None = None) -> tuple[DataFrame, DataFrame]:
    """Return ``(good, rejected)``: typed rows, and ``(source_file, raw)`` of bad ones."""
    if fmt not in ("csv", "json"):
        raise ValueError("read_lenient reads csv or json")
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    reader = (spark.read.format(fmt).schema(with_corrupt)
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT))
    if fmt == "csv":
        reader = reader.option("header", True)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    checkpoint_dir(spark)
    parsed = (reader.load(path)
              .withColumn("_source_file", F.input_file_name())
              .checkpoint(eager=True))
    good = parsed.filter(F.col(CORRUPT).isNull()).select(*schema.fieldNames())
    rejected = parsed.filter(F.col(CORRUPT).isNotNull()).select(
        F.col("_source_file").alias("source_file"), F.col(CORRUPT).alias("raw"))
    return good, rejected
