"""Corpus preparation: quality rules, near-duplicates, benchmark passages, secrets, tokens.

Every stage takes (spark, documents, folder of the tables) and returns a DataFrame that is
written as Parquet and read again as the next stage's documents.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.decontamination import drop_contaminated
from orderlens.llm.piece_tokenizer import tokenize
from orderlens.llm.quality_rules import drop_low_quality
from orderlens.llm.secret_scan import mask_secrets
from orderlens.llm.simhash_dedup import drop_near_duplicates
from orderlens.llm.tables import checkpoint_dir, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_low_quality(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mask_found_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return tokenize(docs).drop("decoded")


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secret scans", mask_found_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is stored in the shared checkpoint folder."""
    docs = read_table(spark, folder, "documents")
    target = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
