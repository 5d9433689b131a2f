"""Import of partner order files delivered as raw CSV lines.

Input is one row per physical line: ``file_name, line_no, line``.  Parsing
is done with Spark expressions on every line in parallel; nothing is read
row by row in Python.

Rules:
* line 1 of each file is the header and is skipped;
* a trailing carriage return and trailing spaces are stripped, and lines
  that are then empty are skipped;
* fields are split on commas; a field in double quotes may hold commas and
  loses its quotes;
* a line is valid only with exactly five fields: ``id`` ASCII digits;
  ``customer_id`` empty (null) or digits; ``order_date`` empty (null) or a
  real time written ``yyyy-MM-dd HH:mm:ss``; ``status`` any text kept as is,
  empty meaning null; ``total_amount`` empty (null) or an optional ``-``,
  1-8 digits and optionally ``.`` and 1-2 digits.

Valid lines give orders, one per id: a repeated id takes the line with the
smallest ``(file_name, line_no)``, which keeps re-sent files and repeated
lines from duplicating orders.  Every other non-skipped line is quarantined
with the first rule it failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schema import MONEY
from orderlens.session import checkpoint_dir
from orderlens.sources.store import load_table

FIELD_COUNT = 5
# A comma outside double quotes: an even number of quotes follows it.
_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_DIGITS = r"^[0-9]+\z"
_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"
_AMOUNT = r"^-?[0-9]{1,8}(\.[0-9]{1,2})?\z"

# Reasons given to quarantined lines, in the order the rules are checked.
REASON_FIELDS = "field count is not 5"
REASON_ID = "id is not a number"
REASON_CUSTOMER = "customer_id is not a number"
REASON_DATE = "order_date is not a valid yyyy-MM-dd HH:mm:ss time"
REASON_AMOUNT = "total_amount is not a valid amount"

ORDER_COLUMNS = ["id", "customer_id", "order_date", "status", "total_amount"]


def _unquote(field: Column) -> Column:
    """The text inside surrounding double quotes, or the field as it is."""
    return F.when(field.rlike(r'(?s)^".*"\z'), F.regexp_extract(field, r'(?s)^"(.*)"\z', 1)) \
        .otherwise(field)


def _as_long(text: Column) -> Column:
    """Digits as BIGINT; null for digits beyond the BIGINT range."""
    digits = F.regexp_replace(text, "^0+(?=[0-9])", "")
    return F.when(F.length(digits) <= 19, digits.try_cast("long"))


def _timestamp(text: Column) -> Column:
    part = [F.regexp_extract(text, _TIME, i).try_cast("int") for i in range(1, 7)]
    return F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], part[5])


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every non-skipped line with its parsed fields, ``valid`` flag and ``reason``."""
    stripped = F.regexp_replace(F.col("line"), r"[\r ]+$", "")
    candidates = (lines.select("file_name", "line_no", "line", stripped.alias("_text"))
                  .filter((F.col("line_no") != 1) & (F.col("_text") != "")))
    fields = F.split(F.col("_text"), _SPLIT, -1)
    parsed = candidates.withColumn("_f", fields).select(
        "file_name", "line_no", "line",
        F.size("_f").alias("_n"),
        *[_unquote(F.get(F.col("_f"), i)).alias(f"_{i}") for i in range(FIELD_COUNT)])
    raw_id, raw_customer, raw_date, raw_status, raw_amount = (F.col(f"_{i}") for i in range(5))
    order_id = F.when(raw_id.rlike(_DIGITS), _as_long(raw_id))
    customer = F.when(raw_customer.rlike(_DIGITS), _as_long(raw_customer))
    order_date = F.when(raw_date.rlike(_TIME), _timestamp(raw_date))
    amount = F.when(raw_amount.rlike(_AMOUNT), raw_amount.try_cast(MONEY))
    reason = (F.when(F.col("_n") != FIELD_COUNT, F.lit(REASON_FIELDS))
              .when(order_id.isNull(), F.lit(REASON_ID))
              .when((raw_customer != "") & customer.isNull(), F.lit(REASON_CUSTOMER))
              .when((raw_date != "") & order_date.isNull(), F.lit(REASON_DATE))
              .when((raw_amount != "") & amount.isNull(), F.lit(REASON_AMOUNT)))
    return parsed.select(
        "file_name", "line_no", "line",
        order_id.alias("id"),
        customer.alias("customer_id"),
        order_date.alias("order_date"),
        F.when(raw_status != "", raw_status).alias("status"),
        amount.alias("total_amount"),
        reason.alias("reason"))


def _first_per_id(parsed: DataFrame) -> DataFrame:
    valid = parsed.filter(F.col("reason").isNull())
    first = valid.groupBy("id").agg(F.min_by(
        F.struct("customer_id", "order_date", "status", "total_amount", "file_name", "line_no"),
        F.struct("file_name", "line_no")).alias("_v"))
    return first.select("id", "_v.customer_id", "_v.order_date", "_v.status", "_v.total_amount",
                        "_v.file_name", "_v.line_no")


def _rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line",
                                                             "reason")


def import_orders(lines: DataFrame) -> DataFrame:
    """Accepted orders: one row per valid id, from its first valid line."""
    return _first_per_id(parse_lines(lines))


def import_rejects(lines: DataFrame) -> DataFrame:
    """Quarantined lines with their raw text and the first rule they failed."""
    return _rejected(parse_lines(lines))


def write_import(lines: DataFrame, accepted_path: str, quarantine_path: str) -> tuple[int, int]:
    """Write accepted orders and quarantined lines; returns their row counts.

    Parsing runs once: the parsed lines are checkpointed, then split.
    """
    spark = lines.sparkSession
    checkpoint_dir(spark)
    parsed = parse_lines(lines).checkpoint(eager=True)
    accepted, rejected = _first_per_id(parsed), _rejected(parsed)
    accepted.write.mode("errorifexists").parquet(accepted_path)
    rejected.write.mode("errorifexists").parquet(quarantine_path)
    read = spark.read
    return read.parquet(accepted_path).count(), read.parquet(quarantine_path).count()


def import_rejects_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return import_rejects(load_table(spark, store_dir, "order_import_lines"))
