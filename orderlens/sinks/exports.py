"""Report exports: JSON lines and CSV under run-stamped folders, with row counts.

Executors write the rows in parallel; nothing is collected to the driver.
Each run writes a new folder ``<name>_<yyyyMMdd_HHmmss>`` below a base
folder (a local path or any Hadoop-compatible object store URI) and refuses
to overwrite an existing one, so earlier exports stay as they are.  The row
count is taken with an ``Observation`` while the rows are written, so no
second pass over the report is needed.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

RUN_STAMP = "%Y%m%d_%H%M%S"
NOTHING = "\x00nothing\x00"  # what the reader takes a field without any text for, to tell it from ""


def run_folder(base: str, name: str, run_ts: _dt.datetime) -> str:
    """``<base>/<name>_<yyyyMMdd_HHmmss>``."""
    return f"{base.rstrip('/')}/{name}_{run_ts.strftime(RUN_STAMP)}"


@dataclass(frozen=True)
class ExportResult:
    path: str
    rows: int
    seconds: float


def observed(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """Attach a row counter that is filled in by the next action on the returned frame."""
    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation


def _write(df: DataFrame, path: str, fmt: str, options: dict[str, object],
           name: str) -> ExportResult:
    started = time.monotonic()
    counted, observation = observed(df, f"{name}_rows")
    writer = counted.write.mode("errorifexists").format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)
    rows = int(observation.get["rows"])
    result = ExportResult(path, rows, time.monotonic() - started)
    log.info("exported %s: %d rows to %s in %.2fs", name, rows, path, result.seconds)
    return result


def export_json(df: DataFrame, base: str, name: str, run_ts: _dt.datetime | None = None,
                compression: str | None = None) -> ExportResult:
    """Write ``df`` as JSON lines under ``<base>/<name>_<run stamp>``.

    Null fields are written as explicit nulls and decimals as JSON numbers.
    """
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    options: dict[str, object] = {"ignoreNullFields": False,
                                  "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
                                  "dateFormat": "yyyy-MM-dd"}
    if compression:
        options["compression"] = compression
    return _write(df, run_folder(base, name, run_ts), "json", options, name)


def export_csv(df: DataFrame, base: str, name: str, run_ts: _dt.datetime | None = None,
               compression: str | None = None) -> ExportResult:
    """Write ``df`` as CSV with a header row under ``<base>/<name>_<run stamp>``.

    A null is left out and an empty text is ``""``; quotes are doubled, and text with line
    breaks is quoted.
    """
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    # Surrounding spaces are data (category spellings differ by them), so keep them.
    options: dict[str, object] = {"header": True, "dateFormat": "yyyy-MM-dd",
                                  "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
                                  "emptyValue": '""', "escape": '"',
                                  "ignoreLeadingWhiteSpace": False,
                                  "ignoreTrailingWhiteSpace": False}
    if compression:
        options["compression"] = compression
    return _write(df, run_folder(base, name, run_ts), "csv", options, name)


def by_order(order: Sequence[tuple[str, bool, bool]], backwards: bool = False) -> list[Column]:
    """Sort columns from (name, descending, nulls last), or those of the opposite order."""
    found = []
    for name, descending, nulls_last in order:
        down, last = descending != backwards, nulls_last != backwards
        found.append((F.desc_nulls_last if last else F.desc_nulls_first)(name) if down else
                     (F.asc_nulls_last if last else F.asc_nulls_first)(name))
    return found


def export_sorted_json(df: DataFrame, base: str, name: str, run_ts: _dt.datetime | None,
                       order: Sequence[tuple[str, bool, bool]]) -> ExportResult:
    """:func:`export_json` in a stated order.

    Spark sorts by ranges, one task each, so no task holds the whole report.  The files follow each
    other in the order of their names, and so do the rows in each.
    """
    return export_json(df.orderBy(*by_order(order)), base, name, run_ts)


def read_json_export(spark, path: str, schema) -> DataFrame:
    """Read an export back with the report's schema (no inference)."""
    return spark.read.schema(schema).option("timestampNTZFormat",
                                            "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(path)


def read_csv_export(spark, path: str, schema) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').option("nullValue", NOTHING)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(path))
