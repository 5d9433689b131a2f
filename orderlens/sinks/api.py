"""Daily sales documents for the reporting API, and their delivery.

``sales_payloads`` turns daily summary rows into the nested document the
reporting endpoint expects.  ``deliver`` posts each document from inside the
executors (``mapInPandas``), one request per row with a bearer token, a
per-attempt timeout and a fixed number of attempts; it returns one outcome
row per document.  Delivery is at least once: a retried task may send a
document again, so every request carries an idempotency key made of the
report type and date for the receiver to de-duplicate on.

Endpoints are URLs.  ``http://`` and ``https://`` endpoints receive a JSON
POST.  ``file://`` endpoints are an outbox folder: each document is written
as ``<report_type>_<date>.json`` (rewritten, never duplicated, on retry),
which suits dry runs and hand-offs to another system.
"""

from __future__ import annotations

import datetime as _dt
import logging
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.session import checkpoint_dir

log = logging.getLogger(__name__)

REPORT_TYPE = "daily_sales"
ATTEMPTS = 3
WAIT_SECONDS = 3.0
TIMEOUT_SECONDS = 10.0

OUTCOME_SCHEMA = ("report_type string, date string, attempts int, status int, "
                  "delivered boolean, error string")


def rfc3339_utc(instant: _dt.datetime) -> str:
    """``2024-12-01T08:00:00Z``; a naive instant is taken as UTC."""
    if instant.tzinfo is not None:
        instant = instant.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    text = instant.strftime("%Y-%m-%dT%H:%M:%S")
    if instant.microsecond:
        text += f".{instant.microsecond:06d}".rstrip("0")
    return text + "Z"


def payload_data(summary: DataFrame) -> Column:
    return F.struct(
        F.col("total_revenue").cast("double").alias("total_revenue"),
        F.col("total_orders").cast("long").alias("total_orders"),
        F.col("average_order_value").cast("double").alias("average_order_value"),
        F.col("top_category").alias("top_category"))


def sales_payloads(summary: DataFrame, generated_at: _dt.datetime,
                   report_type: str = REPORT_TYPE) -> DataFrame:
    """One document per daily summary row: ``date, report_type, data, generated_at``."""
    return summary.select(
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.lit(report_type).alias("report_type"),
        payload_data(summary).alias("data"),
        F.lit(rfc3339_utc(generated_at)).alias("generated_at"))


def payload_bodies(payloads: DataFrame) -> DataFrame:
    """``report_type, date, body``: the JSON text of each document, built in the JVM.

    Keys follow the API's field order and nulls are kept.
    """
    doc = F.struct("report_type", "date", "data", "generated_at")
    return payloads.select("report_type", "date",
                           F.to_json(doc, {"ignoreNullFields": "false"}).alias("body"))


class DeliveryFailed(RuntimeError):
    """A document could not be delivered within the allowed attempts."""


def http_transport(endpoint: str, token: str | None, timeout: float) -> Callable[[str, str], int]:
    """POST a JSON body; returns the HTTP status (400 and above are failures)."""
    def send(body: str, key: str) -> int:
        headers = {"Content-Type": "application/json", "Idempotency-Key": key}
        if token:
            headers["Authorization"] = f"Bearer {token}"
        request = urllib.request.Request(endpoint, data=body.encode("utf-8"), headers=headers,
                                         method="POST")
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return int(response.status)
        except urllib.error.HTTPError as err:
            return int(err.code)
    return send


def outbox_transport(folder: str) -> Callable[[str, str], int]:
    """Write each document to ``folder/<key>.json`` (replacing an earlier copy)."""
    def send(body: str, key: str) -> int:
        os.makedirs(folder, exist_ok=True)
        target = os.path.join(folder, f"{key}.json")
        partial = f"{target}.part-{os.getpid()}"
        with open(partial, "w", encoding="utf-8") as fh:
            fh.write(body)
        os.replace(partial, target)
        return 200
    return send


def transport_for(endpoint: str, token: str | None = None,
                  timeout: float = TIMEOUT_SECONDS) -> Callable[[str, str], int]:
    if endpoint.startswith("file:"):
        path = endpoint[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return outbox_transport(path)
    if endpoint.startswith(("http://", "https://")):
        return http_transport(endpoint, token, timeout)
    raise ValueError(f"unsupported endpoint {endpoint!r}")


def send_with_retries(send: Callable[[str, str], int], body: str, key: str,
                      attempts: int = ATTEMPTS, wait_s: float = WAIT_SECONDS,
                      sleep: Callable[[float], None] = time.sleep) -> tuple[int, int, str | None]:
    """Try up to ``attempts`` times, pausing ``wait_s`` after each failure.

    Returns ``(attempts used, last status, last error)``; status 0 means the
    request itself failed (timeout, refused connection).
    """
    status, error = 0, None
    for attempt in range(1, attempts + 1):
        try:
            status = int(send(body, key))
            error = None if status < 400 else f"HTTP {status}"
        except Exception as exc:  # network errors and timeouts count as failed attempts
            status, error = 0, f"{type(exc).__name__}: {exc}"
        if error is None:
            return attempt, status, None
        if attempt < attempts:
            sleep(wait_s)
    return attempts, status, error


def deliver(payloads: DataFrame, endpoint: str | None = None, token: str | None = None,
            attempts: int = ATTEMPTS, wait_s: float = WAIT_SECONDS,
            timeout: float = TIMEOUT_SECONDS,
            transport: Callable[[], Callable[[str, str], int]] | None = None) -> DataFrame:
    """Send every document; one outcome row per document.

    ``transport``, when given, is a zero-argument factory called once per
    task that returns ``send(body, key) -> status``; otherwise the endpoint
    URL decides.  Nothing is sent until the returned frame is evaluated.
    """
    if transport is None and not endpoint:
        raise ValueError("an endpoint or a transport is required")

    def factory() -> Callable[[str, str], int]:
        if transport is not None:
            return transport()
        return transport_for(endpoint, token, timeout)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = factory()
        for batch in batches:
            rows = []
            for report_type, date, body in zip(batch["report_type"], batch["date"], batch["body"]):
                key = f"{report_type}_{date}"
                used, status, error = send_with_retries(send, body, key, attempts, wait_s)
                rows.append((report_type, date, used, status, error is None, error))
            yield pd.DataFrame(rows, columns=["report_type", "date", "attempts", "status",
                                              "delivered", "error"])

    return payload_bodies(payloads).mapInPandas(run, OUTCOME_SCHEMA)


def require_delivered(outcomes: DataFrame) -> DataFrame:
    """Send once and raise :class:`DeliveryFailed` if any document was not delivered.

    The outcomes are written to the checkpoint folder first, so checking them
    (and returning them) never sends the documents a second time.
    """
    checkpoint_dir(outcomes.sparkSession)
    outcomes = outcomes.checkpoint(eager=True)
    summary = outcomes.agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(~F.col("delivered"), F.lit(1))).alias("failed"),
        F.min_by(F.struct("report_type", "date", "attempts", "error"),
                 F.when(~F.col("delivered"), F.col("date"))).alias("first_failure"),
    ).first()
    if summary["failed"]:
        bad = summary["first_failure"]
        raise DeliveryFailed(f"{summary['failed']} of {summary['documents']} documents failed; "
                             f"{bad['report_type']} {bad['date']}: {bad['error']} "
                             f"after {bad['attempts']} attempts")
    log.info("delivered %d documents", summary["documents"])
    return outcomes
