"""The partner file import against a plain-Python reading of the same rules."""

import datetime as dt
import decimal
import re

import pytest

from orderlens.sources import load_table
from orderlens.sources.partner_files import import_orders, import_rejects, write_import
from tests.compare import assert_same_rows, spark_rows

DIGITS = re.compile(r"[0-9]+")
AMOUNT = re.compile(r"-?[0-9]{1,8}(\.[0-9]{1,2})?")


def split_fields(text):
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]


def parse_time(text):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def as_long(text):
    if not DIGITS.fullmatch(text):
        return None
    value = int(text)
    return value if value < 2 ** 63 else None


def expected(rows):
    accepted, rejected = {}, []
    for file_name, line_no, line in sorted(rows):
        text = line.rstrip("\r ")
        if line_no == 1 or text == "":
            continue
        f = split_fields(text)
        reason = None
        if len(f) != 5:
            reason = "fields"
        elif as_long(f[0]) is None:
            reason = "id"
        elif f[1] != "" and as_long(f[1]) is None:
            reason = "customer"
        elif f[2] != "" and parse_time(f[2]) is None:
            reason = "date"
        elif f[4] != "" and not AMOUNT.fullmatch(f[4]):
            reason = "amount"
        if reason:
            rejected.append((file_name, line_no, line))
            continue
        oid = as_long(f[0])
        if oid in accepted:
            continue
        accepted[oid] = (oid, as_long(f[1]) if f[1] else None, parse_time(f[2]) if f[2] else None,
                         f[3] if f[3] != "" else None,
                         decimal.Decimal(f[4]) if f[4] else None, file_name, line_no)
    return list(accepted.values()), rejected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_import_matches_plain_reading(spark, data_root, folder):
    lines = load_table(spark, f"{data_root}/{folder}", "order_import_lines")
    want_ok, want_bad = expected([tuple(r) for r in lines.collect()])
    assert_same_rows(spark_rows(import_orders(lines)), want_ok)
    got_bad = import_rejects(lines).select("file_name", "line_no", "line")
    assert_same_rows(spark_rows(got_bad), want_bad)


def test_small_lines(spark, scratch_dir):
    # Invented partner lines covering each rule.
    rows = [
        ("a.csv", 1, "﻿id,customer_id,order_date,status,total_amount"),
        ("a.csv", 2, '1,10,2024-01-02 03:04:05,"completed, partial","1,234.50"'),
        ("a.csv", 3, '2,,2024-02-30 00:00:00,pending,5'),
        ("a.csv", 4, '3,7,,,\r'),
        ("a.csv", 5, '   '),
        ("a.csv", 6, 'X4,7,,,1.5'),
        ("a.csv", 7, '5,7,2024-01-01 00:00:00,Done,-12345678.99  '),
        ("a.csv", 8, '5,8,2024-01-01 00:00:00,Done,1'),
        ("b.csv", 2, '3,9,,shipped,123456789'),
        ("b.csv", 3, '6,1,2024-01-01 00:00:00,x'),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    ok = {r["id"]: r for r in import_orders(lines).collect()}
    assert set(ok) == {3, 5}
    assert ok[3]["customer_id"] == 7 and ok[3]["status"] is None and ok[3]["line_no"] == 4
    assert ok[5]["total_amount"] == decimal.Decimal("-12345678.99") and ok[5]["line_no"] == 7
    bad = {(r["file_name"], r["line_no"]): r["reason"] for r in import_rejects(lines).collect()}
    assert set(bad) == {("a.csv", 2), ("a.csv", 3), ("a.csv", 6), ("b.csv", 2), ("b.csv", 3)}
    assert "amount" in bad[("a.csv", 2)] and "order_date" in bad[("a.csv", 3)]
    n_ok, n_bad = write_import(lines, f"{scratch_dir}/ok", f"{scratch_dir}/bad")
    assert (n_ok, n_bad) == (2, 5)
