"""Order-insensitive comparison of a Spark result with rows from DuckDB or Python."""

import datetime as dt
import decimal
import math
import os

import duckdb

STORE_TABLES = ("shop_customers", "shop_products", "shop_orders", "shop_order_items",
                "order_feed", "order_import_lines")


def duck_rows(store_dir, sql):
    con = duckdb.connect()
    for name in STORE_TABLES:
        path = os.path.join(store_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", v.normalize() if v == v else v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", decimal.Decimal(v).normalize())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 9))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return ("v", v)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, columns=None):
    a, e = normalise(actual), normalise(expected)
    if a != e:
        extra = [r for r in a if r not in e][:5]
        missing = [r for r in e if r not in a][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(e)} expected; columns={columns}\n"
            f"unexpected: {extra}\nmissing: {missing}")
