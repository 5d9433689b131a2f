"""Values that must not be lost or loosened: column types, partner lines, text matching, full rewrites."""

import datetime as dt

from orderlens.plans import inventory, quality
from orderlens.sinks import layout
from orderlens.sources import load_table
from orderlens.sources.partner_files import parse_lines


def test_stock_position_is_a_bigint(spark, sf0001):
    report = inventory.inventory_status(load_table(spark, sf0001, "shop_products"),
                                        load_table(spark, sf0001, "shop_order_items"),
                                        load_table(spark, sf0001, "shop_orders"))
    assert dict(report.dtypes)["position"] == "bigint"
    places = sorted(row.position for row in report.select("position").collect())
    assert places == list(range(1, len(places) + 1))


def test_partner_lines_are_parsed_exactly(spark):
    # The lines are made up for this test.
    lines = ["3,7,2024-05-01 10:00:60,completed,1.00",
             "3\r,7,2024-05-01 10:00:00,completed,1.00",
             "0000000000000000000000012,7,2024-05-01 10:00:00,completed,1.00",
             '5,7,2024-05-01 10:00:00,"com\rpleted",1.00']
    rows = spark.createDataFrame([("f.csv", i + 2, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no int, line string")
    got = {row.line_no: row for row in parse_lines(rows).collect()}
    assert got[2].reason and got[3].reason
    assert got[4].reason is None and got[4].id == 12
    assert got[5].reason is None and got[5].status == "com\rpleted"


def test_text_is_normalised_letter_by_letter(spark):
    # The addresses are made up for this test.
    pairs = [(" A@X.com　", "a@x.com"), ("ΟΣ@x.com", "οσ@x.com"), ("İ@x.com", "i@x.com")]
    rows = spark.createDataFrame(pairs, "given string, wanted string")
    assert rows.where(quality.normalise_text("given") != rows["wanted"]).count() == 0


def test_writing_all_months_again_leaves_none_of_the_old(spark, scratch_dir):
    rows = [(i, 1, dt.datetime(2024, 1 + i % 3, 5), "completed", None) for i in range(9)]
    orders = spark.createDataFrame(rows, "id long, customer_id long, order_date timestamp_ntz, status string, "
                                         "total_amount decimal(10,2)")
    path = f"{scratch_dir}/orders"
    layout.write_orders_by_month(orders, path)
    layout.write_orders_by_month(orders.where("month(order_date) = 2"), path)
    assert layout.read_orders_by_month(spark, path).count() == 3
