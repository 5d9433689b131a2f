"""Hand-worked results on a small invented shop (13 orders, 7 products, 6 customers)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.plans import cohorts, cube, customers, inventory, products, sales, segment_moves

AS_OF = dt.date(2024, 6, 30)
T = dt.datetime

# Invented catalogue: id, name, category, price, stock.
PRODUCTS = [(1, "Pen", "Office", "2.00", 2), (2, "Pad", "Office", "5.00", 10),
            (3, "Ink", "Office", "10.00", 0), (4, "Lamp", "Home", "40.00", 50),
            (5, "Rug", "Home", "80.00", 5), (6, "Vase", "Home", "15.00", 0),
            (7, "Misc", None, "1.00", 1)]
# Invented orders: id, customer, time, status, amount, lines as (product, quantity).
ORDERS = [
    (1, 1, T(2023, 12, 20, 9), "completed", "20.00", [(1, 10)]),
    (2, 1, T(2024, 1, 10, 10), "completed", "20.00", [(2, 4)]),
    (3, 1, T(2024, 2, 5, 10), "completed", "40.00", [(4, 1)]),
    (4, 1, T(2024, 6, 30, 15, 30), "completed", "116.00", [(1, 58)]),
    (5, 2, T(2024, 1, 31, 23, 59, 59), "completed", "30.00", [(3, 3)]),
    (6, 2, T(2024, 2, 10, 12), "cancelled", "80.00", [(4, 2)]),
    (7, 2, T(2024, 4, 1), "completed", "30.00", [(2, 6)]),
    (8, 3, T(2024, 5, 15, 12), "completed", "150.00", [(2, 30)]),
    (9, 3, T(2024, 5, 20, 12), "completed", "1450.00", [(3, 5), (4, 35)]),
    (10, 3, T(2024, 6, 10, 12), "completed", "6.00", [(7, 6)]),
    (11, 4, T(2024, 6, 30, 8), "pending", "80.00", [(5, 1)]),
    (12, 5, T(2023, 3, 1, 12), "completed", "10.00", [(3, 1)]),
    (13, None, T(2024, 6, 30, 18), "completed", "40.00", [(4, 1)]),
]


@pytest.fixture(scope="module")
def shop(spark):
    price = {p[0]: p[3] for p in PRODUCTS}
    cust = spark.createDataFrame(
        [(i, f"c{i}@example.com", f"C{i}", None, None) for i in range(1, 7)],
        "id long, email string, name string, country string, created_at timestamp_ntz")
    prod = spark.createDataFrame([(a, b, c, Decimal(d), e) for a, b, c, d, e in PRODUCTS],
                                 "id long, name string, category string, price decimal(10,2), "
                                 "stock_quantity int")
    orders = spark.createDataFrame([(o[0], o[1], o[2], o[3], Decimal(o[4])) for o in ORDERS],
                                   "id long, customer_id long, order_date timestamp_ntz, "
                                   "status string, total_amount decimal(10,2)")
    lines, n = [], 0
    for o in ORDERS:
        for pid, qty in o[5]:
            n += 1
            lines.append((n, o[0], pid, qty, Decimal(price[pid])))
    items = spark.createDataFrame(lines, "id long, order_id long, product_id long, quantity int, "
                                         "unit_price decimal(10,2)")
    return cust, prod, orders, items


def test_rfm(shop):
    cust, _, orders, _ = shop
    got = {r["customer_id"]: (r["recency_days"], r["frequency_count"], r["monetary_value"],
                              r["rfm_score"], r["segment"])
           for r in customers.rfm_segments(cust, orders, AS_OF).collect()}
    assert got == {3: (20, 3, Decimal("1606.00"), 11, "Loyal"),
                   1: (0, 4, Decimal("196.00"), 10, "Loyal"),
                   2: (90, 2, Decimal("60.00"), 7, "At Risk"),
                   5: (487, 1, Decimal("10.00"), 3, "Lost")}


def test_inventory(shop):
    _, prod, orders, items = shop
    report = inventory.inventory_status(prod, items, orders, AS_OF)
    got = {r["product_name"]: (r["stock_quantity"], r["units_sold_90"], r["days_until_stockout"],
                               r["stock_status"], r["reorder_quantity"], r["position"])
           for r in report.collect()}
    assert got == {"Ink": (0, 5, 0.0, "Critical", 3, 1),
                   "Pen": (2, 58, 3.1, "Critical", 27, 2),
                   "Misc": (1, 6, 15.0, "Low", 2, 3),
                   "Pad": (10, 30, 30.0, "Adequate", 5, 4),
                   "Rug": (5, 0, None, "Dead Stock", 0, 5),
                   "Lamp": (50, 36, 125.0, "Overstocked", 0, 6)}


def test_purchase_patterns(shop):
    cust, prod, orders, items = shop
    got = {r["customer_id"]: tuple(r)[3:] for r in
           customers.purchase_patterns(cust, orders, items, prod, 2024).collect()}
    assert got == {1: (4, 64.33, 57.78, "Office", 49.0, "Increasing", 193),
                   3: (3, 13.0, 8.0, "Home, Office", 535.33, "Decreasing", 26)}


def test_product_performance(shop):
    _, prod, orders, items = shop
    report = products.product_performance(items, orders, prod, AS_OF)
    got = {r["product_name"]: (r["total_revenue"], r["total_units"], r["revenue_rank"],
                               r["pct_of_category_revenue"], r["last_month_revenue"],
                               r["prev_month_revenue"], r["mom_revenue_change_pct"],
                               r["top_20_flag"])
           for r in report.collect()}
    D = Decimal
    assert got == {
        "Lamp": (D("1480.00"), 37, 1, 100.0, D("1400.00"), D("0.00"), None, "Top 20%"),
        "Pad": (D("200.00"), 40, 1, 46.95, D("150.00"), D("30.00"), 400.0, "Top 20%"),
        "Pen": (D("136.00"), 68, 2, 31.92, D("0.00"), D("0.00"), None, "Normal"),
        "Ink": (D("90.00"), 9, 3, 21.13, D("50.00"), D("0.00"), None, "Normal"),
        "Misc": (D("6.00"), 6, 1, 100.0, D("0.00"), D("0.00"), None, "Top 20%")}


def test_sales_trend(shop):
    _, _, orders, _ = shop
    rows = {r["sales_date"]: r for r in sales.sales_trend(orders, AS_OF).collect()}
    assert len(rows) == 90 and min(rows) == dt.date(2024, 4, 2)
    assert sum(r["flag"] == "Need to be Check" for r in rows.values()) == 20
    d = rows[dt.date(2024, 5, 20)]
    assert (d["day_of_week"], d["total_orders"], d["avg_7_days_revenue"],
            d["current_date_revenue_vs_7_days_avg_pct"]) == ("Mon", 1, 228.57, 534.38)
    d = rows[dt.date(2024, 5, 16)]
    assert (d["current_date_revenue_vs_7_days_avg_pct"], d["flag"]) == (-100.0, "Need to be Check")
    d = rows[dt.date(2024, 6, 30)]
    assert (d["total_orders"], d["total_revenue"], d["avg_7_days_revenue"]) == \
        (2, Decimal("156.00"), 22.29)
    d = rows[dt.date(2024, 4, 2)]
    assert (d["current_date_revenue_vs_7_days_avg_pct"], d["flag"]) == (None, "Normal")


def test_daily_summary(shop):
    _, prod, orders, items = shop
    rows = {r["date"]: tuple(r)[1:] for r in sales.daily_sales_summary(
        orders, items, prod, dt.date(2024, 6, 10), dt.date(2024, 6, 30)).collect()}
    assert len(rows) == 21
    assert rows[dt.date(2024, 6, 10)] == (Decimal("6.00"), 1, 6.0, None)
    assert rows[dt.date(2024, 6, 29)] == (Decimal("0.00"), 0, 0.0, "N/A")
    assert rows[dt.date(2024, 6, 30)] == (Decimal("156.00"), 2, 78.0, "Office")


def test_high_value(shop):
    cust, _, orders, _ = shop
    assert customers.high_value_customers(cust, orders).count() == 0
    got = {r["customer_id"]: (r["order_count"], r["total_revenue"]) for r in
           customers.high_value_customers(cust, orders, dt.date(2024, 1, 1), 2).collect()}
    assert got == {3: (3, Decimal("1606.00")), 1: (3, Decimal("176.00")),
                   2: (3, Decimal("140.00"))}


def test_empty_orders(spark, shop):
    cust, prod, orders, items = shop
    none = orders.filter(F.lit(False))
    totals = sales.store_wide_totals(none).collect()
    assert len(totals) == 1 and totals[0]["total_orders"] == 0
    assert totals[0]["total_revenue"] == Decimal("0.00") and totals[0]["first_order"] is None
    assert sales.sales_trend(none, AS_OF).count() == 90
    assert customers.rfm_segments(cust, none, AS_OF).count() == 0


def test_category_inventory_cover(shop):
    _, prod, orders, items = shop
    got = {r["category"]: tuple(r)[1:] for r in
           inventory.category_inventory_cover(prod, items, orders, AS_OF).collect()}
    # Vase has neither stock nor sales, so Home counts Lamp and Rug only.
    assert got == {"Office": (3, 12, 93, 1.03, 11.61, 2, 0, 35),
                   "Home": (2, 55, 36, 0.4, 137.5, 0, 0, 0),
                   None: (1, 1, 6, 0.07, 15.0, 0, 1, 2)}


def test_monthly_sales_trend(shop):
    _, _, orders, _ = shop
    got = {r["month"]: tuple(r)[1:] for r in sales.monthly_sales_trend(orders).collect()}
    D = Decimal
    assert got == {
        dt.date(2023, 3, 1): (1, D("10.00"), 1, 10.0, None, None, None),
        dt.date(2023, 12, 1): (1, D("20.00"), 1, 20.0, None, None, None),
        dt.date(2024, 1, 1): (2, D("50.00"), 2, 25.0, D("20.00"), 150.0, 100.0),
        dt.date(2024, 2, 1): (1, D("40.00"), 1, 40.0, D("50.00"), -20.0, -50.0),
        # March has no completed order, so April has nothing to compare with.
        dt.date(2024, 4, 1): (1, D("30.00"), 1, 30.0, None, None, None),
        dt.date(2024, 5, 1): (2, D("1600.00"), 1, 800.0, D("30.00"), 5233.33, 100.0),
        # The order without a customer counts as an order but not as a buyer.
        dt.date(2024, 6, 1): (3, D("162.00"), 2, 54.0, D("1600.00"), -89.88, 50.0),
    }


def test_customer_cohort_matrix(shop):
    _, _, orders, _ = shop
    matrix = cohorts.customer_cohort_matrix(orders, dt.date(2024, 1, 1), dt.date(2025, 1, 1))
    got = {(r["cohort_month"], r["months_since_first"]): tuple(r)[2:] for r in matrix.collect()}
    D = Decimal
    jan, may = dt.date(2024, 1, 1), dt.date(2024, 5, 1)
    # Customer 5 ordered only in 2023, before the start, so joins no cohort.
    assert got == {(jan, 0): (2, 2, 100.0, D("50.00")),
                   (jan, 1): (1, 2, 50.0, D("40.00")),
                   (jan, 3): (1, 2, 50.0, D("30.00")),
                   (jan, 5): (1, 2, 50.0, D("116.00")),
                   (may, 0): (1, 1, 100.0, D("1600.00")),
                   (may, 1): (1, 1, 100.0, D("6.00"))}


def test_new_vs_returning_revenue(shop):
    _, _, orders, _ = shop
    got = {r["month"]: tuple(r)[1:] for r in cohorts.new_vs_returning_revenue(orders).collect()}
    D = Decimal
    # The order without a customer (13) is left out; cancelled and pending orders too.
    assert got == {
        dt.date(2023, 3, 1): (1, D("10.00"), 0, D("0.00"), 0.0),
        dt.date(2023, 12, 1): (1, D("20.00"), 0, D("0.00"), 0.0),
        dt.date(2024, 1, 1): (1, D("30.00"), 1, D("20.00"), 40.0),
        dt.date(2024, 2, 1): (0, D("0.00"), 1, D("40.00"), 100.0),
        dt.date(2024, 4, 1): (0, D("0.00"), 1, D("30.00"), 100.0),
        dt.date(2024, 5, 1): (1, D("150.00"), 1, D("1450.00"), 90.63),
        dt.date(2024, 6, 1): (0, D("0.00"), 2, D("122.00"), 100.0),
    }


def test_category_repeat_rate(shop):
    _, prod, orders, items = shop
    got = {r["category"]: tuple(r)[1:] for r in
           products.category_repeat_rate(items, orders, prod).collect()}
    # Office: customers 1, 2 and 3 return within 90 days, customer 5 buys once.
    assert got == {"Office": (4, 3, 75.0), "Home": (2, 0, 0.0), None: (1, 0, 0.0)}


def test_sales_cube_subtotals(shop):
    cust, prod, orders, items = shop
    got = {(r["by_month"], r["by_country"], r["by_category"], r["month"], r["country"], r["category"]): tuple(r)[6:]
           for r in cube.sales_cube(items, orders, prod, cust).collect()}
    everything = (Decimal("1912.00"), 160, 11, 4)  # the guest's order counts, the guest is no buyer
    assert got[False, False, False, None, None, None] == everything
    assert got[False, True, False, None, None, None] == everything  # no country is known: one null value
    assert got[False, False, True, None, None, "Home"] == (Decimal("1480.00"), 37, 3, 2)
    assert got[False, False, True, None, None, "Office"] == (Decimal("426.00"), 117, 8, 4)
    assert got[False, False, True, None, None, None] == (Decimal("6.00"), 6, 1, 1)
    assert got[True, False, False, dt.date(2024, 5, 1), None, None] == (Decimal("1600.00"), 70, 2, 1)
    assert cube.sales_cube(items.limit(0), orders, prod, cust).count() == 0


def test_segment_moves_follow_the_segments_of_each_month_end(shop):
    cust, _, orders, _ = shop
    ends = [dt.date(2023, 12, 31), dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    segments = [{r["customer_id"]: r["segment"] for r in customers.rfm_segments(cust, orders, end).collect()}
                for end in ends]
    expected = {}
    for before, now, end in zip(segments, segments[1:], ends[1:]):
        for customer, segment in now.items():
            spent = sum(Decimal(o[4]) for o in ORDERS if o[1] == customer and o[3] == "completed"
                        and (o[2].year, o[2].month) == (end.year, end.month))
            count, total = expected.get((end.replace(day=1), before.get(customer), segment), (0, 0))
            expected[end.replace(day=1), before.get(customer), segment] = count + 1, total + spent
    moves = segment_moves.rfm_segment_moves(cust, orders, dt.date(2024, 1, 1), dt.date(2024, 3, 1))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in moves.collect()} == expected


def test_customers_by_last_order_and_favourite(shop):
    cust, prod, orders, items = shop
    churned = customers.churn_risk(cust, orders, AS_OF).collect()  # the second customer is idle for 90 days only
    assert [tuple(r)[3:] for r in churned] == [(dt.date(2023, 3, 1), 487, 1, Decimal("10.00"))]
    favourites = customers.favourite_category_per_customer(orders, items, prod).collect()
    assert {r[0]: tuple(r)[1:] for r in favourites} == {
        1: ("Office", 72, False), 2: ("Office", 9, False), 3: ("Home, Office", 35, True), 5: ("Office", 1, False)}
    spans = {r[0]: tuple(r)[1:] for r in customers.customer_first_last_order(orders).collect()}
    assert spans[1] == (T(2023, 12, 20, 9), T(2024, 6, 30, 15, 30), 193) and spans[5][2] == 0 and set(spans) == {1, 2, 3, 5}


def test_category_week_and_month_totals(shop):
    _, prod, orders, items = shop
    D = Decimal
    assert {r[0]: tuple(r)[1:] for r in products.category_revenue_totals(items, orders, prod).collect()} == {
        "Home": (D("1480.00"), 37, 1), "Office": (D("426.00"), 117, 3), None: (D("6.00"), 6, 1)}
    weeks = {r[0]: tuple(r)[1:] for r in sales.weekly_sales_report(orders).collect()}
    assert weeks[dt.date(2024, 5, 20)] == (1, D("1450.00"), 1450.0)  # a Monday
    assert weeks[dt.date(2024, 6, 24)] == (2, D("156.00"), 78.0)  # both on the Sunday
    by_month = {r["product_id"]: tuple(r)[1:] for r in products.monthly_product_revenue_pivot(items, orders, 2024).collect()}
    assert by_month[2] == tuple(D(n) for n in (20, 0, 0, 30, 150, 0, 0, 0, 0, 0, 0, 0))
    assert sum(by_month[1]) == 116  # the order of 2023 is left out
    months = {tuple(r)[:2]: tuple(r)[2:] for r in products.monthly_category_revenue(items, orders, prod).collect()}
    assert months[dt.date(2024, 5, 1), "Office"] == (D("200.00"), 35, 2)
