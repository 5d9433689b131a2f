"""Edge cases on small invented inputs: exact band boundaries, ties, same-instant orders
and a cohort whose next month lies past the reporting end."""

import datetime as dt
from decimal import Decimal


from orderlens.plans import cohorts, customers, inventory, products, sales

T = dt.datetime
ORDER_SCHEMA = ("id long, customer_id long, order_date timestamp_ntz, status string, "
                "total_amount decimal(10,2)")
ITEM_SCHEMA = "id long, order_id long, product_id long, quantity int, unit_price decimal(10,2)"
PRODUCT_SCHEMA = "id long, name string, category string, price decimal(10,2), stock_quantity int"
CUSTOMER_SCHEMA = "id long, email string, name string, country string, created_at timestamp_ntz"


def _orders(spark, rows):
    return spark.createDataFrame(
        [(i, c, t, s, None if a is None else Decimal(a)) for i, c, t, s, a in rows], ORDER_SCHEMA)


def _items(spark, rows):
    return spark.createDataFrame(
        [(n, o, p, q, Decimal(u)) for n, (o, p, q, u) in enumerate(rows, 1)], ITEM_SCHEMA)


def _products(spark, rows):
    return spark.createDataFrame(
        [(i, name, cat, Decimal("1.00"), stock) for i, name, cat, stock in rows], PRODUCT_SCHEMA)


def _customers(spark, ids):
    return spark.createDataFrame([(i, f"c{i}@example.com", f"C{i}", None, None) for i in ids],
                                 CUSTOMER_SCHEMA)


def test_stock_status_at_exact_cover_boundaries(spark):
    # Invented catalogue: id, name, category, stock; each sold once in June.
    cat = _products(spark, [(1, "Seven", "A", 7), (2, "Six", "A", 6), (3, "Thirty", "A", 30),
                            (4, "Ninety", "A", 90), (5, "NinetyOne", "A", 91),
                            (6, "SixUnits", "A", 0), (7, "FiftyEight", "A", 0)])
    orders = _orders(spark, [(1, 1, T(2024, 6, 1, 12), "completed", "1.00")])
    sold = {1: 90, 2: 90, 3: 90, 4: 90, 5: 90, 6: 6, 7: 58}
    items = _items(spark, [(1, p, q, "1.00") for p, q in sold.items()])
    report = inventory.inventory_status(cat, items, orders, dt.date(2024, 6, 30))
    got = {r["product_name"]: (r["days_until_stockout"], r["stock_status"],
                               r["reorder_quantity"], r["position"]) for r in report.collect()}
    # Critical below 7 days, Low below 30, Adequate up to 90 inclusive; reorder is
    # ceil(units * 45 / 90) - stock, exact (6 units give 3, 58 give 29).
    assert got == {"SixUnits": (0.0, "Critical", 3, 1), "FiftyEight": (0.0, "Critical", 29, 2),
                   "Six": (6.0, "Critical", 39, 3), "Seven": (7.0, "Low", 38, 4),
                   "Thirty": (30.0, "Adequate", 15, 5), "Ninety": (90.0, "Adequate", 0, 6),
                   "NinetyOne": (91.0, "Overstocked", 0, 7)}


def test_trend_flags_only_deviations_beyond_thirty_percent(spark):
    orders = _orders(spark, [(1, 1, T(2024, 1, 1, 9), "completed", "70.00"),
                             (2, 1, T(2024, 1, 2, 9), "completed", "130.00"),
                             (3, 1, T(2024, 1, 3, 9), "completed", "200.00")])
    rows = sales.sales_trend(orders, dt.date(2024, 1, 3), days=3).orderBy("sales_date").collect()
    # 130 against the mean of 70 and 130 is exactly +30%: not beyond the threshold.
    assert [(r["current_date_revenue_vs_7_days_avg_pct"], r["flag"]) for r in rows] == [
        (0.0, "Normal"), (30.0, "Normal"), (50.0, "Need to be Check")]


def test_december_cohort_counts_january_after_the_end(spark):
    orders = _orders(spark, [
        (1, 1, T(2024, 12, 15), "completed", "10.00"),
        (2, 1, T(2025, 1, 10), "completed", "20.00"),
        (3, 2, T(2024, 12, 31, 23, 59, 59), "completed", None),
        (4, 3, T(2025, 1, 5), "completed", "5.00"),
    ])
    rows = cohorts.cohort_retention(orders, dt.date(2024, 1, 1), dt.date(2025, 1, 1)).collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2024, 12, 1), 2, Decimal("10.00"), 2, 50.0)]


def test_tied_revenue_shares_a_rank_and_leaves_a_gap(spark):
    cat = _products(spark, [(1, "A", "Toys", 1), (2, "B", "Toys", 1), (3, "C", "Toys", 1)])
    orders = _orders(spark, [(1, 1, T(2024, 5, 1), "completed", "250.00")])
    items = _items(spark, [(1, 1, 10, "10.00"), (1, 2, 5, "20.00"), (1, 3, 1, "50.00")])
    report = products.product_performance(items, orders, cat, dt.date(2024, 6, 30))
    got = {r["product_name"]: (r["revenue_rank"], r["top_20_flag"]) for r in report.collect()}
    assert got == {"A": (1, "Top 20%"), "B": (1, "Top 20%"), "C": (3, "Normal")}


def test_tied_top_category_takes_the_first_name_and_null_last(spark):
    cat = _products(spark, [(1, "p1", "Books", 0), (2, "p2", "Art", 0), (3, "p3", None, 0),
                            (4, "p4", "Zoo", 0)])
    orders = _orders(spark, [(1, 1, T(2024, 3, 1, 10), "completed", "20.00"),
                             (2, 1, T(2024, 3, 2, 10), "completed", "20.00"),
                             (3, 1, T(2024, 3, 3, 10), "completed", "10.00"),
                             (4, 1, T(2024, 3, 4, 10), "completed", "5.00")])
    items = _items(spark, [(1, 1, 1, "10.00"), (1, 2, 1, "10.00"),
                           (2, 3, 1, "10.00"), (2, 4, 1, "10.00"),
                           (3, 3, 1, "10.00")])
    rows = sales.daily_sales_summary(orders, items, cat, dt.date(2024, 3, 1),
                                     dt.date(2024, 3, 5)).orderBy("date").collect()
    # Day 3 sells only an uncategorised product; day 4's order has no lines; day 5 has no order.
    assert [r["top_category"] for r in rows] == ["Art", "Zoo", None, "N/A", "N/A"]


def test_orders_at_the_same_instant_follow_id_order(spark):
    t = T(2024, 2, 1, 8)
    orders = _orders(spark, [(5, 1, t, "completed", "1.00"), (3, 1, t, "completed", "1.00"),
                             (7, 1, t + dt.timedelta(days=2), "completed", "1.00")])
    got = {r["id"]: (r["prev_order_id"], r["gap_days"])
           for r in customers.order_gap_days(orders).collect()}
    assert got == {3: (None, None), 5: (3, 0), 7: (5, 2)}


def test_rfm_scores_on_both_sides_of_each_threshold(spark):
    as_of = dt.date(2024, 11, 30)
    # customer: (days since the last order, number of orders of 1.00 each)
    shape = {1: (30, 20), 2: (31, 19), 3: (90, 11), 4: (91, 10), 5: (180, 6), 6: (181, 5),
             7: (365, 3), 8: (366, 2)}
    rows, n = [], 0
    for cust, (recency, count) in shape.items():
        day = as_of - dt.timedelta(days=recency)
        for k in range(count):
            n += 1
            rows.append((n, cust, T(day.year, day.month, day.day, 0, k), "completed", "1.00"))
    report = customers.rfm_segments(_customers(spark, shape), _orders(spark, rows), as_of)
    got = {r["customer_id"]: (r["recency_days"], r["frequency_count"], r["rfm_score"],
                              r["segment"]) for r in report.collect()}
    # Monetary quintiles over 8 customers have sizes 2, 2, 2, 1, 1 in spend order.
    assert got == {1: (30, 20, 15, "Champions"), 2: (31, 19, 12, "Champions"),
                   3: (90, 11, 11, "Loyal"), 4: (91, 10, 9, "Loyal"),
                   5: (180, 6, 8, "At Risk"), 6: (181, 5, 6, "At Risk"),
                   7: (365, 3, 5, "Lost"), 8: (366, 2, 3, "Lost")}


def test_equal_spend_across_quintile_edges_splits_by_customer_id(spark):
    orders = _orders(spark, [(i, i, T(2024, 1, i), "completed", "10.00") for i in range(1, 7)])
    got = {r["customer_id"]: r["quintile"] for r in customers.spend_quintiles(orders).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5}


def test_repeat_within_ninety_days_counts_the_ninetieth_day(spark):
    cat = _products(spark, [(1, "p1", "Toys", 0)])
    orders = _orders(spark, [(1, 1, T(2024, 1, 1, 23), "completed", "1.00"),
                             (2, 1, T(2024, 3, 31, 1), "completed", "1.00"),
                             (3, 2, T(2024, 1, 1, 1), "completed", "1.00"),
                             (4, 2, T(2024, 4, 1, 23), "completed", "1.00")])
    items = _items(spark, [(o, 1, 1, "1.00") for o in (1, 2, 3, 4)])
    rows = products.category_repeat_rate(items, orders, cat).collect()
    # 2024-01-01 to 2024-03-31 is 90 calendar days; to 2024-04-01 it is 91.
    assert [tuple(r) for r in rows] == [("Toys", 2, 1, 50.0)]
