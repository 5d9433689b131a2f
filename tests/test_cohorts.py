import datetime as dt

from pyspark.sql import functions as F

from orderlens.plans import cohorts
from orderlens.plans import reference_sql
from tests.compare import assert_same_rows, duck_rows, spark_rows


def test_cohort_retention_matches_sql(spark, sf001):
    df = cohorts.cohort_retention_report(spark, sf001)
    assert df.columns == ["cohort_month", "new_customers", "first_month_revenue",
                          "running_total_customers", "retention_rate_percent"]
    cols, expected = duck_rows(sf001, reference_sql("cohort_retention"))
    rows = spark_rows(df)
    assert_same_rows(rows, expected, cols)
    last = max(rows, key=lambda r: r[0])
    assert last[3] == sum(r[1] for r in rows)


def test_next_month_retention_matches_sql(spark, sf001):
    cols, expected = duck_rows(sf001, reference_sql("next_month_retention"))
    assert_same_rows(spark_rows(cohorts.next_month_retention_report(spark, sf001)), expected, cols)


def test_monthly_distinct_buyers_matches_sql(spark, sf001):
    cols, expected = duck_rows(sf001, reference_sql("monthly_distinct_buyers"))
    assert_same_rows(spark_rows(cohorts.monthly_distinct_buyers_report(spark, sf001)),
                     expected, cols)


def test_cohort_small_case(spark):
    # Invented orders: a returning buyer, a December cohort and a null customer.
    rows = [
        (1, 1, dt.datetime(2023, 12, 20, 9), "completed", 20),
        (2, 1, dt.datetime(2024, 1, 10, 10), "completed", 20),
        (3, 1, dt.datetime(2024, 2, 5, 10), "completed", 40),
        (5, 2, dt.datetime(2024, 1, 31, 23, 59, 59), "completed", 30),
        (6, 2, dt.datetime(2024, 2, 10, 12), "cancelled", 80),
        (8, 3, dt.datetime(2024, 5, 15, 12), "completed", 150),
        (9, 3, dt.datetime(2024, 5, 20, 12), "completed", 1450),
        (10, 3, dt.datetime(2024, 6, 10, 12), "completed", 6),
        (11, 4, dt.datetime(2024, 12, 3), "completed", None),
        (12, 4, dt.datetime(2025, 1, 3), "completed", 5),
        (13, None, dt.datetime(2024, 6, 30, 18), "completed", 40),
        (14, 5, dt.datetime(2024, 3, 1), " completed", 10),
    ]
    orders = spark.createDataFrame(
        rows, "id long, customer_id long, order_date timestamp_ntz, status string, total_amount int"
    ).withColumn("total_amount", F.col("total_amount").cast("decimal(10,2)"))
    out = {r[0]: tuple(r[1:]) for r in cohorts.cohort_retention(orders).collect()}
    assert out[dt.date(2024, 1, 1)] == (2, 50, 2, 50.0)
    assert out[dt.date(2024, 5, 1)] == (1, 1600, 3, 100.0)
    assert out[dt.date(2024, 12, 1)] == (1, 0, 4, 100.0)
    assert len(out) == 3
