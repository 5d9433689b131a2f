"""Plan shape: no Python in report plans, filters at the scan, partial top-k before shuffles."""

import pytest

from orderlens.plans import cohorts, customers, inventory, products, quality, sales
from orderlens.sources import load_table

REPORTS = {
    "cohort_retention": cohorts.cohort_retention_report,
    "product_performance": products.product_performance_report,
    "rfm_segments": customers.rfm_segments_report,
    "sales_trend": sales.sales_trend_report,
    "inventory_status": inventory.inventory_status_report,
    "purchase_patterns": customers.purchase_patterns_report,
    "daily_sales_summary": sales.daily_sales_summary_report,
    "high_value_customers": customers.high_value_customers_report,
    "order_gap_days": customers.order_gap_days_report,
    "audit_constraints": quality.audit_constraints_report,
    "monthly_category_revenue": products.monthly_category_revenue_report,
    "monthly_sales_trend": sales.monthly_sales_trend_report,
    "customer_cohort_matrix": cohorts.customer_cohort_matrix_report,
    "category_inventory_cover": inventory.category_inventory_cover_report,
    "new_vs_returning_revenue": cohorts.new_vs_returning_revenue_report,
    "category_repeat_rate": products.category_repeat_rate_report,
}

# Reports that number rows across range partitions start at a checkpoint, not at
# the scan.  For these two the part before the numbering is looked at.
BEFORE_NUMBERING = {"product_performance": lambda t: products.sales_per_product(
                        t("shop_order_items"), t("shop_orders"), t("shop_products")),
                    "inventory_status": lambda t: inventory.stock_cover(
                        t("shop_products"), t("shop_order_items"), t("shop_orders"))}
COMPLETED_ONLY = {"cohort_retention", "product_performance", "sales_trend", "inventory_status",
                  "purchase_patterns", "daily_sales_summary", "order_gap_days",
                  "monthly_category_revenue", "monthly_sales_trend", "customer_cohort_matrix",
                  "category_inventory_cover", "new_vs_returning_revenue", "category_repeat_rate"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def full_scan_metadata(spark):
    # Plan text shortens pushed-filter lists unless this limit is raised.
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_python_in_plan(spark, sf001, name):
    plan = _plan(REPORTS[name](spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("name", sorted(COMPLETED_ONLY))
def test_status_filter_reaches_scan(spark, sf001, name):
    if name in BEFORE_NUMBERING:
        plan = _plan(BEFORE_NUMBERING[name](lambda table: load_table(spark, sf001, table)))
    else:
        plan = _plan(REPORTS[name](spark, sf001))
    assert "EqualTo(status,completed)" in plan


@pytest.mark.parametrize("name", ["sales_trend", "daily_sales_summary"])
def test_date_range_reaches_scan(spark, sf001, name):
    plan = _plan(REPORTS[name](spark, sf001))
    assert "GreaterThanOrEqual(order_date" in plan and "LessThan(order_date" in plan


def test_top_category_limits_before_shuffle(spark, sf001):
    plan = sales.daily_sales_summary_report(spark, sf001)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_only_narrow_columns_read(spark, sf001):
    plan = _plan(customers.high_value_customers_report(spark, sf001))
    assert "ReadSchema: struct<id:bigint,email:string,name:string>" in plan


def test_lines_prefiltered_by_the_days_orders_when_not_broadcast(spark, sf001):
    # As on large data: the order side is too big to broadcast and the line
    # scan is large, so Spark filters lines with a bloom filter of the day's
    # order ids before the shuffle.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        df = sales.daily_sales_summary_report(spark, sf001)
        plan = df._jdf.queryExecution().optimizedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert "might_contain" in plan and "bloom_filter_agg" in plan
