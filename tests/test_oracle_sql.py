"""Each report with a SQL statement beside it must return the same rows at sf0.01."""

import pytest

from orderlens import corrections, migration
from orderlens.plans import (baskets, cohorts, cube, customers, feed, fulfilment, inventory, products,
                             quality, reconciliation, reference_sql, sales, segment_moves)
from orderlens.streaming import feed_streams
from tests.compare import assert_same_rows, duck_rows, spark_rows

REPORTS = {
    "cohort_retention": cohorts.cohort_retention_report,
    "next_month_retention": cohorts.next_month_retention_report,
    "monthly_distinct_buyers": cohorts.monthly_distinct_buyers_report,
    "customer_cohort_matrix": cohorts.customer_cohort_matrix_report,
    "new_vs_returning_revenue": cohorts.new_vs_returning_revenue_report,
    "completed_orders_in_range": sales.completed_orders_in_range_report,
    "orders_on_day": sales.orders_on_day_report,
    "store_wide_totals": sales.store_wide_totals_report,
    "gap_filled_daily_revenue": sales.gap_filled_daily_revenue_report,
    "weekly_sales_report": sales.weekly_sales_report_report,
    "daily_sales_summary": sales.daily_sales_summary_report,
    "sales_trend": sales.sales_trend_report,
    "monthly_sales_trend": sales.monthly_sales_trend_report,
    "daily_status_breakdown": sales.daily_status_breakdown_report,
    "customer_order_totals": customers.customer_order_totals_report,
    "customer_order_enrichment": customers.customer_order_enrichment_report,
    "customer_first_last_order": customers.customer_first_last_order_report,
    "customers_ordering_in_year": customers.customers_ordering_in_year_report,
    "high_value_customers": customers.high_value_customers_report,
    "churn_risk": customers.churn_risk_report,
    "spend_quintiles": customers.spend_quintiles_report,
    "rfm_segments": customers.rfm_segments_report,
    "favourite_category_per_customer": customers.favourite_category_per_customer_report,
    "order_gap_days": customers.order_gap_days_report,
    "purchase_patterns": customers.purchase_patterns_report,
    "line_revenue": products.line_revenue_report,
    "order_lines_enriched": products.order_lines_enriched_report,
    "product_performance": products.product_performance_report,
    "category_revenue_totals": products.category_revenue_totals_report,
    "monthly_category_revenue": products.monthly_category_revenue_report,
    "category_repeat_rate": products.category_repeat_rate_report,
    "monthly_product_revenue_pivot": products.monthly_product_revenue_pivot_report,
    "inventory_status": inventory.inventory_status_report,
    "category_inventory_cover": inventory.category_inventory_cover_report,
    "frequently_bought_together": baskets.frequently_bought_together_report,
    "order_fulfilment_times": fulfilment.order_fulfilment_times_report,
    "revenue_reconciliation": reconciliation.revenue_reconciliation_job,
    "sales_cube": cube.sales_cube_report,
    "rfm_segment_moves": segment_moves.rfm_segment_moves_report,
    "daily_sales_corrections": corrections.daily_sales_corrections_report,
    "migrate_store_schema": migration.migrate_store_schema_job,
    "audit_constraints": quality.audit_constraints_report,
    "duplicate_emails": quality.duplicate_emails_report,
    "orphan_order_items": quality.orphan_order_items_report,
    "orders_without_account": quality.orders_without_account_report,
    "status_domain_counts": quality.status_domain_counts_report,
    "category_spelling_variants": quality.category_spelling_variants_report,
    "dedupe_order_feed": feed.dedupe_order_feed_report,
    "late_feed_events": feed.late_feed_events_report,
    "feed_status_changes": feed.feed_status_changes_report,
    "upsert_orders_from_feed": feed_streams.upsert_orders_from_feed_report,
    "customer_totals_stream": feed_streams.customer_totals_stream_report,
    "daily_totals_stream": feed_streams.daily_totals_stream_report,
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, sf001, name):
    df = REPORTS[name](spark, sf001)
    cols, expected = duck_rows(sf001, reference_sql(name))
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected, cols)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = REPORTS[name](spark, odd_dir)
    cols, expected = duck_rows(odd_dir, reference_sql(name))
    assert_same_rows(spark_rows(df), expected, cols)


def test_product_performance_distributed_rank_matches_sql(spark, sf001):
    from orderlens.sources import load_table
    df = products.product_performance(load_table(spark, sf001, "shop_order_items"),
                                      load_table(spark, sf001, "shop_orders"),
                                      load_table(spark, sf001, "shop_products"), products.AS_OF)
    cols, expected = duck_rows(sf001, reference_sql("product_performance"))
    assert_same_rows(spark_rows(df), expected, cols)


def test_inventory_distributed_numbering_matches_sql(spark, sf001):
    from orderlens.sources import load_table
    df = inventory.inventory_status(load_table(spark, sf001, "shop_products"),
                                    load_table(spark, sf001, "shop_order_items"),
                                    load_table(spark, sf001, "shop_orders"), inventory.AS_OF)
    cols, expected = duck_rows(sf001, reference_sql("inventory_status"))
    assert_same_rows(spark_rows(df), expected, cols)


@pytest.mark.parametrize("name", ["order_gap_days", "feed_status_changes"])
def test_range_split_sequences_match_sql(spark, sf001, name):
    from orderlens.sources import load_table
    if name == "order_gap_days":
        df = customers.order_gap_days(load_table(spark, sf001, "shop_orders"), split="range")
    else:
        df = feed.feed_status_changes(load_table(spark, sf001, "order_feed"), split="range")
    cols, expected = duck_rows(sf001, reference_sql(name))
    assert_same_rows(spark_rows(df), expected, cols)
