"""Structured Streaming jobs over the order change feed."""

from orderlens.streaming.feed_streams import (read_customer_totals, read_daily_totals,
                                              read_feed_stream, read_merged_orders,
                                              start_customer_totals, start_daily_totals,
                                              start_order_merge)

__all__ = ["read_customer_totals", "read_daily_totals", "read_feed_stream", "read_merged_orders",
           "start_customer_totals", "start_daily_totals", "start_order_merge"]
