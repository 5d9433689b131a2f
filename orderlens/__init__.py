"""orderlens: order analytics for an online shop, written as Spark DataFrame jobs.

The package turns the four store tables (customers, products, orders, order
lines), the order change feed and raw partner order files into reports,
data-quality audits, stored rollups and streaming totals.  Every report is a
function from DataFrames to a DataFrame; Spark plans and runs the work.

Layout:
    sources    typed loads of the store tables, JDBC reads, partner CSV import
    functions  column expressions shared by the reports (exact rounding, dates)
    operators  reusable multi-step operators (date spine, equal-count buckets,
               top-per-group, tied favourites)
    plans      the reports and audits themselves
    sinks      JSON/CSV exports, row counting, API payloads and delivery,
               partitioned and clustered layouts, stored rollups
    streaming  incremental totals and order-table merges over the change feed
"""

__version__ = "0.1.0"
