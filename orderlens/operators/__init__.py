"""Reusable multi-step operators built from Spark's own."""

from orderlens.operators.calendar import date_spine, fill_gaps
from orderlens.operators.dealing import deal_out
from orderlens.operators.ranking import (bucket_of, equal_count_buckets, equal_count_buckets_per_group,
                                         global_positions, rank_within_groups, tied_favourites, top_per_group)

__all__ = ["bucket_of", "date_spine", "deal_out", "equal_count_buckets", "equal_count_buckets_per_group",
           "fill_gaps", "global_positions", "rank_within_groups", "tied_favourites", "top_per_group"]
