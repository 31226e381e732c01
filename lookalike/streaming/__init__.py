"""Structured Streaming jobs.

The classes in this package watch folders and update tables incrementally; see ``job.StreamJob``. The
functions exported here backfill them from the input tables and are called like the batch jobs.
"""

from lookalike.streaming.contacts import stream_contact_upsert
from lookalike.streaming.prospects import (
    stream_level_counts,
    stream_listing_purchases,
    stream_prospect_scores,
)
from lookalike.streaming.sales import (
    stream_buyer_registry,
    stream_new_buyers,
    stream_sales_cohort,
    stream_weekly_cohort,
)

__all__ = [
    "stream_buyer_registry",
    "stream_contact_upsert",
    "stream_level_counts",
    "stream_listing_purchases",
    "stream_new_buyers",
    "stream_prospect_scores",
    "stream_sales_cohort",
    "stream_weekly_cohort",
]
