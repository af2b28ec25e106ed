"""Structured Streaming jobs: order lines and customer records as they arrive.

Every job reads a feed as a stream of files, keeps its progress in a
checkpoint folder, and can be stopped and restarted from that checkpoint
without losing or repeating rows. No watermark is set: late lines are never
dropped, so state that exact results depend on is kept for the whole
stream.
"""

from tiermart.streaming.jobs import (
    daily_sales,
    latest_customers,
    read_feed_stream,
    stream_clean_sales,
    stream_daily_sales,
    stream_latest_customers,
    stream_revenue_by_category,
)

__all__ = [
    "daily_sales",
    "latest_customers",
    "read_feed_stream",
    "stream_clean_sales",
    "stream_daily_sales",
    "stream_latest_customers",
    "stream_revenue_by_category",
]
