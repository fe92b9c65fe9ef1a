"""Sources: declared schemas, feed layout and readers (Parquet folders and JDBC)."""

from celltrace.sources.feeds import FEED_2G, FEED_3G, FEED_SPECS, FEED_TAGS, FEED_UP, Feed, FeedSpec
from celltrace.sources.tables import read_feed, read_feeds, read_history_table, read_table, table_path

__all__ = [
    "FEED_2G",
    "FEED_3G",
    "FEED_SPECS",
    "FEED_TAGS",
    "FEED_UP",
    "Feed",
    "FeedSpec",
    "read_feed",
    "read_feeds",
    "read_history_table",
    "read_table",
    "table_path",
]
