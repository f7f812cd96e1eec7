"""Tables updated incrementally by Structured Streaming between monthly runs."""

from duewatch.streaming.live_table import LiveTable, read_stream
from duewatch.streaming.trackers import (
    track_account_features,
    track_daily_collections,
    track_defaults,
    track_latest_accounts,
    track_segments,
)

__all__ = [
    "LiveTable",
    "read_stream",
    "track_account_features",
    "track_daily_collections",
    "track_defaults",
    "track_latest_accounts",
    "track_segments",
]
