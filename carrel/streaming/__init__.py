"""Structured Streaming jobs that incrementally update results from the logs.

Each job module provides a consumer that merges micro-batches into a versioned table, for use with
`feed.start_merge_stream` on a live directory, and a job that replays a stored log through the same stream.
"""

from carrel.streaming.absence import stream_absence_alerts
from carrel.streaming.sessions import stream_study_sessions
from carrel.streaming.swipes import stream_gate_deduplication
from carrel.streaming.traffic import stream_article_traffic

__all__ = [
    "stream_absence_alerts",
    "stream_article_traffic",
    "stream_gate_deduplication",
    "stream_study_sessions",
]
