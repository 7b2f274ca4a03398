"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job processes all new files and stops, or keeps running if ``poll_seconds`` is set.
When restarted with the same output directory, it resumes without losing or duplicating rows.
"""

from tallyhouse.streaming.ledger import (
    stream_daily_limit_usage,
    stream_daily_totals,
    stream_suspicious_alerts,
)
from tallyhouse.streaming.logs import stream_audit_failures, stream_committed_changes
from tallyhouse.streaming.payments import (
    stream_process_transfers,
    stream_request_intake,
)

__all__ = [
    "stream_audit_failures",
    "stream_committed_changes",
    "stream_daily_limit_usage",
    "stream_daily_totals",
    "stream_process_transfers",
    "stream_request_intake",
    "stream_suspicious_alerts",
]
