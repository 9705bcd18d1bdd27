"""Structured Streaming jobs that process lab records as they are entered."""

from labtally.streaming.live_publishing import stream_publish_susceptibility
from labtally.streaming.monitors import (
    stream_current_values,
    stream_daily_intake,
    stream_event_completion,
    stream_monthly_organism_counts,
    stream_new_resistance_alerts,
)

__all__ = [
    "stream_current_values",
    "stream_daily_intake",
    "stream_event_completion",
    "stream_monthly_organism_counts",
    "stream_new_resistance_alerts",
    "stream_publish_susceptibility",
]
