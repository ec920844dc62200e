"""Structured Streaming jobs over flight and jam records as they arrive."""

from tidewater.streaming.jobs import (
    streaming_carrier_monthly_delay,
    streaming_flight_activity,
    streaming_latest_flights,
    streaming_trending_tracks,
)
from tidewater.streaming.lateness import LATE_JAM_REPORT_SQL, late_jam_report

__all__ = [
    "LATE_JAM_REPORT_SQL",
    "late_jam_report",
    "streaming_carrier_monthly_delay",
    "streaming_flight_activity",
    "streaming_latest_flights",
    "streaming_trending_tracks",
]
