"""Structured Streaming jobs that apply racing-data drops as they land."""

from pitwall.streaming.drops import (
    driver_standings_stream,
    fastest_laps_stream,
    incoming_stream,
    live_positions_stream,
    results_ingest_stream,
)

__all__ = [
    "driver_standings_stream", "fastest_laps_stream", "incoming_stream", "live_positions_stream",
    "results_ingest_stream",
]
