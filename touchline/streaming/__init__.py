"""Structured Streaming jobs: staging and metrics kept current as event files land."""

from touchline.streaming.events import (
    event_file_stream,
    refresh_player_match_metrics,
    run_event_type_counts,
    run_player_match_metrics,
    run_staged_events,
)

__all__ = [
    "event_file_stream", "refresh_player_match_metrics", "run_event_type_counts", "run_player_match_metrics",
    "run_staged_events",
]
