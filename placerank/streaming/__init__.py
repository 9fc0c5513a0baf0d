"""Structured Streaming versions of the listing ingest and weather statistics."""

from placerank.streaming.ingest import run_listing_stream, streamed_ids
from placerank.streaming.weather import current_season_year_stats, run_weather_stream

__all__ = ["current_season_year_stats", "run_listing_stream", "run_weather_stream", "streamed_ids"]
