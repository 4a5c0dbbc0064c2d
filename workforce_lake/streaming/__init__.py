"""Structured Streaming jobs: landing files to bronze, and live daily attendance."""

from workforce_lake.streaming.attendance_stream import attendance_stream_daily
from workforce_lake.streaming.bronze_stream import bronze_ingest_stream

__all__ = ["attendance_stream_daily", "bronze_ingest_stream"]
