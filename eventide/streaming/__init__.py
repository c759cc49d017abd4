"""Structured Streaming jobs: tracking ingest, windowed counts and stream scoring."""
