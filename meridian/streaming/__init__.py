"""Structured Streaming jobs: live feed ingestion, windowed word counts and rating updates."""
