"""Structured Streaming jobs: continuous ingest, live rankings and taxi state."""
