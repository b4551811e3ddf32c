"""Structured Streaming jobs: file ingestion and incremental staged pings, mart and reports."""
