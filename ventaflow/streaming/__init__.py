"""Structured Streaming jobs: landing-file ingestion and running totals."""
