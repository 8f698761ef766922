"""Structured Streaming jobs: continuous ingest and a running language report."""
