"""Structured Streaming jobs: Gold from arriving snapshots, ingest of landing archives."""
