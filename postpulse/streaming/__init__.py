"""Structured Streaming jobs: ingest, counting, sliding totals and snapshot serving."""
