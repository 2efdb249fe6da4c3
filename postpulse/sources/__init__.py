"""Readers and writers for the input tables, topics and channels."""

from postpulse.sources.tables import read_table

__all__ = ["read_table"]
