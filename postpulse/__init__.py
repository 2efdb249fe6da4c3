"""postpulse: volume and keyword-mention analytics for streams of short posts, on Spark.

The package counts posts per second and keyword mentions over time, keeps those
counts in tables, and turns them into trailing rates, leaderboards and dashboard
snapshots, over stored history (DataFrames) and live data (Structured Streaming).

Layout:
  sources/    fixed-schema readers and writers for the input tables and topics
  functions/  scalar column expressions shared by the operators
  operators/  DataFrame -> DataFrame building blocks
  plans/      named queries over a folder of input tables
  streaming/  Structured Streaming jobs
  cli.py      ``python -m postpulse``: run a named query over a data folder
"""

__version__ = "0.1.0"
