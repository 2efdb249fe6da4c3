"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet dataset per input table (``topic_records``,
``feed``, ``store_cells``, ``snapshot_messages``, ``keyword_lists``). Where a
query's result can be stated in SQL, the module also defines that statement
(DuckDB dialect, tables as views under their names) as a ``*_SQL`` constant; the
tests compare both.
"""
