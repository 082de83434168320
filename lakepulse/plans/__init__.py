"""Jobs: each reads stored tables from a folder (``<root>/<name>.parquet``), runs one
report or layer build as a Spark plan, and returns a ``DataFrame``.

Jobs that must leave a table behind (Gold tables partitioned by ``window_date``, the
quarantine partitioned by ``ingest_date``) write it below the session's shared checkpoint
folder and return a read of what was written.
"""
