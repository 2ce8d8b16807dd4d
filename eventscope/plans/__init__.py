"""End-to-end jobs: each takes ``(spark, data_dir)`` and returns its result DataFrame.

``data_dir`` holds the raw feeds as ``<name>.parquet``. The functions only declare
the plan; the caller decides whether to collect, show or write it.
"""
