"""Structured Streaming jobs that incrementally update stored tables as logs and samples arrive.

A locomotive may upload a log days after it was written, so late data is always accepted. A
watermark would drop it, and without one Spark's state store would keep every minute ever seen. The
state store therefore holds only state that is bounded by fleet size. State that grows over time is
kept in date-partitioned Parquet, so a batch reads only the affected dates, however long the history.

Batch processing is idempotent, so every job can be stopped and restarted at any point.
"""
