"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark, because late-arriving lines must never be dropped. Jobs whose state is as
small as their result keep it in Spark's state store. Jobs that need line-level state keep it in
Parquet tables partitioned by week, so old weeks are processed only when late data affects them.
Per-store results are change logs, to which each batch appends only the rows that it changes.
"""
