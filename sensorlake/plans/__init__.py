"""Batch jobs over the lake tables.

Each report exists twice: as a transform of DataFrames (``*_report``), which is what
tests and other jobs compose, and as a job taking ``(spark, lake_root)`` that reads
the lake's tables and returns the result DataFrame without collecting it.
"""
