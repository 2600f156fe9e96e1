"""sensorlake: IoT sensor ingestion and analytics on Apache Spark.

The package reads raw sensor readings from landing folders of JSON Lines files and
from message topics, validates them with column expressions shared by batch and
Structured Streaming jobs, appends them to checkpointed Bronze, Silver and narrow
tables, and runs reports, sequence analytics and simple models over those tables.

Layout:

- ``functions``  column expressions (JSON fields, time parsing, byte decoding)
- ``operators``  DataFrame -> DataFrame building blocks (record parsing, curation,
  chunked sequence scans, salted top-k, exact medians)
- ``sources``    readers for landing folders, topics and tables
- ``sinks``      table writers (append, overwrite, day-partitioned overwrite, upserts)
- ``plans``      batch jobs over the lake tables, one function per report
- ``streaming``  Structured Streaming jobs (ingestion, downstream aggregations)
"""

__version__ = "0.1.0"
