"""Table writers: append, overwrite, day-partitioned overwrite and key upserts."""
