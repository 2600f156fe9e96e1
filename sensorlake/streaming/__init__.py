"""Structured Streaming jobs: ingestion into Bronze, Silver and the narrow table,
topic inspection, and downstream streams over Bronze."""
