"""Column expressions shared by batch and streaming jobs.

Everything here is a built-in Spark expression, so it runs inside whole-stage code
generation on the executors; no Python runs per row.
"""
