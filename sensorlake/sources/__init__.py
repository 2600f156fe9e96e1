"""Readers: lake tables, landing folders, message topics and literal rows."""
