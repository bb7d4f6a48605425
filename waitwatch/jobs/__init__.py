"""Batch job entry points. Each takes storage locations, writes its output tables and returns a summary."""
