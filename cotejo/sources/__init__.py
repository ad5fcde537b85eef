"""Data sources and sinks: input tables, scratch storage and job-managed tables."""
