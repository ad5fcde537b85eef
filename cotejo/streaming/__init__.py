"""Structured Streaming jobs that incrementally update stored tables. Rows may arrive out of order or arbitrarily late."""
