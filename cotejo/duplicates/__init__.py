"""Duplicate detection for business keys, billed days, linked lines and uploaded files."""
