"""Batch jobs that maintain tables. Each writes to `out_dir`, or scratch space by default, and is safe to rerun."""
