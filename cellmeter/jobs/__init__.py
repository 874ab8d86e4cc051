"""Batch jobs that modify stored data. Each is safe to interrupt and rerun."""
