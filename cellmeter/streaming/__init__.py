"""Structured Streaming jobs.

Except for the speed layer, each job is a class that keeps its tables and checkpoint in one
directory. Its ``start`` method resumes from the checkpoint and returns the running query.
"""
