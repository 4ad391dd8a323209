"""Batch jobs that write tables or models.

To recover an interrupted job, rerun it before any other job rewrites its tables.
"""
