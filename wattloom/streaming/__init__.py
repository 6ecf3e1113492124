"""Structured Streaming jobs that read Parquet files as they arrive in inbox directories.

By default a job processes the available data and exits, which suits scheduled runs; with ``every`` it keeps
running. In both modes it resumes from its checkpoint without losing or duplicating rows.
"""
