"""Batch jobs.

Each module provides DataFrame transformations, `run_*` entry points for jobs that write output, and
named queries, which take `(spark, data_dir)` and run a job over an entire data folder.
"""
