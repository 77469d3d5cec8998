"""Structured Streaming jobs.

Each `start_*` function starts a query that writes to catalog tables and can be stopped and
restarted from the same checkpoint without losing or duplicating rows. The named queries replay a stored
table through these jobs.
"""
