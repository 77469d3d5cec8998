"""Table and file sinks for job output."""
