"""Jobs that ingest raw feed text and staged readings into tables."""
