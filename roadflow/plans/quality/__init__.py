"""Data quality checks for the feed, message delivery, sensors and segment register."""
