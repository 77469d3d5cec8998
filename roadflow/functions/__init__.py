"""Column expressions for timestamps, feed text, traffic rules and coordinates."""
