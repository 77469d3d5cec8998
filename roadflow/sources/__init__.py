"""Readers for messages, files and the stored tables."""
