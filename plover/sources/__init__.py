"""Readers: stored tables, uploaded text and CSV files, and message topics."""
