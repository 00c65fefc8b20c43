"""Readers for the transaction and profile topics, typed tables and JSON-lines backfills."""
