"""Incremental table updates that handle late data, duplicates and restarts."""
