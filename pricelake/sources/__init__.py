"""Readers of landed tables, the snapshot lake and catalog registration."""
