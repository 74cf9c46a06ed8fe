"""Serving table operations: upserts, overwrites, refreshes and lookups."""
