"""Readers for the typed tables, the flight CSV files and the raw archives."""
