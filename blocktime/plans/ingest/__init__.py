"""Ingest flight records from raw archives and CSV files, and track rejected files and records."""
