"""Data quality for the typed flight records: corrections, validation and feed audits."""
