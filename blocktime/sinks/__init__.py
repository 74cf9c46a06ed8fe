"""Writers for reports, flight CSV, versioned tables and serving tables."""
