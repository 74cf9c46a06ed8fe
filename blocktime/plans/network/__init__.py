"""Graph analysis of the airport network. Flights are first aggregated to one row per route, regardless of volume."""
