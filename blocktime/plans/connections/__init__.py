"""Queries on flight timing and relationships between flights: timelines, connections, through legs and trips."""
