"""Approximate queries with known error bounds, based on sketches, sampling and resampling."""
