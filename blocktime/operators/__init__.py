"""Reusable, skew-resistant DataFrame operators that prevent any single key from overloading a task."""
