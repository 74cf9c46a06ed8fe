"""Punctuality and traffic metrics beyond the standard rankings, by carrier, airport and route."""
