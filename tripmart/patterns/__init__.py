"""Temporal patterns across trips, computed without generating trip pairs."""
