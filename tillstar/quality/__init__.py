"""Cleaning, validating, profiling and auditing order lines."""
