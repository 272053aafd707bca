"""Readers for CSV directories, raw CSV lines and typed source tables."""
