"""Readers for input tables, responses and CSV files, and writers for job results."""
