"""Continuous versions of the ingest and reporting jobs over tables that keep landing."""
