"""Profiling of the raw source data, from which the data quality rules were derived."""
