"""A payments lakehouse on plain Apache Spark: raw files in, trusted tables and fraud alerts out."""

__version__ = "0.1.0"
