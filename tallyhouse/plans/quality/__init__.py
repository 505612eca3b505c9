"""Data quality: expectations, quality gates, repairs and reconciliation."""
