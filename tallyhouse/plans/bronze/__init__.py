"""Bronze layer: every raw source record, with its origin and ingestion time."""
