"""Gold: published metrics aggregated by day, merchant and customer."""
