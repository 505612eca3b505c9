"""Silver layer: validated, typed and deduplicated payments, merchants, and customer history."""
