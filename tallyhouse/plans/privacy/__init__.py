"""PII handling: role-based masking, and erasure for closed accounts."""
