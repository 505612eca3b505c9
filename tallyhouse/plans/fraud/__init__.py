"""Fraud detection: rules, rule evaluation, features, models and network analysis."""
