"""Warehouse models as plain DataFrame transformations: staging views, enriched prices, marts and reports."""
