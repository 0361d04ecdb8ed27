"""Data quality: the check suite and diagnostic queries for investigating failures."""
