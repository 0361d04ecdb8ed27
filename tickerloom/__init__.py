"""Tickerloom: a market-data warehouse and its analytics, written as Spark jobs."""

__version__ = "0.1.0"
