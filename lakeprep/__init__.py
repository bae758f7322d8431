"""Ingest, profile, clean and publish a retailer's data lake with PySpark."""

__version__ = "0.1.0"
