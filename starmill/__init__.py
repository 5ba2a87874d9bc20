"""Starmill: build, validate and analyse dimensional warehouses with PySpark."""

__version__ = "0.2.0"
