"""Ingest, validate, store and analyse market data with Apache Spark."""

__version__ = "0.1.0"
