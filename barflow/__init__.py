"""Ingest, store and analyse monthly market price bars on Apache Spark."""

__version__ = "0.1.0"
