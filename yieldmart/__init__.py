"""Ingest, model, validate, publish and analyse yield-pool data on Apache Spark."""

__version__ = "0.1.0"
