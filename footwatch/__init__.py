"""Footwatch: monitoring of store-visit attribution on Apache Spark."""

__version__ = "0.1.0"
