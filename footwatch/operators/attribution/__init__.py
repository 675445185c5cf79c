"""Aggregation and comparison of the offline and online attribution feeds."""
