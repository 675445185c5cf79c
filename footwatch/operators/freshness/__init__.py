"""Data freshness of upstream jobs, derived from the markers they log."""
