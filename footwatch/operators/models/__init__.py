"""Models of expected visit patterns, used for anomaly detection."""
