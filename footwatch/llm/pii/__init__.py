"""PII detection and redaction using fixed rules and candidates scored by gradient-boosted trees."""
