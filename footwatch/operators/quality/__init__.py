"""Data quality checks for source rows that would be silently dropped, misassigned or duplicated."""
