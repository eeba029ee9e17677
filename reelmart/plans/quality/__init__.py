"""Data quality checks: key violations, dropped rows, duplicates and suspicious activity."""
