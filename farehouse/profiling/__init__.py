"""Profile the raw feeds before relying on any data quality rules."""
