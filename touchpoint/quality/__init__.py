"""Data quality checks: payload keys, feed schemas, invalid records, duplicates and late data."""
