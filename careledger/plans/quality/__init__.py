"""Read-only data quality checks that report invalid rows in delivered files and stored tables."""
