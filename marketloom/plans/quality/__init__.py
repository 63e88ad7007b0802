"""Data quality checks for stored and cleaned data: rule suites, gap and outlier detection, and reconciliation."""
