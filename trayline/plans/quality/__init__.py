"""Cross-table data quality checks for referential integrity and late-arriving data."""
