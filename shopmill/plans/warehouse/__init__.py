"""The sales star schema, its reporting marts and their data quality checks."""
