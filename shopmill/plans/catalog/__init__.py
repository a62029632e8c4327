"""Product catalog jobs: load page records, deduplicate them by product and check data quality."""
