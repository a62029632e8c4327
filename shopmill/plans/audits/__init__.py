"""Data quality audits for records that the warehouse drops, duplicates or misprices."""
