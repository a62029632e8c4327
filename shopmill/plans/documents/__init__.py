"""Convert the document store's event dump into JSONL exports and the typed raw table."""
