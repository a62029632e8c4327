"""Column expressions for parsing text, numbers, timestamps, URLs, JSON and HTML."""
