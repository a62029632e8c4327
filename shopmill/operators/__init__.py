"""Domain-independent DataFrame operators that handle data skew."""
