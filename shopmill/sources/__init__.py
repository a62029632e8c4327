"""Readers and writers for raw tables, files, keyed tables and scratch storage."""
