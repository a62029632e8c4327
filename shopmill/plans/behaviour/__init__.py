"""Visitor behaviour analytics. Visitors are keyed by IP, the only identifier they all have."""
