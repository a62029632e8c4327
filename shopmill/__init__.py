"""Spark jobs that turn an online shop's clickstream and product pages into a sales warehouse."""

__version__ = "0.1.0"
