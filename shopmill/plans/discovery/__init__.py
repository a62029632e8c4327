"""Discover shop hosts and product ids in the clickstream to build the crawler's input lists."""
