"""Structured Streaming jobs that maintain tables incrementally.

Each table converges to its batch equivalent regardless of arrival order, batch boundaries or
restarts. Watermarks would drop late rows, so they are not used and state is retained indefinitely.
"""
