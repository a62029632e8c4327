"""Customer analytics: identity resolution, customer value and retention."""
