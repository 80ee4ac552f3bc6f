"""Change tracking: merge new API responses into stored tables and diff successive fetches."""
