"""Data sources: reading stored tables, fetching from the API and parsing its responses."""
