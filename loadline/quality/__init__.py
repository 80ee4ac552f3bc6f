"""Data quality checks for dropped, duplicated and malformed input records."""
