"""Timesheet-based effort estimates per user and task name, and their reliability metrics."""
