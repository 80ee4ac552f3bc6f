"""Reports on task progress and logged hours."""
