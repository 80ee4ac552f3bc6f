"""Models trained on historical data. Parameters that scale with the data stay in DataFrames."""
