"""Data quality jobs that clean, validate and profile raw records."""
