"""Statistical and machine learning models for compliance and planning."""
