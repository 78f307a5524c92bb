"""Validated, versioned and analytics-ready tax return tables on Apache Spark."""

__version__ = "0.1.0"
