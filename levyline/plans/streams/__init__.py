"""Streaming jobs that replay a table as their source."""
