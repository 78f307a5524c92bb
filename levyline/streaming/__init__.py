"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns a configured ``DataStreamWriter``, so the caller
chooses both the source and the trigger.
"""
