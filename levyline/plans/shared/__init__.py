"""Inputs shared across jobs."""
