"""Warehouse tables and load jobs."""
