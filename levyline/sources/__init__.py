"""Readers and writers: input files, Parquet tables, zones and the table store."""
