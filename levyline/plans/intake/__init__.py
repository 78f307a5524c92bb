"""Ingestion jobs for input files, the file ledger and the watermark."""
