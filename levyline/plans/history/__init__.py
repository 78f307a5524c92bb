"""Jobs that audit and query the SCD Type 2 tables."""
