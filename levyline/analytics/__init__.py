"""Reports and audits over validated records, the star schema and the mart."""
