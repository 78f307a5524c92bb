"""Warehouse table names and schemas."""

from levyline import schema

FACTS = "fact_tax_returns"
TAXPAYERS = "dim_taxpayer"
GEO = "dim_geo"
MART = "datamart_tax_returns"
ROW_RESULTS = "data_quality_results"
DOMAIN_SCORES = "agg_data_quality_metrics"
SUMMARY = "summary_report"
LEDGER = "processed_files"
LEDGER_CSV = "processed_files_csv"
STATE = "load_state"
UNSETTLED_TAXPAYERS = "unsettled_taxpayers"

PUBLISHED_TABLES = (GEO, TAXPAYERS, FACTS, MART, ROW_RESULTS, DOMAIN_SCORES, SUMMARY)

# Schemas of the incrementally loaded tables, used before their initial load.
TABLE_SCHEMAS = {
    FACTS: schema.build_ddl(*schema.FACT_COLUMNS),
    TAXPAYERS: schema.build_ddl(*schema.TAXPAYER_COLUMNS),
    GEO: schema.build_ddl(*schema.GEO_COLUMNS),
    LEDGER: schema.build_ddl(*schema.LEDGER_COLUMNS),
    STATE: schema.build_ddl(*schema.STATE_COLUMNS),
}
