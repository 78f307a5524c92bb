"""Column groups and table schemas shared by every job."""

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"
# Keys are unsigned 64-bit hashes, and half of them would overflow a bigint.
KEY_TYPE = "decimal(20,0)"

# Standard field names of a tax return, in the order expected in source files.
FIELDS = (
    "taxpayer_id",
    "nric",
    "full_name",
    "filing_status",
    "assessment_year",
    "filing_date",
    "annual_income",
    "chargeable_income",
    "tax_payable",
    "tax_paid",
    "total_reliefs",
    "number_of_dependents",
    "occupation",
    "residential_status",
    "postal_code",
    "housing_type",
    "cpf_contribution",
    "foreign_income",
)

# Standard name -> source column name, where the two differ.
COLUMN_MAP = {
    "annual_income": "annual_income_sgd",
    "total_reliefs": "total_reliefs_sgd",
    "chargeable_income": "chargeable_income_sgd",
    "cpf_contribution": "cpf_contributions_sgd",
    "foreign_income": "foreign_income_sgd",
    "tax_payable": "tax_payable_sgd",
    "tax_paid": "tax_paid_sgd",
}

# Fields required by the data quality rules.
REQUIRED_FIELDS = (
    "nric",
    "postal_code",
    "assessment_year",
    "filing_date",
    "annual_income",
    "total_reliefs",
    "chargeable_income",
    "cpf_contribution",
    "residential_status",
)

MEASURES = (
    "annual_income",
    "total_reliefs",
    "chargeable_income",
    "cpf_contribution",
    "foreign_income",
    "tax_payable",
    "tax_paid",
)
ATTRIBUTES = (
    "full_name",
    "filing_status",
    "residential_status",
    "number_of_dependents",
    "occupation",
    "postal_code",
    "housing_type",
)
AUDIT_COLUMNS = ("created_run_id", "last_seen_run_id", "created_at", "updated_at")
VALIDITY_COLUMNS = ("version", "effective_start", "effective_end", "is_current")

# Rows that match on these columns represent the same filing or the same taxpayer state.
FACT_CONTENT = (
    "return_key",
    "taxpayer_id",
    "assessment_year",
    "filing_date",
    *MEASURES,
)
TAXPAYER_CONTENT = ("taxpayer_id", "nric", *ATTRIBUTES, "geo_id")

FACT_COLUMNS = ("return_id", *FACT_CONTENT, *AUDIT_COLUMNS, *VALIDITY_COLUMNS)
TAXPAYER_COLUMNS = (*TAXPAYER_CONTENT, *AUDIT_COLUMNS, *VALIDITY_COLUMNS)
GEO_COLUMNS = ("geo_id", "postal_code", "region", *AUDIT_COLUMNS)
FILE_COLUMNS = ("file_id", "file_name", "file_size", "file_mtime")
LEDGER_COLUMNS = (*FILE_COLUMNS, "first_processed_at", "processed_at", "is_new")
STATE_COLUMNS = ("run_id", "run_timestamp", "last_assessment_year")

_COLUMNS_BY_TYPE = {
    MONEY_TYPE: MEASURES,
    KEY_TYPE: ("return_key", "taxpayer_id", "geo_id"),
    "int": ("assessment_year", "number_of_dependents", "last_assessment_year"),
    "bigint": ("return_id", "version", "file_size"),
    "boolean": ("is_current", "is_new"),
    "date": ("filing_date",),
    "timestamp": (
        "created_at",
        "updated_at",
        "effective_start",
        "effective_end",
        "file_mtime",
        "first_processed_at",
        "processed_at",
        "run_timestamp",
    ),
}
_COLUMN_TYPES = {
    name: data_type for data_type, names in _COLUMNS_BY_TYPE.items() for name in names
}


def build_ddl(*columns: str) -> str:
    """Build the DDL schema string for a warehouse table with the given columns."""
    return ", ".join(f"{name} {_COLUMN_TYPES.get(name, 'string')}" for name in columns)
