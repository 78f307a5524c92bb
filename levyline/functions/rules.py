"""Data quality rules that a tax return must pass before it is loaded into the warehouse."""

from dataclasses import dataclass
from decimal import Decimal

DEFAULT_TOLERANCE = Decimal("0.01")

# Valid formats for national IDs and postal codes.
NRIC_PATTERN = r"\A[STFG]\d{7}[A-Z]\z"
POSTAL_CODE_PATTERN = r"\A\d{6}\z"


@dataclass(frozen=True)
class Rule:
    """A named SQL condition over cleaned fields, assigned to one data quality domain.

    A false result quarantines the row. A null result means unknown: it is reported, but the row is accepted.
    Reports find rule columns by name, so names must start with ``rule_``.
    """

    name: str
    domain: str
    condition: str

    def __post_init__(self) -> None:
        if not self.name.startswith("rule_"):
            raise ValueError(f"A rule's name must start with 'rule_': {self.name}")


def is_resident_sql(status: str = "residential_status") -> str:
    """Build a case-insensitive SQL predicate that matches the status "resident"."""
    return rf"{status} RLIKE r'(?i)\Aresident\z'"


def is_non_resident_sql(status: str = "residential_status") -> str:
    """Build a case-insensitive SQL predicate that matches the status "non-resident", with or without the hyphen."""
    return rf"{status} RLIKE r'(?i)\Anon-?resident\z'"


def standard_rules(income_tolerance: Decimal = DEFAULT_TOLERANCE) -> tuple[Rule, ...]:
    """Return the five standard rules in reporting order. Only the last can evaluate to null."""
    income_diff = "abs(annual_income - total_reliefs - chargeable_income)"
    return (
        _fail_on_null_rule(
            "rule_nric_format", "completeness", f"nric RLIKE r'{NRIC_PATTERN}'"
        ),
        _fail_on_null_rule(
            "rule_postal_code",
            "validity",
            f"postal_code RLIKE r'{POSTAL_CODE_PATTERN}'",
        ),
        _fail_on_null_rule(
            "rule_filing_date_after_assessment",
            "accuracy",
            "year(filing_date) > assessment_year",
        ),
        _fail_on_null_rule(
            "rule_chargeable_income",
            "accuracy",
            f"{income_diff} <= {income_tolerance:f}",
        ),
        Rule(
            "rule_cpf_residency",
            "accuracy",
            f"({is_resident_sql()} AND coalesce(cpf_contribution > 0, false))"
            f" OR coalesce({is_non_resident_sql()}, false)",
        ),
    )


def _fail_on_null_rule(name: str, domain: str, condition: str) -> Rule:
    """Build a rule that treats a null result, such as from a missing input, as a failure."""
    return Rule(name, domain, f"coalesce({condition}, false)")
