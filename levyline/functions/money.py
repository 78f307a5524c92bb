"""Exact monetary aggregates, and ratios that handle division by zero."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.schema import MONEY_TOTAL_TYPE


def total(amount: str, name: str | None = None) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none. The alias defaults to the input name."""
    return F.expr(
        f"CAST(coalesce(sum({amount}), 0) AS {MONEY_TOTAL_TYPE}) AS {name or amount}"
    )


def revenue_aggregates(count_alias: str = "return_count") -> list[Column]:
    """Return the aggregates shared by most reports: row count, tax payable and tax paid."""
    return [
        F.expr(f"count(*) AS {count_alias}"),
        total("tax_payable"),
        total("tax_paid"),
    ]


def compute_control_totals(df: DataFrame, key_col: str) -> DataFrame:
    """Return one row for reconciliation: row count, distinct key count and tax paid (null if the column is absent)."""
    tax_paid = (
        total("tax_paid")
        if "tax_paid" in df.columns
        else F.expr(f"CAST(NULL AS {MONEY_TOTAL_TYPE}) AS tax_paid")
    )
    return df.agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"count(DISTINCT {key_col}) AS key_count"),
        tax_paid,
    )


def difference(amount: str, other_amount: str) -> Column:
    """Subtract ``other_amount`` from ``amount``, casting to a type wide enough to avoid overflow."""
    return F.expr(f"CAST(({amount}) - ({other_amount}) AS {MONEY_TOTAL_TYPE})")


def ratio(numerator: str, denominator: str) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def percent(numerator: str, denominator: str) -> Column:
    """Return the percentage for two counts, rounded half up to two decimal places, or 0 if the denominator is 0."""
    return F.expr(
        f"if({denominator} = 0, 0D, ((20000 * {numerator} + {denominator}) div (2 * {denominator})) / 100D)"
    )
