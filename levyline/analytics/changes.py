"""Change tracking and point-in-time queries over SCD Type 2 tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.functions.money import difference
from levyline.functions.times import local_date
from levyline.operators.intervals import point_in_time_join
from levyline.operators.skew import lookup_join
from levyline.operators.windows import first_value, previous_value, with_window
from levyline.schema import ATTRIBUTES
from levyline.sources.scratch import materialize_if_expensive

_AMOUNT_CHANGES = {
    "annual_income": "income_change",
    "total_reliefs": "reliefs_change",
    "tax_payable": "payable_change",
    "tax_paid": "paid_change",
}


def get_returns_as_of(fact_history: DataFrame, as_of: datetime) -> DataFrame:
    """Get each tax return as known at the timezone-aware ``as_of`` time, with any later restatement."""
    latest_filing_sql = (
        "max(struct(filing_date, version, assessment_year, tax_payable, tax_paid))"
    )
    as_of_filter = f"created_at <= TIMESTAMP_LTZ'{as_of.isoformat()}'"
    return (
        fact_history.groupBy("return_key")
        .agg(
            F.expr(f"{latest_filing_sql} FILTER (WHERE {as_of_filter}) AS known"),
            F.expr(f"{latest_filing_sql} AS latest"),
        )
        .filter("known IS NOT NULL")
        .withColumn(
            "payable_restated", difference("latest.tax_payable", "known.tax_payable")
        )
        .selectExpr(
            "return_key",
            "known.version",
            "known.assessment_year",
            "known.filing_date",
            "known.tax_payable",
            "known.tax_paid",
            "latest.version AS latest_version",
            "payable_restated",
        )
    )


def join_dimensions_at_load_time(
    fact_history: DataFrame, taxpayers: DataFrame, geo: DataFrame
) -> DataFrame:
    """Join each return version to the taxpayer attributes and region in effect when it was loaded."""
    dimension_cols = ("filing_status", "occupation", "postal_code", "region")
    taxpayer_versions = _with_region(taxpayers, geo).selectExpr(
        "taxpayer_id", "version", "effective_start", "effective_end", *dimension_cols
    )
    joined = point_in_time_join(
        fact_history,
        taxpayer_versions,
        "taxpayer_id",
        "created_at",
        ["return_key", "version"],
    )
    return joined.selectExpr(
        "return_key",
        "version",
        "taxpayer_id",
        "assessment_year",
        "created_at",
        "tax_paid",
        "in_force.version AS taxpayer_version",
        *(f"in_force.{name}" for name in dimension_cols),
    )


def compute_amendment_deltas(fact_history: DataFrame) -> DataFrame:
    """Compute each amendment's deltas from the previous and the original version of the return."""
    compared_cols = ", ".join(
        ["version", "filing_date", "created_at", *_AMOUNT_CHANGES]
    )
    with_previous = with_window(
        fact_history,
        ["return_key"],
        ["version"],
        old=previous_value(f"struct({compared_cols})"),
        original=first_value("struct(tax_payable)"),
    )
    return with_previous.filter("old IS NOT NULL").select(
        "return_key",
        "version",
        F.expr("old.version AS previous_version"),
        F.expr("datediff(filing_date, old.filing_date) AS days_later"),
        *(
            difference(amount, f"old.{amount}").alias(name)
            for amount, name in _AMOUNT_CHANGES.items()
        ),
        difference("tax_payable", "original.tax_payable").alias("payable_since_first"),
        F.expr("old.created_at > created_at AS out_of_order"),
    )


def get_attribute_changes(taxpayers: DataFrame) -> DataFrame:
    """Return one row per changed attribute of each taxpayer version, with old and new values as strings."""
    previous_attributes = previous_value(f"struct({', '.join(ATTRIBUTES)})")
    stack_args = ", ".join(
        f"'{name}', string(old.{name}), string({name})" for name in ATTRIBUTES
    )
    return (
        with_window(taxpayers, ["taxpayer_id"], ["version"], old=previous_attributes)
        .filter("old IS NOT NULL")
        .selectExpr(
            "taxpayer_id",
            "version",
            f"stack({len(ATTRIBUTES)}, {stack_args}) AS (attribute, old_value, new_value)",
            "effective_start AS changed_at",
        )
        .filter("NOT (old_value <=> new_value)")
    )


def count_address_changes(taxpayers: DataFrame, geo: DataFrame) -> DataFrame:
    """Count address changes by year (in local time), origin region and destination region."""
    addresses = _with_region(taxpayers, geo).selectExpr(
        "taxpayer_id", "version", "effective_start", "postal_code", "region"
    )
    previous_address = previous_value("struct(postal_code, region)")
    return (
        with_window(
            materialize_if_expensive(addresses),
            ["taxpayer_id"],
            ["version"],
            old=previous_address,
        )
        .filter("old.postal_code != postal_code")
        .groupBy(
            F.year(local_date("effective_start")).alias("move_year"),
            F.expr("old.region AS from_region"),
            F.expr("region AS to_region"),
        )
        .agg(
            F.expr("count(*) AS moves"),
            F.expr("count(DISTINCT taxpayer_id) AS taxpayers"),
        )
    )


def _with_region(taxpayers: DataFrame, geo: DataFrame) -> DataFrame:
    return lookup_join(
        taxpayers,
        geo.select("geo_id", "region"),
        ["geo_id"],
        spread=["taxpayer_id", "version"],
    )
