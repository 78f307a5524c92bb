"""Jobs that audit and query the SCD Type 2 tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from levyline.analytics import changes, integrity, revenue
from levyline.plans.shared import inputs
from levyline.runs import LOCAL_ZONE
from levyline.sources.tables import read_table

DEFAULT_AS_OF = datetime(2022, 6, 30, tzinfo=LOCAL_ZONE)


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid version numbers, current flags and validity intervals in the return and taxpayer histories."""

    def find_violations(table: str, key: str) -> DataFrame:
        violations = integrity.find_history_violations(
            read_table(spark, data_dir, table), key
        )
        return violations.selectExpr(f"'{table}' AS table_name", "*")

    return find_violations("stored_returns", "return_key").union(
        find_violations("stored_taxpayers", "taxpayer_id")
    )


def star_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referential integrity violations and stale regions across the fact, taxpayer and geography tables."""
    return integrity.find_referential_violations(
        *inputs.read_star_tables(spark, data_dir)
    )


def returns_as_known_at(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Show each return as of the given timestamp, alongside its latest state."""
    return changes.get_returns_as_of(
        read_table(spark, data_dir, "stored_returns"), as_of
    )


def month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive month-end snapshots of tax assessed, paid and outstanding."""
    return revenue.compute_month_end_balances(
        read_table(spark, data_dir, "stored_returns")
    )


def point_in_time_datamart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each return version to the taxpayer version and region in effect at load time."""
    return changes.join_dimensions_at_load_time(
        *inputs.read_star_tables(spark, data_dir)
    )


def amendment_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amendment's deltas against the previous and original filings."""
    return changes.compute_amendment_deltas(
        read_table(spark, data_dir, "stored_returns")
    )


def taxpayer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an attribute-level change log from the taxpayer history."""
    return changes.get_attribute_changes(
        read_table(spark, data_dir, "stored_taxpayers")
    )


def regional_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count address changes between and within regions per year."""
    _, taxpayers, geo = inputs.read_star_tables(spark, data_dir)
    return changes.count_address_changes(taxpayers, geo)
