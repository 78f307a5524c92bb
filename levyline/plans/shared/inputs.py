"""Shared input readers and setup helpers for the jobs."""

from pyspark.sql import DataFrame, SparkSession

from levyline.operators import conform, mart, validation
from levyline.runs import Run
from levyline.settings import Incremental, Settings
from levyline.sources.scratch import new_folder
from levyline.sources.tables import read_table
from levyline.warehouse.layout import Warehouse

SOURCE_NAME = "Tax_source"

# Single-run jobs default to this fixed run so that their output is deterministic.
DEFAULT_RUN = Run.at("2026-01-01T00:00+08:00")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new folder in the shared scratch location."""
    return output_dir or new_folder(spark, "output")


def build_load_settings(folder: str, **overrides) -> Settings:
    """Build settings for incremental loads from ``<folder>/input`` into a warehouse in ``folder``."""
    incremental = Incremental(enabled=True, track_files=True)
    return Settings(
        f"{folder}/input", folder, SOURCE_NAME, incremental=incremental, **overrides
    )


def read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source records as strings, with standardized column names."""
    return conform.rename_columns(read_table(spark, data_dir, "tax_returns"))


def read_cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source records, cleaned and cast to their target types."""
    return conform.clean(read_raw_records(spark, data_dir))


def validated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned records with their rule and domain validation flags."""
    return validation.validate(read_raw_records(spark, data_dir))


def read_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned records that pass all validation rules."""
    return validation.filter_valid(validated_records(spark, data_dir))


def read_star_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the stored fact history, taxpayer history and geography dimension."""
    return [
        read_table(spark, data_dir, name)
        for name in ("stored_returns", "stored_taxpayers", "stored_geo")
    ]


def import_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Warehouse:
    """Initialize a warehouse from the stored tables, file ledger and watermark."""
    warehouse = Warehouse(spark, settings)
    ledger = read_table(spark, data_dir, "processed_files")
    state = read_table(spark, data_dir, "load_state")
    warehouse.import_tables(*read_star_tables(spark, data_dir), ledger, state)
    return warehouse


def current_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored returns, excluding superseded filings."""
    return mart.filter_current(read_table(spark, data_dir, "stored_returns"))


def read_current_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from the stored tables. Columns that a report does not use are pruned."""
    return mart.build_current_mart(*read_star_tables(spark, data_dir))
