"""Streaming jobs that replay a table in several batches, restarting the query after each one."""

from collections.abc import Callable
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from levyline.operators.validation import filter_valid, validate
from levyline.plans.shared import inputs
from levyline.plans.shared.inputs import resolve_output_folder
from levyline.schema import FACT_CONTENT, VALIDITY_COLUMNS
from levyline.sources.files import place, write_files
from levyline.sources.store import Store
from levyline.sources.tables import read_table
from levyline.streaming import live_tables, loads, monitors
from levyline.streaming.batches import read_batches, start
from levyline.streaming.replay import (
    assign_ordered_deliveries,
    replay,
    scattered,
    split_into_unique_name_batches,
)
from levyline.warehouse.layout import Warehouse
from levyline.warehouse.tables import FACTS


def streaming_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load incoming records into an empty warehouse in micro-batches and return its fact history."""
    settings = inputs.build_load_settings(resolve_output_folder(spark, output_dir))
    _replay_raw_records(
        spark,
        data_dir,
        settings.output_dir,
        lambda records: loads.load_records(records, settings),
    )
    facts = Warehouse(spark, settings).table(FACTS)
    return facts.selectExpr(
        *FACT_CONTENT, "return_id AS last_record_id", *VALIDITY_COLUMNS
    )


def watched_folder_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load source files into the stored warehouse through a watched folder and return its fact history."""
    settings = inputs.build_load_settings(resolve_output_folder(spark, output_dir))
    warehouse = inputs.import_warehouse(spark, data_dir, settings)
    for batch in split_into_unique_name_batches(
        read_table(spark, data_dir, "inbox_files")
    ):
        write_files(place(batch, settings.input_path))
        arrival_order = batch.selectExpr("file_name", "delivery_id AS arrival")
        join_arrival_order = methodcaller("join", arrival_order, "file_name", "left")
        writer = loads.watch_folder(
            spark, settings, allow_backfill=True, with_arrival=join_arrival_order
        )
        start(spark, writer.trigger(availableNow=True)).awaitTermination()
    return warehouse.table(FACTS).selectExpr(*FACT_CONTENT, *VALIDITY_COLUMNS)


def stream_file_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each incoming CSV file into the raw zone exactly once and list the loaded files."""
    folder = resolve_output_folder(spark, output_dir)
    files = read_table(spark, data_dir, "inbox_files")
    processed_files = read_table(spark, data_dir, "processed_files")
    delivery = assign_ordered_deliveries(files, "delivery_id")
    replay(
        files,
        delivery,
        f"{folder}/feed",
        lambda incoming: loads.ingest_files(incoming, processed_files, folder),
    )
    return loads.read_intake_ledger(spark, folder).select(
        "file_id", "delivery_id", "file_name", "file_size", "records"
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route incoming records by validation result and maintain failure counts per run and rule."""
    folder = resolve_output_folder(spark, output_dir)
    _replay_raw_records(
        spark,
        data_dir,
        folder,
        lambda records: monitors.monitor_quality(validate(records), folder),
    )
    return Store(spark, folder).read(monitors.RULE_COUNTS)


def stream_drop_repeats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate valid filings within the stream and against the warehouse."""
    folder = resolve_output_folder(spark, output_dir)
    stored = read_table(spark, data_dir, "stored_returns")
    _replay_valid_records(
        spark,
        data_dir,
        folder,
        lambda returns: monitors.deduplicate_filings(returns, stored, folder),
    )
    return read_batches(spark, f"{folder}/{monitors.NEW_FILINGS}")


def stream_taxpayer_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit notifications for incoming returns with a new taxpayer or changed taxpayer attributes."""
    folder = resolve_output_folder(spark, output_dir)
    stored = read_table(spark, data_dir, "stored_taxpayers")
    _replay_valid_records(
        spark,
        data_dir,
        folder,
        lambda returns: monitors.notify_changes(returns, stored, folder),
    )
    return read_batches(spark, f"{folder}/{monitors.NOTICES}")


def stream_current_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest filing per taxpayer and year, handling out-of-order amendments."""
    folder = resolve_output_folder(spark, output_dir)
    _replay_valid_records(
        spark,
        data_dir,
        folder,
        lambda returns: live_tables.track_current_returns(returns, folder),
    )
    return Store(spark, folder).read(live_tables.CURRENT_RETURNS)


def stream_weekly_collections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running counts and declared tax totals per filing week and region."""
    folder = resolve_output_folder(spark, output_dir)
    _replay_valid_records(
        spark,
        data_dir,
        folder,
        lambda returns: live_tables.track_weekly_collections(returns, folder),
    )
    return Store(spark, folder).read(live_tables.WEEKLY_COLLECTIONS)


def stream_revenue_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain yearly revenue totals seeded from the warehouse, with amendments replacing superseded filings."""
    folder = resolve_output_folder(spark, output_dir)
    stored = read_table(spark, data_dir, "stored_returns")
    _replay_valid_records(
        spark,
        data_dir,
        folder,
        lambda returns: live_tables.track_revenue_totals(returns, stored, folder),
    )
    return Store(spark, folder).read(live_tables.REVENUE_TOTALS)


def stream_filing_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize filings by national ID to detect rapid amendments and shared IDs."""
    folder = resolve_output_folder(spark, output_dir)
    _replay_valid_records(
        spark,
        data_dir,
        folder,
        lambda returns: live_tables.track_sessions(returns, folder),
    )
    return Store(spark, folder).read(live_tables.SESSIONS)


_Job = Callable[[DataFrame], DataStreamWriter]


def _replay_raw_records(
    spark: SparkSession, data_dir: str, folder: str, job: _Job
) -> None:
    replay(
        inputs.read_raw_records(spark, data_dir),
        scattered("record_id"),
        f"{folder}/feed",
        job,
    )


def _replay_valid_records(
    spark: SparkSession, data_dir: str, folder: str, job: _Job
) -> None:
    _replay_raw_records(
        spark, data_dir, folder, lambda records: job(filter_valid(validate(records)))
    )
