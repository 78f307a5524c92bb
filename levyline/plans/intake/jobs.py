"""Ingestion jobs for input files, the file ledger and the watermark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levyline.analytics import deliveries, reconciliation
from levyline.functions import times
from levyline.operators import ledger, watermark
from levyline.plans.shared import inputs
from levyline.plans.shared.inputs import DEFAULT_RUN, resolve_output_folder
from levyline.runs import Run
from levyline.sources import files
from levyline.sources.csv_checks import check_files
from levyline.sources.csv_files import read_records
from levyline.sources.deliveries import restore_folder
from levyline.sources.scratch import materialize, materialize_if_expensive
from levyline.sources.store import Store
from levyline.sources.tables import read_table
from levyline.warehouse.layout import Warehouse
from levyline.warehouse.tables import LEDGER, LEDGER_CSV, STATE


def read_csv_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the delivered files to a folder and read them into one DataFrame, even if their headers differ."""
    folder = f"{resolve_output_folder(spark, output_dir)}/input"
    input_files = restore_folder(read_table(spark, data_dir, "inbox_files"), folder)
    return read_records(check_files(input_files)).drop("extra_fields")


def land_and_archive_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Copy new input files unchanged to the landing zone, archive the originals, and list the landed files."""
    warehouse = Warehouse(
        spark, inputs.build_load_settings(resolve_output_folder(spark, output_dir))
    )
    input_files = restore_folder(
        read_table(spark, data_dir, "inbox_files"), warehouse.settings.input_path
    )
    new_files = ledger.filter_new_files(
        input_files, read_table(spark, data_dir, "processed_files")
    )
    landed = warehouse.manifests.write_run(
        files.land_files(new_files, warehouse.landing_folder(run)), run
    )
    files.archive(landed, warehouse.archive_folder(run))
    landing_path = F.concat(F.lit(f"{warehouse.run_path(run)}/"), "file_name")
    return landed.select(
        "file_name", landing_path.alias("landing_path"), "file_size", "sha256"
    )


def write_raw_zone(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every run's records unchanged to the raw zone, retry the first run, and return the zone's contents."""
    raw_zone = Warehouse(
        spark, inputs.build_load_settings(resolve_output_folder(spark, output_dir))
    ).raw
    records = inputs.read_raw_records(spark, data_dir)
    runs = read_table(spark, data_dir, "load_runs")
    raw_zone.write_runs(records, runs)
    first_run = runs.agg(F.min_by("run_no", "run_ts")).first()[0]
    return raw_zone.write_runs(records.filter(F.col("run_no") == first_run), runs)


def select_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file discovered by a run is loaded, or why it is skipped."""
    return _classify_delivered_files(spark, data_dir).select(
        "delivery_id", "run_no", "file_id", "decision"
    )


def update_file_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add each run's loaded files to the ledger and publish it as a table and as CSV."""
    loaded_files = materialize_if_expensive(
        _classify_delivered_files(spark, data_dir).filter("decision = 'load'")
    )
    txn = Store(spark, resolve_output_folder(spark, output_dir)).begin("ledger")
    entries = txn.write(
        LEDGER,
        ledger.extend(read_table(spark, data_dir, "processed_files"), loaded_files),
    )
    ledger.publish_csv(entries, txn.attach(LEDGER_CSV))
    txn.commit()
    return entries


def advance_watermark(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the watermark to each run, report kept and late row counts, and save the state for later runs."""
    state = read_table(spark, data_dir, "load_state")
    runs = read_table(spark, data_dir, "load_runs")
    report = materialize(
        watermark.build_watermark_report(
            inputs.validated_records(spark, data_dir), runs, state
        )
    )
    state_updates = report.select(times.run_id("run_ts"), "run_ts", "watermark_after")
    Store(spark, resolve_output_folder(spark, output_dir)).publish(
        STATE, state.union(state_updates)
    )
    return report.selectExpr(
        "run_no",
        "watermark_before",
        "kept_rows",
        "late_rows",
        "watermark_after",
        "highest_valid_year",
    )


def late_rows_to_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """List valid filings that were dropped by the watermark and never loaded from another record."""
    stored = read_table(spark, data_dir, "stored_returns")
    return reconciliation.find_missing_late_filings(
        _read_flagged_records(spark, data_dir), stored
    ).selectExpr(
        "record_id",
        "run_no",
        "nric",
        "assessment_year",
        "filing_date",
        "tax_payable",
        "tax_paid",
        "times_dropped",
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's record counts and tax totals by outcome: late, quarantined, duplicate or loaded."""
    stored = read_table(spark, data_dir, "stored_returns")
    return reconciliation.summarize_load_outcomes(
        _read_flagged_records(spark, data_dir), stored
    )


def detect_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use checksums to detect modified and duplicate files that name, size and timestamp checks miss."""
    return deliveries.classify_file_changes(read_table(spark, data_dir, "inbox_files"))


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each file's header differs from the expected one, to help keep the column mapping current."""
    return deliveries.detect_header_drift(read_table(spark, data_dir, "inbox_files"))


def _classify_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = (
        read_table(spark, data_dir, name)
        for name in ("inbox_files", "processed_files", "load_runs")
    )
    return ledger.classify_files(*tables)


def _read_flagged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_table(spark, data_dir, "load_runs")
    state = read_table(spark, data_dir, "load_state")
    return watermark.flag_late(inputs.validated_records(spark, data_dir), runs, state)
