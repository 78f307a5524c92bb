"""Streaming ingestion of a watched folder or raw records into the warehouse, and of files into a raw zone."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from levyline import schema
from levyline.operators import history, ledger, quality_reports, validation
from levyline.operators.skew import top_n_per_key
from levyline.runs import Run
from levyline.session import run_in_parallel
from levyline.settings import Settings
from levyline.sources import filesystem
from levyline.sources.csv_checks import check_files
from levyline.sources.csv_files import read_records
from levyline.sources.deliveries import IS_CSV, identify
from levyline.sources.files import LISTING_COLUMNS, list_csv_files, place, write_files
from levyline.sources.scratch import materialize
from levyline.sources.zones import Zone
from levyline.streaming.batches import foreach_run
from levyline.warehouse.batch import Batch
from levyline.warehouse.layout import Warehouse
from levyline.warehouse.load import FileLoad


class _RecordBatch(Batch):
    merge_facts = staticmethod(history.merge_streamed_facts)


class _FileBatch(FileLoad):
    """A file load that breaks ties by arrival order only, so that results do not depend on batch size."""

    file_order = ("arrival",)
    merge_facts = staticmethod(partial(history.merge_facts, by_update_time=False))


def by_modification_time(files: DataFrame) -> DataFrame:
    """Add an ``arrival`` column that orders files by modification time."""
    return files.withColumn("arrival", F.unix_micros("file_mtime"))


def watch_folder(
    spark: SparkSession,
    settings: Settings,
    allow_backfill: bool = False,
    with_arrival: Callable[[DataFrame], DataFrame] = by_modification_time,
) -> DataStreamWriter:
    """Poll the input folder, load new files through the full warehouse pipeline, and archive them.

    Spark's file source processes each path only once and would miss a corrected file. Each trigger instead compares
    the folder with the warehouse's ledger, which also makes losing the checkpoint harmless. ``with_arrival``
    adds a bigint ``arrival`` column to the file listing to order the files within a batch.
    """
    if not filesystem.exists(spark, settings.input_path):
        raise FileNotFoundError(f"The input {settings.input_path} does not exist")
    tracking_settings = replace(
        settings,
        incremental=replace(settings.incremental, enabled=True, track_files=True),
    )

    def load_new_files(_: DataFrame, run: Run) -> None:
        batch = _FileBatch(
            Warehouse(spark, tracking_settings),
            replace(run, id=f"files_{run.id}"),
            allow_backfill,
        )
        if not batch.repeats_a_run:
            batch.perform(
                with_arrival(list_csv_files(spark, settings.input_path, required=False))
            )

    trigger_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return foreach_run(trigger_df, settings.metadata_dir, load_new_files).trigger(
        processingTime="1 minute"
    )


def load_records(records_df: DataFrame, settings: Settings) -> DataStreamWriter:
    """Load a stream of raw records, each with a unique ``record_id``, through the full warehouse pipeline."""
    return foreach_run(
        records_df,
        settings.output_dir,
        lambda batch_df, run: load_batch(batch_df, settings, run),
    )


def load_batch(records_df: DataFrame, settings: Settings, run: Run) -> None:
    """Load one micro-batch, unless it has been loaded already."""
    warehouse = Warehouse(records_df.sparkSession, settings)
    batch = _RecordBatch(warehouse, run)
    if batch.repeats_a_run:
        return
    _, staged_df = run_in_parallel(
        warehouse.spark,
        lambda: batch.write_zone(warehouse.raw, records_df),
        lambda: batch.write_zone(warehouse.staging, batch.validate(records_df)),
    )
    run_in_parallel(
        warehouse.spark,
        lambda: batch.write_star(
            validation.filter_valid(staged_df).withColumnRenamed(
                "record_id", "return_id"
            )
        ),
        lambda: batch.write_quarantine(staged_df),
        lambda: batch.write_zone(
            warehouse.batch_scores, quality_reports.compute_domain_scores(staged_df)
        ),
    )
    batch.commit()


def ingest_files(
    deliveries_df: DataFrame, processed_files_df: DataFrame, folder: str
) -> DataStreamWriter:
    """Ingest a stream of files, deduplicated by ``file_id``, into ``raw``, then ``ledger``, then ``archive``.

    ``processed_files_df`` holds the ``file_id`` of each file loaded before the stream started.
    """

    def ingest_batch(files: DataFrame, run: Run) -> None:
        spark = files.sparkSession
        incoming_folder = f"{folder}/incoming/{run.id}"
        archive_folder = f"{folder}/archive"
        if filesystem.exists(spark, f"{archive_folder}/{run.id}"):
            return
        metadata_df = identify(files.filter(IS_CSV)).drop("content")
        new_files_df = ledger.filter_new_files(
            top_n_per_key(metadata_df, ["file_id"], "delivery_id", 1, "arrival"),
            processed_files_df,
        )
        if filesystem.exists(spark, archive_folder):
            new_files_df = ledger.filter_new_files(
                new_files_df,
                read_intake_ledger(spark, folder).filter(
                    F.col("created_run_id") != run.id
                ),
            )
        # Prefix the delivery id, because two different files in a batch can share a name.
        listing_df = materialize(
            place(new_files_df, incoming_folder, "concat(delivery_id, '-', file_name)")
        )
        write_files(files.join(listing_df.select("delivery_id", "path"), "delivery_id"))

        raw_df = Zone(spark, f"{folder}/raw").write_run(
            read_records(check_files(listing_df.select(*LISTING_COLUMNS))), run
        )
        counts_df = raw_df.groupBy(F.expr("source_file_id AS file_id")).count()
        ledger_entries_df = listing_df.join(counts_df, "file_id", "left").selectExpr(
            *schema.FILE_COLUMNS, "delivery_id", "coalesce(count, 0) AS records"
        )
        Zone(spark, f"{folder}/ledger").write_run(ledger_entries_df, run)
        filesystem.make_folder(spark, archive_folder)
        filesystem.rename(spark, incoming_folder, f"{archive_folder}/{run.id}")

    return foreach_run(deliveries_df, folder, ingest_batch)


def read_intake_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ledger of files loaded by ``ingest_files``, including their record counts."""
    return Zone(spark, f"{folder}/ledger").read()
