"""Handle files rejected by a load: quarantine them, retry the load, and report each file's outcome."""

from pyspark.sql import DataFrame

from levyline.plans.shared.inputs import (
    DEFAULT_RUN,
    build_load_settings,
    resolve_output_folder,
)
from levyline.runs import Run
from levyline.sources.csv_checks import BrokenFiles
from levyline.sources.deliveries import restore_folder
from levyline.sources.tables import empty_table
from levyline.warehouse.layout import Warehouse
from levyline.warehouse.load import run_load, set_aside
from levyline.warehouse.status import file_outcomes


def load_skipping_malformed_files(
    delivered: DataFrame, output_dir: str | None = None, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Load a table of delivered files into an empty warehouse, skipping files with an unterminated quoted field.

    Returns each CSV file's name and size, whether it was rejected (``refused``), the record where the
    unterminated field starts (``open_record``), and the file's final status in the warehouse.
    """
    spark = delivered.sparkSession
    settings = build_load_settings(
        resolve_output_folder(spark, output_dir), mart="batch"
    )
    warehouse = Warehouse(spark, settings)
    input_files = restore_folder(delivered, settings.input_path)
    rejected_files = empty_table(spark, "file_name string, open_record bigint")
    try:
        run_load(spark, settings, run, files=input_files)
    except BrokenFiles as error:
        rejected_files = error.as_table(spark)
        run_load(
            spark, settings, run, files=set_aside(warehouse, run, input_files, error)
        )
    return file_outcomes(
        warehouse, run, input_files.join(rejected_files, "file_name", "left")
    ).selectExpr(
        "file_name",
        "file_size",
        "open_record IS NOT NULL AS refused",
        "open_record",
        "raw_rows",
        "in_ledger",
        "archived",
    )
