"""Detect newly delivered files and maintain the ledger of loaded files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.operators.skew import lookup_join
from levyline.schema import FILE_COLUMNS, LEDGER_COLUMNS
from levyline.sources.deliveries import IS_CSV, identify
from levyline.sources.exports import write_csv
from levyline.sources.scratch import materialize_if_expensive


def filter_new_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the files whose ``file_id`` is not in the ledger."""
    return files.join(ledger.select("file_id"), "file_id", "left_anti")


def classify_files(
    deliveries: DataFrame, ledger: DataFrame, runs: DataFrame
) -> DataFrame:
    """Classify each file in each run as ``ignore``, ``known``, ``repeat`` or ``load``."""
    files = materialize_if_expensive(
        identify(deliveries).drop("content").join(runs, "run_no")
    )
    first_seen = (
        files.groupBy("file_id")
        .agg(F.expr("min(run_ts) AS _first_run_ts"))
        .join(ledger.selectExpr("file_id", "true AS _known"), "file_id", "left")
    )
    return lookup_join(
        files, first_seen, ["file_id"], spread=["delivery_id"]
    ).selectExpr(
        *files.columns,
        f"""CASE WHEN NOT {IS_CSV} THEN 'ignore'
                 WHEN _known THEN 'known'
                 WHEN run_ts > _first_run_ts THEN 'repeat'
                 ELSE 'load' END AS decision""",
    )


def with_first_processed(ledger: DataFrame) -> DataFrame:
    """Conform a ledger to the full schema, filling a missing ``first_processed_at`` column from ``processed_at``."""
    if "first_processed_at" not in ledger.columns:
        ledger = ledger.withColumn("first_processed_at", F.col("processed_at"))
    return ledger.selectExpr(*LEDGER_COLUMNS)


def extend(ledger: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Append new files with the ``run_ts`` that loaded them, and update all entries for the latest such run.

    ``processed_at`` records when the ledger last changed and ``is_new`` flags that run's files.
    ``first_processed_at`` never changes.
    """
    entries = loaded_files.selectExpr(
        "file_id",
        "file_name",
        "file_size",
        "timestamp_seconds(unix_seconds(file_mtime)) AS file_mtime",
        "run_ts",
    ).distinct()
    return (
        with_first_processed(ledger)
        .unionByName(entries, allowMissingColumns=True)
        .withColumn("_last_run_ts", loaded_files.agg(F.max("run_ts")).scalar())
        .selectExpr(
            *FILE_COLUMNS,
            "coalesce(first_processed_at, run_ts) AS first_processed_at",
            "coalesce(_last_run_ts, processed_at) AS processed_at",
            "if(_last_run_ts IS NULL, is_new, run_ts <=> _last_run_ts) AS is_new",
        )
    )


def publish_csv(ledger: DataFrame, output_dir: str) -> None:
    """Write the ledger as CSV part files sorted by ``file_id``."""
    write_csv(ledger.orderBy("file_id"), output_dir, mode="overwrite")
