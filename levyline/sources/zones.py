"""Append-only zones partitioned by run, so that a retry overwrites only its own output."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levyline.functions import times
from levyline.runs import Run
from levyline.sources import filesystem
from levyline.sources.tables import create_compressed_writer, empty_table


def overwrite_partitions(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and read back the whole dataset."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(folder)
    return (
        df.sparkSession.read.schema(df.schema).parquet(folder).selectExpr(*df.columns)
    )


def overwrite_runs(
    df: DataFrame, folder: str, run_numbers: Collection[int]
) -> DataFrame:
    """Overwrite the given ``run_no`` partitions with ``df`` and read back the whole dataset.

    Unlike ``overwrite_partitions``, this also clears any listed run that has no rows in ``df``.
    """
    staging_path = filesystem.make_staging_path(f"{folder}/runs")
    df.write.partitionBy("run_no").parquet(staging_path)
    for part in (f"run_no={run_no}" for run_no in run_numbers):
        filesystem.archive_superseded(df.sparkSession, f"{folder}/{part}")
        if filesystem.exists(df.sparkSession, f"{staging_path}/{part}"):
            filesystem.rename(
                df.sparkSession, f"{staging_path}/{part}", f"{folder}/{part}"
            )
    return (
        df.sparkSession.read.schema(df.schema).parquet(folder).selectExpr(*df.columns)
    )


@dataclass(frozen=True)
class Zone:
    """A Parquet dataset partitioned as ``<folder>/ingest_date=<local date>/created_run_id=<run>``."""

    spark: SparkSession
    folder: str

    def write_run(
        self, df: DataFrame, run: Run, staging_path: str | None = None
    ) -> DataFrame:
        """Write a run's rows with audit columns to its folder or ``staging_path``. Read back only the input columns."""
        folder = staging_path or self.run_folder(run)
        output_df = df.withColumns(run.stamp("ingested_at")).drop("created_run_id")
        create_compressed_writer(output_df).mode("overwrite").parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def write_runs(self, df: DataFrame, runs_df: DataFrame) -> DataFrame:
        """Write multiple runs in one pass and read back the whole zone.

        ``runs_df`` maps each ``run_no`` to its ``run_ts``. Rows without a matching run are not written.
        """
        run_id = times.run_id("run_ts")
        audit_df = runs_df.select(
            "run_no",
            run_id.alias("created_run_id"),
            run_id.alias("last_seen_run_id"),
            F.col("run_ts").alias("ingested_at"),
            times.local_date("run_ts").alias("ingest_date"),
        )
        output_df = df.join(audit_df, "run_no").drop("run_no")
        return overwrite_partitions(
            output_df, self.folder, "ingest_date", "created_run_id"
        )

    def read(self) -> DataFrame:
        """Read all runs. Filters on the ingest date or run id benefit from partition pruning.

        Schemas are merged because columns can differ between runs as settings change.
        """
        return self.spark.read.parquet(self.folder, mergeSchema=True)

    def read_run(self, run: Run) -> DataFrame:
        """Read a single run's partition."""
        return self.spark.read.parquet(self.run_folder(run))

    def read_columns(self, schema_ddl: str) -> DataFrame:
        """Read the ``schema_ddl`` columns from all runs, or return an empty DataFrame if the zone does not exist."""
        empty_df = empty_table(self.spark, schema_ddl)
        if not filesystem.exists(self.spark, self.folder):
            return empty_df
        return (
            self.spark.read.schema(schema_ddl)
            .parquet(self.folder)
            .select(*empty_df.columns)
        )

    def run_folder(self, run: Run) -> str:
        """Return a run's partition folder."""
        return f"{self.folder}/ingest_date={run.local_date}/created_run_id={run.id}"
