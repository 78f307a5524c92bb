"""Parquet helpers for reading a data folder's tables with explicit schemas and writing persistent tables."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from levyline import schema
from levyline.sources import filesystem

_SOURCE_FIELDS_DDL = ", ".join(
    f"{schema.COLUMN_MAP.get(name, name)} string" for name in schema.FIELDS
)
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_FAST_ZSTD_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

SCHEMAS = {
    "tax_returns": f"record_id bigint, run_no bigint, source_file string, {_SOURCE_FIELDS_DDL}",
    "inbox_files": (
        "delivery_id bigint, run_no bigint, file_name string, file_mtime timestamp, content binary"
    ),
    "load_runs": "run_no bigint, run_ts timestamp, allow_backfill boolean",
    "load_state": schema.build_ddl(*schema.STATE_COLUMNS),
    "processed_files": schema.build_ddl(*schema.FILE_COLUMNS, "processed_at", "is_new"),
    "stored_returns": schema.build_ddl(*schema.FACT_COLUMNS),
    "stored_taxpayers": schema.build_ddl(*schema.TAXPAYER_COLUMNS),
    "stored_geo": (
        schema.build_ddl(
            "geo_id", "postal_code", "region", "created_run_id", "last_seen_run_id"
        )
        + ", created_at string, updated_at string"
    ),
    "sector_revisions": "revision_id bigint, sector string, region string, valid_from date",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a required table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    if filesystem.exists(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    return empty_table(spark, SCHEMAS[name])


def create_compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer for persistent Parquet output, using Zstandard unless the session configures a codec.

    Spark's default codec only compresses repeated byte sequences, which are rare in amounts and ids.
    """
    is_codec_configured = df.sparkSession.conf.get(_CODEC_SETTING, None) is not None
    return df.write if is_codec_configured else df.write.options(**_FAST_ZSTD_OPTIONS)


def empty_table(spark: SparkSession, table_schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any plan that uses it."""
    struct_ddl = (
        table_schema.simpleString()
        if isinstance(table_schema, StructType)
        else f"struct<{table_schema}>"
    )
    return spark.sql(
        f"SELECT r.* FROM (SELECT CAST(NULL AS {struct_ddl}) AS r) WHERE false"
    )
