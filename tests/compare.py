"""Helpers for building small test DataFrames and comparing results regardless of row order."""

import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from levyline.plans import plain_sql
from levyline.sources.tables import SCHEMAS


def get_data_dir(scale: str) -> str:
    """Return the generated data directory for a scale factor such as ``sf0.001``."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def table(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema_ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = collect_dicts(df.selectExpr(*columns) if columns else df)
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(v is not None, v) for v in row],
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert set(actual[0]) == set(expected[0])
    columns = sorted(actual[0])

    def get_sort_key(row: dict) -> list:
        values = (
            row[name] for name in columns if not isinstance(row[name], float | list)
        )
        return [
            str(v.timestamp() if hasattr(v, "timestamp") else repr(v)) for v in values
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=get_sort_key),
        sorted(expected, key=get_sort_key),
        strict=True,
    ):
        mismatched_columns = [
            name
            for name in columns
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that the schema and rows match the result of the named reference SQL query."""
    expected = run_sql(data_dir, plain_sql.build_statement(query_name))
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_same_rows(collect_dicts(df), expected.to_pylist())


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
