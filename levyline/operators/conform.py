"""Conversion of raw text records into typed returns with standard column names."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from levyline.functions import parsing, times
from levyline.schema import COLUMN_MAP, FIELDS, MEASURES
from levyline.sources.headers import standardize_names

_CODE_COLUMNS = ("nric", "postal_code", "residential_status", "occupation")
_INTEGER_COLUMNS = ("assessment_year", "number_of_dependents")


@dataclass(frozen=True)
class SourceFormat:
    """A source's null tokens and the date formats it uses in addition to ``yyyy-MM-dd``."""

    null_words: Sequence[str] = parsing.NULL_TOKENS
    date_formats: Sequence[str] = ()

    def parse(self, field: str) -> Column:
        """Parse a raw field into a typed column."""
        if field in MEASURES:
            return parsing.parse_money(field)
        if field in _INTEGER_COLUMNS:
            return parsing.parse_whole_number(field)
        if field == "filing_date":
            return parsing.parse_date(field, self.date_formats)
        if field in _CODE_COLUMNS:
            return parsing.parse_code(field, self.null_words)
        return parsing.parse_text(field, self.null_words)


DEFAULT_SOURCE_FORMAT = SourceFormat()


def rename_columns(
    records: DataFrame, column_map: Mapping[str, str] = COLUMN_MAP
) -> DataFrame:
    """Normalize the column names, then rename them using ``column_map`` (standard name to source name)."""
    return records.toDF(*standardize_names(records.columns, column_map))


def ensure_columns(records: DataFrame, columns: Sequence[str] = FIELDS) -> DataFrame:
    """Add any missing ``columns`` as null string columns."""
    missing = [name for name in columns if name not in records.columns]
    return (
        records.withColumns(dict.fromkeys(missing, F.expr("string(NULL)")))
        if missing
        else records
    )


def clean(
    records: DataFrame, source_format: SourceFormat = DEFAULT_SOURCE_FORMAT
) -> DataFrame:
    """Parse the fields of a return in place. Other columns pass through, and no row is dropped."""
    parsed = {field: source_format.parse(field) for field in FIELDS}
    return with_expensive_columns(ensure_columns(records), parsed)


def with_expensive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add many large column expressions, using about half the CPU time of plain ``withColumns``.

    Spark codegen would emit one huge method for them, which the JVM is slow to compile. Repeating an
    expression triggers subexpression elimination, which gives it its own method and evaluates it only once.
    """
    return df.withColumns(
        {
            name: F.greatest(expression, expression)
            for name, expression in columns.items()
        }
    )


def parse_timestamps(
    df: DataFrame, columns: Sequence[str] = ("created_at", "updated_at")
) -> DataFrame:
    """Parse ``columns`` from ISO-8601 strings to timestamps, skipping missing and non-string columns."""
    string_columns = [
        name for name, dtype in df.dtypes if name in columns and dtype == "string"
    ]
    return (
        df.withColumns({name: times.parse_instant(name) for name in string_columns})
        if string_columns
        else df
    )


def conform_to_schema(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Select and cast the columns of an externally written table to match ``schema_ddl`` exactly."""
    fields = StructType.fromDDL(schema_ddl).fields
    parsed = parse_timestamps(
        df, [field.name for field in fields if field.dataType == TimestampType()]
    )
    return parsed.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in fields)
    )
