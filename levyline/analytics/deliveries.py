"""File-level checks on deliveries: content changes and header drift."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.operators.skew import lookup_join
from levyline.schema import COLUMN_MAP, FIELDS, REQUIRED_FIELDS
from levyline.sources.deliveries import IS_CSV, identify
from levyline.sources.headers import read_header
from levyline.sources.scratch import materialize


def classify_file_changes(deliveries: DataFrame) -> DataFrame:
    """Classify each CSV file by comparing its file ID, checksum and name with all earlier deliveries.

    ``silent_edit`` needs attention: the content changed under a known file ID, so a load would skip it.
    """
    files = materialize(
        identify(deliveries.filter(IS_CSV)).selectExpr(
            "delivery_id", "file_name", "file_id", "sha2(content, 256) AS sha256"
        )
    )
    # Maps each verdict to the key that must match an earlier file, in order of precedence.
    match_keys = {
        "unchanged": "concat(sha256, file_id)",
        "silent_edit": "file_id",
        "copy": "sha256",
        "revised": "file_name",
    }
    stack_args = ", ".join(
        f"'{verdict}', {key_sql}" for verdict, key_sql in match_keys.items()
    )
    file_keys = files.selectExpr(
        "*", f"stack({len(match_keys)}, {stack_args}) AS (likeness, trait)"
    )
    first_deliveries = file_keys.groupBy("likeness", "trait").agg(
        F.expr("min(delivery_id) AS origin")
    )
    when_clauses = " ".join(
        f"WHEN {verdict} < delivery_id THEN '{verdict}'" for verdict in match_keys
    )
    return (
        lookup_join(
            file_keys, first_deliveries, ["likeness", "trait"], spread=["delivery_id"]
        )
        .groupBy("delivery_id", "file_name", "sha256")
        .agg(
            *(
                F.expr(f"min(origin) FILTER (WHERE likeness = '{name}') AS {name}")
                for name in match_keys
            )
        )
        .selectExpr(
            "delivery_id",
            "file_name",
            "sha256",
            f"CASE {when_clauses} ELSE 'new' END AS verdict",
            "copy AS first_delivery_id",
        )
    )


def detect_header_drift(
    deliveries: DataFrame,
    column_map: Mapping[str, str] = COLUMN_MAP,
    expected: Sequence[str] = FIELDS,
    required: Sequence[str] = REQUIRED_FIELDS,
) -> DataFrame:
    """Report missing and unexpected columns in each CSV header, and flag changes in column order."""

    @F.arrow_udf("array<string>")
    def parse_header(contents: pa.Array) -> pa.Array:
        headers = [
            read_header(pa.BufferReader(content.as_buffer()), column_map)
            for content in contents
        ]
        return pa.array(headers, pa.list_(pa.string()))

    def format_difference(names: Column, exclude: Column) -> Column:
        return F.array_join(F.sort_array(F.array_except(names, exclude)), ",")

    actual_cols = F.col("header")
    expected_cols = F.lit(list(expected))
    optional = [name for name in expected if name not in required]
    return (
        deliveries.filter(IS_CSV)
        .withColumn("header", parse_header("content"))
        .select(
            "delivery_id",
            "file_name",
            format_difference(F.lit(list(required)), exclude=actual_cols).alias(
                "missing_required"
            ),
            format_difference(F.lit(optional), exclude=actual_cols).alias(
                "missing_optional"
            ),
            format_difference(actual_cols, exclude=expected_cols).alias("unexpected"),
            (
                F.array_intersect(actual_cols, expected_cols)
                != F.array_intersect(expected_cols, actual_cols)
            ).alias("reordered"),
        )
    )
