"""Tests that records are numbered in input order without being shuffled."""

import pytest
from levyline.operators.validation import stage_for_load
from levyline.sources.sizes import SMALL_BYTES_SETTING
from tests.sessions import session_settings, written_plans

# SQL expressions mapping 3,000 rows in five partitions to their positions in the input.
ROW_ORDERINGS = {
    "in order": "id",
    "stretches swapped": "(id + 1700) % 3000",
    "stretches interleaved": "if(id div 100 IN (1, 21), (id + 2000) % 4000, id)",
    "scattered": "id * 7 % 3000",
}


def records(spark, position_expr):
    """Build records for three files, one of which holds most records and has a null ``arrival``."""
    file_index_expr = (
        "CASE WHEN place < 2500 THEN 0 WHEN place < 2501 THEN 1 ELSE 2 END"
    )
    return (
        spark.range(3000, numPartitions=5)
        .selectExpr(f"{position_expr} AS place")
        .selectExpr(
            "place",
            f"nullif({file_index_expr}, 0) AS arrival",
            f"string(9 - {file_index_expr}) AS source_file",
        )
        .selectExpr(
            "*",
            "place + 1 - nvl(2499 + arrival, 0) AS record_no",
            "place % 7 > 1 AS is_valid",
        )
    )


def test_large_batch_is_staged_without_sorting_payload_columns(spark, tmp_path):
    batch_df = spark.range(3000, numPartitions=5).selectExpr(
        "id", "id % 7 > 1 AS is_valid", "string(id) AS occupation"
    )
    with session_settings(spark, {SMALL_BYTES_SETTING: "0"}), written_plans() as plans:
        stage_for_load(batch_df, ["id"]).write.parquet(str(tmp_path / "staged"))
    assert ["occupation" in plan for plan in plans if "Window" in plan] == [False]
