"""Tests that large merges write their tables without an extra shuffle. All records are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from levyline.operators import mart
from levyline.operators.lanes import bucket_sql
from levyline.operators.skew import bucketed_lookup_join
from levyline.operators.windows import row_number, with_window
from levyline.plans.shared.inputs import import_warehouse, build_load_settings
from levyline.plans.star.jobs import upsert_datamart
from levyline.warehouse.tables import FACTS, GEO, MART, TAXPAYERS
from tests.compare import assert_same_rows, collect_dicts, table, collect_sorted_tuples
from tests.made_up import make_record
from tests.sessions import written_plans

pytestmark = pytest.mark.usefixtures("as_if_large")


def detect_pre_write_shuffles(plans):
    """Return, for each partitioned table write, whether the result was reshuffled before writing."""
    return [
        "hashpartitioning(part#" in plan
        for plan in plans
        if re.search(r"\bpart#|AS part\b|_lane#", plan)
    ]


@pytest.fixture
def crowded(spark):
    return spark.range(6000).selectExpr("id", "if(id < 3000, 0, id) AS key")


def assert_in_lanes(df, num_buckets):
    assignments = collect_sorted_tuples(
        df.select(
            F.spark_partition_id(), "key", F.expr(bucket_sql(["key"], num_buckets))
        )
    )
    unskewed_assignments = {
        (partition_id, bucket) for partition_id, key, bucket in assignments if key
    }
    assert (
        len(unskewed_assignments)
        == len({partition_id for partition_id, _ in unskewed_assignments})
        >= num_buckets
    )
    assert (
        len({partition_id for partition_id, key, _ in assignments if not key})
        >= num_buckets
    )


def test_window_keeps_one_bucket_per_partition_and_splits_hot_key(crowded):
    numbered_df = with_window(crowded, ["key"], ["id"], None, 3, number=row_number())
    assert collect_sorted_tuples(numbered_df, "id", "number") == [
        (n, n + 1 if n < 3000 else 1) for n in range(6000)
    ]
    assert_in_lanes(numbered_df, 3)


def test_lookup_join_keeps_one_bucket_per_partition_and_splits_hot_key(spark, crowded):
    lookup_df = spark.range(0, 6000, 2).selectExpr("id AS key", "id + 1 AS value")
    joined_df = bucketed_lookup_join(crowded, lookup_df, ["key"], ["id"], 3)
    assert_same_rows(
        collect_dicts(joined_df), collect_dicts(crowded.join(lookup_df, "key", "left"))
    )
    assert_in_lanes(joined_df, 3)


def test_mart_refresh_avoids_pre_write_shuffle(spark, awkward_data, tmp_path):
    warehouse = import_warehouse(
        spark, awkward_data, build_load_settings(str(tmp_path), buckets=2)
    )
    with written_plans() as plans:
        warehouse.refresh_mart()
    assert detect_pre_write_shuffles(plans) == [False]
    expected_df = mart.build_current_mart(
        *map(warehouse.table, (FACTS, TAXPAYERS, GEO))
    )
    assert_same_rows(collect_dicts(warehouse.table(MART)), collect_dicts(expected_df))


def test_mart_upsert_avoids_pre_write_shuffles(spark, awkward_data, tmp_path):
    with written_plans() as plans:
        upsert_datamart(spark, awkward_data, str(tmp_path))
    assert detect_pre_write_shuffles(plans) == [False] * 4
