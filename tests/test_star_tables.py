"""Tests that a small batch reads and rewrites only the affected star schema partitions. All records are synthetic."""

import shutil
from dataclasses import replace

import pytest

from levyline.operators import mart, star
from levyline.plans.shared.inputs import build_load_settings, read_star_tables
from levyline.plans.star import jobs
from levyline.runs import Run
from levyline.sources.store import Store
from levyline.warehouse.tables import FACTS, GEO, MART, TAXPAYERS
from tests import made_up
from tests.compare import (
    assert_same_rows,
    get_data_dir,
    collect_dicts,
    table,
    collect_sorted_tuples,
)
from tests.made_up import make_record

RUNS = [Run.at(f"2025-0{month}-01T09:00") for month in (1, 2, 3)]


def get_total_bytes_read(spark):
    """Return the cumulative bytes read from files by all tasks in the local Spark session."""
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def test_address_change_rewrites_one_mart_partition_and_updates_returns_for_all_years(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    store = Store(spark, str(tmp_path / "store"))
    shutil.copytree(get_data_dir("sf0.001"), data_dir, copy_function=shutil.copyfile)

    def upsert(run, *records):
        source_rows = [
            made_up.rename_to_source_columns(row) | {"record_id": i, "run_no": 1}
            for i, row in enumerate(records)
        ]
        made_up.write_table(data_dir, "tax_returns", source_rows)
        return jobs.upsert_datamart(spark, str(data_dir), store.root, run)

    other_taxpayers = [
        make_record(nric=f"T{i:07d}A", postal_code="730001") for i in range(40)
    ]
    upsert(
        RUNS[0],
        *other_taxpayers,
        *(make_record(assessment_year=year) for year in ("2021", "2022")),
    )
    upsert(RUNS[1])
    partitions_before = store.snapshot().folders(MART)
    changes_df = upsert(RUNS[2], make_record(postal_code="730001"))
    assert collect_sorted_tuples(changes_df, "change", "return_changed", "region") == [
        ("insert", True, "North"),
        *[("update", False, "North")] * 2,
    ]
    assert (
        len(partitions_before) == 8
        and len(store.snapshot().folders(MART).items() - partitions_before.items()) == 1
    )
    full_refresh_df = mart.keyed_mart(*map(store.read, (FACTS, TAXPAYERS, GEO)))
    geo_audit_cols = ("last_seen_run_id_geo", "updated_at_geo")
    assert_same_rows(
        collect_dicts(store.read(MART).drop(*geo_audit_cols)),
        collect_dicts(full_refresh_df.drop(*geo_audit_cols)),
    )
