"""Tests for slowly changing dimension (SCD) and fact history across runs. All records are synthetic."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from levyline.operators import history, star, validation
from levyline.operators.mart import keyed_mart
from levyline.plans.star import jobs
from levyline.runs import Run
from levyline.schema import ATTRIBUTES, MEASURES
from levyline.sources.scratch import materialize
from levyline.sources.store import Store
from levyline.sources.tables import empty_table
from levyline.warehouse.tables import TABLE_SCHEMAS, FACTS, GEO, MART, TAXPAYERS
from tests import made_up
from tests.brute_force import SequentialWarehouse
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_data_dir,
    collect_dicts,
    table,
    collect_sorted_tuples,
)
from tests.made_up import OPEN_END, RECORD_SCHEMA, make_record
from tests.sessions import written_plans

R1, R2, R3 = RUNS = [Run.at(f"2025-0{month}-01T09:00") for month in (1, 2, 3)]
MARCH = datetime(2024, 3, 1, tzinfo=UTC)
APRIL = datetime(2024, 4, 1, tzinfo=UTC)
EARLY = {"tax_paid": "1"}
LATE = {"tax_paid": "2", "filing_date": "2024-04-01"}
A, B = {"occupation": "A"}, {"occupation": "B"}


def apply_merges(spark, table_name, merge_fn, *run_overrides):
    stored = empty_table(spark, TABLE_SCHEMAS[table_name])
    for run, overrides in zip(RUNS, run_overrides, strict=False):
        validated_df = validation.validate(
            table(spark, RECORD_SCHEMA, [make_record(record_id=1, **overrides)])
        )
        stored = materialize(merge_fn(stored, validated_df, run))
    return stored


def get_fact_versions(spark, *run_overrides):
    merged_df = apply_merges(
        spark,
        FACTS,
        lambda stored, incoming, run: history.merge_facts(
            stored, star.facts(incoming), run
        ),
        *run_overrides,
    )
    columns = "version tax_paid effective_start effective_end created_run_id last_seen_run_id updated_at"
    return collect_sorted_tuples(merged_df, *columns.split())


def get_taxpayer_versions(spark, merge_fn, *run_overrides):
    merged_df = apply_merges(
        spark,
        TAXPAYERS,
        lambda stored, incoming, run: merge_fn(stored, star.taxpayers(incoming), run),
        *run_overrides,
    )
    return collect_sorted_tuples(
        merged_df,
        "version",
        "occupation",
        "effective_start",
        "effective_end",
        "created_run_id",
    )


def append(stored, incoming, run):
    return history.append_taxpayers(
        stored, incoming.withColumns({"run_id": F.lit(run.id), "run_ts": run.timestamp})
    )


def test_amendment_expires_previous_version(spark):
    assert get_fact_versions(spark, EARLY, LATE) == [
        (1, 1, MARCH, APRIL, R1.id, R1.id, R2.time),
        (2, 2, APRIL, OPEN_END, R2.id, R2.id, R2.time),
    ]


def test_late_arriving_filing_is_inserted_before_stored_version(spark):
    assert get_fact_versions(spark, LATE, EARLY) == [
        (1, 1, MARCH, APRIL, R2.id, R2.id, R2.time),
        (2, 2, APRIL, OPEN_END, R1.id, R1.id, R1.time),
    ]


def test_same_day_correction_leaves_zero_length_interval(spark):
    assert get_fact_versions(spark, EARLY, {"tax_paid": "2"})[0] == (
        1,
        1,
        MARCH,
        MARCH,
        R1.id,
        R1.id,
        R2.time,
    )


def test_replayed_filing_with_nulls_adds_no_version(spark):
    assert get_fact_versions(spark, EARLY, EARLY) == [
        (1, 1, MARCH, OPEN_END, R1.id, R2.id, R2.time)
    ]


def test_merge_taxpayers_deduplicates_repeated_states(spark):
    assert get_taxpayer_versions(spark, history.merge_taxpayers, A, B, A) == [
        (1, "B", R2.time, R3.time, R2.id),
        (2, "A", R3.time, OPEN_END, R1.id),
    ]


def test_append_taxpayers_adds_version_when_attributes_revert(spark):
    assert get_taxpayer_versions(spark, append, A, B, A) == [
        (1, "A", R1.time, R2.time, R1.id),
        (2, "B", R2.time, R3.time, R2.id),
        (3, "A", R3.time, OPEN_END, R3.id),
    ]
    assert get_taxpayer_versions(spark, append, A, A) == [
        (1, "A", R1.time, OPEN_END, R1.id)
    ]


@pytest.mark.usefixtures("either_size")
def test_batch_append_matches_sequential_runs(spark, awkward_data, tmp_path):
    for data_dir in (awkward_data, get_data_dir("sf0.001")):
        expected = SequentialWarehouse(
            tmp_path, made_up.read_tables(data_dir)
        ).appended_taxpayers()
        assert_same_rows(
            collect_dicts(jobs.append_taxpayer_versions(spark, data_dir)), expected
        )


def test_merge_dim_geo_is_idempotent(spark, awkward_data, tmp_path):
    first_result = collect_sorted_tuples(
        jobs.merge_dim_geo(spark, awkward_data, str(tmp_path))
    )
    assert (
        collect_sorted_tuples(jobs.merge_dim_geo(spark, awkward_data, str(tmp_path)))
        == first_result
    )


@pytest.mark.parametrize(
    "job", [jobs.merge_dim_geo, jobs.merge_fact_history, jobs.merge_taxpayer_history]
)
def test_missing_table_is_treated_as_empty(spark, tmp_path, job):
    source_record = made_up.rename_to_source_columns(
        make_record(record_id=1, run_no=1, source_file="a.csv")
    )
    made_up.write_table(tmp_path, "tax_returns", [source_record])
    assert job(spark, str(tmp_path)).count() == 1


@pytest.mark.usefixtures("as_if_large")
def test_large_batch_merge_limits_scans_and_preserves_unaffected_returns(
    spark, tmp_path
):
    tables = made_up.read_tables(get_data_dir("sf0.001"))
    stored_rows = tables["stored_returns"]
    stored_rows += [
        row | {"version": row["version"] + offset}
        for row in stored_rows[::5]
        for offset in (0, 100, 200)
    ]
    data_dir = made_up.write_tables(tmp_path, tables)
    with written_plans() as plans:
        merged_df = jobs.merge_fact_history(spark, data_dir)
    assert_matches_sql(merged_df, data_dir, "merge_fact_history")
    # The only extra scans come from sampling for the two windows.
    assert sum(plan.count("FileScan") for plan in plans) == 6
    assert sum(plan.count("WindowGroupLimit") for plan in plans) == 2


def test_upserted_mart_matches_full_refresh(spark, awkward_data, tmp_path):
    jobs.upsert_datamart(spark, awkward_data, str(tmp_path))
    store = Store(spark, str(tmp_path))
    refreshed_df = keyed_mart(store.read(FACTS), store.read(TAXPAYERS), store.read(GEO))
    columns = ("return_key", "filing_date", *MEASURES, "nric", *ATTRIBUTES, "region")
    assert collect_sorted_tuples(store.read(MART), *columns) == collect_sorted_tuples(
        refreshed_df, *columns
    )


def test_remap_regions_restates_geography_and_mart_and_preserves_creation_fields(
    spark, awkward_data, tmp_path
):
    jobs.remap_regions(spark, awkward_data, str(tmp_path))
    geo_df, mart_df = (
        Store(spark, str(tmp_path)).read(name).filter("postal_code = '018000'")
        for name in (GEO, MART)
    )
    assert collect_sorted_tuples(geo_df, "geo_id", "region", "created_run_id") == [
        (13822778996641521848, "Bay", "old_0")
    ]
    assert set(collect_sorted_tuples(mart_df, "region", "created_run_id_geo")) == {
        ("Bay", "old_0")
    }
    assert "created_run_id_taxpayer" in mart_df.columns
