"""Tests for the outputs that jobs write in addition to the DataFrames they return."""

import csv
from datetime import datetime

import pytest

from levyline.operators import mart
from levyline.operators.watermark import get_saved_watermark
from levyline.plans import plain_sql
from levyline.plans.intake import jobs as intake
from levyline.plans.models import jobs as models
from levyline.plans.quality import jobs as quality
from levyline.plans.star import jobs as star
from levyline.runs import LOCAL_ZONE
from levyline.schema import ATTRIBUTES, MEASURES
from levyline.sources.store import Store
from levyline.warehouse.tables import FACTS, GEO, MART, ROW_RESULTS, STATE, TAXPAYERS
from tests import made_up
from tests.compare import assert_matches_sql, run_sql, collect_sorted_tuples


def test_staging_and_quality_results_contain_all_records(spark, awkward_data, tmp_path):
    flags_df = quality.validate_returns(spark, awkward_data, str(tmp_path))
    cleaned_df = quality.clean_returns(spark, awkward_data)
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "staging")), *cleaned_df.columns
    ) == collect_sorted_tuples(cleaned_df)
    results_df = spark.read.parquet(str(tmp_path / ROW_RESULTS))
    assert collect_sorted_tuples(results_df) == collect_sorted_tuples(
        flags_df, *results_df.columns
    )


def test_quarantine_write_is_idempotent(spark, awkward_data, tmp_path):
    for _ in range(2):
        quarantined_df = quality.quarantine_returns(spark, awkward_data, str(tmp_path))
    assert_matches_sql(quarantined_df, awkward_data, "quarantine_returns")
    for report in (quality.quarantine_breakdown, quality.quarantine_samples):
        expected_df = report(spark, awkward_data)
        assert collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / report.__name__)), *expected_df.columns
        ) == collect_sorted_tuples(expected_df)


def test_rerun_without_failures_clears_quarantine_for_that_run(spark, tmp_path):
    def run_quarantine(dir_name, *nrics_by_run):
        records = [
            made_up.rename_to_source_columns(
                made_up.make_record(
                    record_id=run_no, run_no=run_no, source_file="a", nric=nric
                )
            )
            for run_no, nric in enumerate(nrics_by_run, 1)
        ]
        data_dir = made_up.write_tables(tmp_path / dir_name, {"tax_returns": records})
        return collect_sorted_tuples(
            quality.quarantine_returns(spark, data_dir, str(tmp_path / "out")), "run_no"
        )

    assert run_quarantine("first", "bad", "bad") == [(1,), (2,)]
    assert run_quarantine("corrected", "S0000001A") == [(2,)]
    for report in ("quarantine_breakdown", "quarantine_samples"):
        assert set(
            collect_sorted_tuples(
                spark.read.parquet(str(tmp_path / "out" / report)), "run_no"
            )
        ) == {(2,)}


def test_upserted_mart_matches_full_refresh(spark, awkward_data, tmp_path):
    star.upsert_datamart(spark, awkward_data, str(tmp_path))
    store = Store(spark, str(tmp_path))
    columns = ("return_key", "filing_date", *MEASURES, "nric", *ATTRIBUTES, "region")
    refreshed_df = mart.keyed_mart(*map(store.read, (FACTS, TAXPAYERS, GEO)))
    assert collect_sorted_tuples(store.read(MART), *columns) == collect_sorted_tuples(
        refreshed_df, *columns
    )


@pytest.mark.usefixtures("as_if_large")
def test_csv_export_preserves_values_and_overwrites_previous_export(
    spark, awkward_data, tmp_path
):
    tables = made_up.read_tables(awkward_data)
    # Synthetic names, each covering a different CSV edge case.
    names = ["", None, " a ", '"', '""', "NA", "a,b", "a\\", '\\"']
    names += ["a\rb", "a\r", "a\r\nb", "\n", "#", "\ufeffé𠀋", "\t"]
    for row, name in zip(tables["stored_taxpayers"], names):
        row["full_name"] = name
    data_dir = made_up.write_tables(tmp_path / "data", tables)
    star.export_tables_csv(spark, awkward_data, str(tmp_path))
    exported_df = star.export_tables_csv(spark, data_dir, str(tmp_path))

    def format_value(value):
        if isinstance(value, datetime):
            return value.astimezone(LOCAL_ZONE).isoformat(timespec="microseconds")
        return (
            value
            if value is None
            else str(value).lower() if isinstance(value, bool) else str(value)
        )

    sources = [
        (GEO, "geo_id", tables["stored_geo"]),
        (TAXPAYERS, "taxpayer_id", tables["stored_taxpayers"]),
        (FACTS, "return_key", tables["stored_returns"]),
        (
            MART,
            "return_key",
            run_sql(
                data_dir, plain_sql.build_statement("refresh_datamart")
            ).to_pylist(),
        ),
    ]
    expected = [
        (
            table_name,
            row[key],
            row.get("version", 1),
            [*map(format_value, row.values())],
        )
        for table_name, key, rows in sources
        for row in rows
    ]
    assert collect_sorted_tuples(exported_df) == sorted(expected)
    part_files = (
        path.open(newline="", encoding="utf-8")
        for path in tmp_path.glob(f"export/{TAXPAYERS}/*.csv")
    )
    assert {
        row["full_name"]
        for part_file in part_files
        for row in csv.DictReader(part_file)
    } >= set(names) - {None}


def test_released_records_are_removed_from_quarantine(spark, awkward_data, tmp_path):
    revalidated_df = quality.revalidate_quarantine(spark, awkward_data, str(tmp_path))
    store = Store(spark, str(tmp_path))
    for name, condition in {
        "released": "released",
        "quarantine": "NOT released",
    }.items():
        assert (
            collect_sorted_tuples(store.read(name), "record_id")
            == collect_sorted_tuples(revalidated_df.filter(condition), "record_id")
            != []
        )


def test_advanced_watermark_is_persisted(spark, awkward_data, tmp_path):
    intake.advance_watermark(spark, awkward_data, str(tmp_path))
    assert collect_sorted_tuples(
        get_saved_watermark(Store(spark, str(tmp_path)).read(STATE))
    ) == [(2023,)]


def test_same_day_runs_share_raw_zone_date_partition(spark, awkward_data, tmp_path):
    intake.write_raw_zone(spark, awkward_data, str(tmp_path))
    assert (
        len(
            list(
                tmp_path.glob("raw/Tax_source/ingest_date=2024-09-02/created_run_id=*")
            )
        )
        == 2
    )


def test_approx_distinct_taxpayers_is_idempotent(spark, awkward_data, tmp_path):
    first_result = collect_sorted_tuples(
        models.approx_distinct_taxpayers(spark, awkward_data, str(tmp_path))
    )
    assert (
        collect_sorted_tuples(
            models.approx_distinct_taxpayers(spark, awkward_data, str(tmp_path))
        )
        == first_result
    )
