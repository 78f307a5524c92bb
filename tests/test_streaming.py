"""Tests that streams are idempotent on replay and independent of batch boundaries. All records are synthetic."""

import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from levyline.operators.validation import validate
from levyline.plans.shared.inputs import (
    DEFAULT_RUN,
    build_load_settings,
    read_star_tables,
)
from levyline.plans.streams import jobs
from levyline.sources.store import Store
from levyline.sources.tables import read_table
from levyline.streaming import batches, live_tables, loads, monitors, replay
from tests import brute_force, made_up
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    table,
    collect_sorted_tuples,
)
from tests.made_up import RECORD_SCHEMA, make_record


@pytest.fixture
def crash_before_saving_progress(tmp_path, monkeypatch):
    """Run the second micro-batch to completion, then restart from a checkpoint missing its commit."""
    started_writers = []

    def start_with_simulated_crash(spark, writer):
        started_writers.append(writer)
        recovery_checkpoint = tmp_path / "_recovered_progress"
        if len(started_writers) == 2:
            batches.start(spark, writer).awaitTermination()
            shutil.copytree(
                tmp_path / "_progress",
                recovery_checkpoint,
                ignore=lambda directory, _: (
                    ["1", ".1.crc"] if directory.endswith("commits") else []
                ),
            )
        if len(started_writers) >= 2:
            writer = writer.option("checkpointLocation", str(recovery_checkpoint))
        return batches.start(spark, writer)

    monkeypatch.setattr(replay, "start", start_with_simulated_crash)


@pytest.mark.usefixtures("crash_before_saving_progress")
@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_quality_monitor,
        jobs.stream_drop_repeats,
        jobs.stream_taxpayer_changes,
        jobs.stream_revenue_totals,
        jobs.stream_filing_sessions,
    ],
)
def test_batch_replay_is_idempotent(spark, awkward_data, tmp_path, job):
    assert_matches_sql(
        job(spark, awkward_data, str(tmp_path)), awkward_data, job.__name__
    )


@pytest.mark.usefixtures("crash_before_saving_progress")
def test_file_intake_loads_and_archives_each_file_id_exactly_once(
    spark, awkward_data, tmp_path
):
    tables = made_up.read_tables(awkward_data)
    seen_file_ids = {entry["file_id"] for entry in tables["processed_files"]}
    expected_rows = []
    for file in tables["inbox_files"]:
        if (
            file["file_name"].endswith(".csv")
            and made_up.identity(file) not in seen_file_ids
        ):
            seen_file_ids.add(made_up.identity(file))
            expected_rows.append(
                {
                    "file_id": made_up.identity(file),
                    "delivery_id": file["delivery_id"],
                    "file_name": file["file_name"],
                    "file_size": len(file["content"]),
                    "records": len(brute_force.parse_file_records(file)),
                }
            )
    assert_same_rows(
        collect_dicts(jobs.stream_file_intake(spark, awkward_data, str(tmp_path))),
        expected_rows,
    )
    assert spark.read.parquet(str(tmp_path / "raw")).count() == sum(
        file["records"] for file in expected_rows
    )
    assert len(list(tmp_path.glob("archive/*/*.csv"))) == len(expected_rows)


def test_watched_folder_load_matches_single_batch_merge(spark, awkward_data, tmp_path):
    tables = made_up.read_tables(awkward_data)
    seen_file_ids, records = {
        entry["file_id"] for entry in tables["processed_files"]
    }, []
    for file in tables["inbox_files"]:
        if (
            file["file_name"].endswith(".csv")
            and made_up.identity(file) not in seen_file_ids
        ):
            seen_file_ids.add(made_up.identity(file))
            records += brute_force.parse_file_records(file)
    tables["tax_returns"] = [
        made_up.rename_to_source_columns(row) | {"record_id": n, "run_no": 1}
        for n, row in enumerate(records)
    ]
    # Use identical update timestamps so the reference merge breaks ties by record order alone.
    tables["stored_returns"] = [
        row | {"updated_at": DEFAULT_RUN.time} for row in tables["stored_returns"]
    ]
    expected_rows = brute_force.SequentialWarehouse(tmp_path, tables).query(
        "merge_fact_history"
    )
    facts_df = jobs.watched_folder_load(spark, awkward_data)
    assert_same_rows(
        collect_dicts(facts_df),
        [{name: row[name] for name in facts_df.columns} for row in expected_rows],
    )


def test_stream_with_new_checkpoint_does_not_skip_batches(spark, tmp_path):
    for i in range(2):

        def build_monitor_writer(
            stream_df, checkpoint_dir=str(tmp_path / f"progress {i}")
        ):
            return monitors.monitor_quality(validate(stream_df), str(tmp_path)).option(
                "checkpointLocation", checkpoint_dir
            )

        records_df = table(
            spark, f"run_no int, {RECORD_SCHEMA}", [make_record(record_id=i, run_no=1)]
        )
        replay.replay(
            records_df, F.lit(0), str(tmp_path / f"feed{i}"), build_monitor_writer
        )
    assert set(
        collect_sorted_tuples(
            Store(spark, str(tmp_path)).read(monitors.RULE_COUNTS), "total_rows"
        )
    ) == {(2,)}
    assert batches.read_batches(spark, str(tmp_path / "records")).count() == 2


def test_late_filing_merges_two_sessions_at_exact_gap_boundary(spark, tmp_path):
    filing_dates = ["2024-01-01", "2024-03-01", "2024-01-31", "2024-04-01"]
    records_df = table(
        spark,
        RECORD_SCHEMA,
        [
            make_record(record_id=n, filing_date=day)
            for n, day in enumerate(filing_dates)
        ],
    )
    output_dir = str(tmp_path)
    replay.replay(
        records_df,
        F.expr("record_id div 2"),
        f"{output_dir}/feed",
        lambda stream_df: live_tables.track_sessions(validate(stream_df), output_dir),
    )
    assert collect_sorted_tuples(
        Store(spark, output_dir).read(live_tables.SESSIONS),
        "first_date",
        "last_date",
        "filings",
    ) == [
        (date(2024, 1, 1), date(2024, 3, 1), 3),
        (date(2024, 4, 1), date(2024, 4, 1), 1),
    ]
