"""Tests for reading, landing and archiving input files. All file contents are synthetic."""

import csv
import io
import random
from datetime import UTC, datetime

import pytest
from hypothesis import settings

from levyline.plans.intake import jobs
from levyline.schema import FIELDS, REQUIRED_FIELDS
from levyline.sources import files
from tests import brute_force, made_up
from tests.compare import (
    assert_same_rows,
    get_data_dir,
    collect_dicts,
    table,
    collect_sorted_tuples,
)


def test_read_csv_folder_matches_per_file_parsing(spark, awkward_data):
    for data_dir in (awkward_data, get_data_dir("sf0.01")):
        deliveries = brute_force.get_latest_deliveries(
            made_up.read_tables(data_dir)["inbox_files"]
        )
        expected = [
            record
            for file in deliveries
            for record in brute_force.parse_file_records(file)
        ]
        assert_same_rows(collect_dicts(jobs.read_csv_folder(spark, data_dir)), expected)


def read_expected_records(input_dir):
    for path in input_dir.glob("*.csv"):
        mtime = datetime.fromtimestamp(path.stat().st_mtime, UTC)
        yield from brute_force.parse_file_records(
            {"file_name": path.name, "content": path.read_bytes(), "file_mtime": mtime}
        )


def test_header_drift_report_matches_per_file_comparison(spark, awkward_data):
    for data_dir in (awkward_data, get_data_dir("sf0.01")):
        expected = []
        for file in made_up.read_tables(data_dir)["inbox_files"]:
            columns = list(dict.fromkeys(brute_force.parse_csv(file["content"])[0]))
            positions = [FIELDS.index(name) for name in columns if name in FIELDS]
            drift = {
                "delivery_id": file["delivery_id"],
                "file_name": file["file_name"],
                "missing_required": ",".join(sorted({*REQUIRED_FIELDS} - {*columns})),
                "missing_optional": ",".join(
                    sorted({*FIELDS} - {*REQUIRED_FIELDS, *columns})
                ),
                "unexpected": ",".join(sorted({*columns} - {*FIELDS})),
                "reordered": positions != sorted(positions),
            }
            expected += [drift] if file["file_name"].endswith(".csv") else []
        assert_same_rows(
            collect_dicts(jobs.header_drift_report(spark, data_dir)), expected
        )


def test_new_files_are_landed_and_archived_byte_for_byte(spark, awkward_data, tmp_path):
    landed = collect_sorted_tuples(
        jobs.land_and_archive_files(spark, awkward_data, str(tmp_path)),
        "file_name",
        "landing_path",
    )
    deliveries = brute_force.get_latest_deliveries(
        made_up.read_tables(awkward_data)["inbox_files"]
    )
    contents = {file["file_name"]: file["content"] for file in deliveries}
    assert len(landed) == len(contents)
    for name, path in landed:
        assert (tmp_path / "landing" / path).read_bytes() == contents[name]
        assert (tmp_path / "archive" / path).read_bytes() == contents[name]
        assert (tmp_path / "landing" / path).stat().st_mtime == (
            tmp_path / "archive" / path
        ).stat().st_mtime
    assert [path.name for path in (tmp_path / "input").iterdir()] == ["notes.CSV"]


def test_file_replaced_after_landing_is_not_archived(spark, tmp_path):
    input_dir = tmp_path / "input"
    input_dir.mkdir()
    for name in ("kept.csv", "replaced.csv"):
        (input_dir / name).write_bytes(b"nric\n1\n")
    landing_df = files.land_files(
        files.list_csv_files(spark, str(input_dir)), str(tmp_path / "landing")
    )
    landed_df = spark.createDataFrame(landing_df.toArrow())
    (input_dir / "replaced.csv").write_bytes(b"nric\n1\n2\n")
    for _ in range(2):
        files.archive(landed_df, str(tmp_path / "archive"))
    assert [path.name for path in input_dir.iterdir()] == ["replaced.csv"]


def test_rejects_path_traversal_in_file_name(spark, tmp_path):
    schema = "file_name string, file_mtime timestamp, content binary"
    delivery_df = table(spark, schema, [("../escaped.csv", datetime.now(UTC), b"")])
    with pytest.raises(Exception, match="Not a plain file name"):
        files.write_files(files.place(delivery_df, str(tmp_path / "in")))


def test_ledger_is_published_as_sorted_csv_in_local_time(spark, awkward_data, tmp_path):
    ledger_df = jobs.update_file_ledger(spark, awkward_data, str(tmp_path))
    part_files = sorted(tmp_path.glob("processed_files_csv/*/*.csv"))
    entries = [
        entry
        for part_file in part_files
        for entry in csv.DictReader(io.StringIO(part_file.read_text()))
    ]
    assert [(entry["file_id"],) for entry in entries] == collect_sorted_tuples(
        ledger_df, "file_id"
    )
    assert {entry["processed_at"] for entry in entries} == {
        "2024-09-02T14:00:00.000000+08:00"
    }
