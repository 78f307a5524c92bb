"""Row-by-row reference implementations of the jobs that cannot be expressed in SQL."""

import csv
import io
import re
from codecs import BOM_UTF8
from datetime import datetime, timedelta, timezone
from pathlib import Path

from levyline.plans import plain_sql
from levyline.schema import ATTRIBUTES, COLUMN_MAP, FIELDS
from tests import made_up
from tests.compare import run_sql

_RENAMES = {source_name: name for name, source_name in COLUMN_MAP.items()}
_NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "None")


def run_id(run_ts: datetime) -> str:
    return run_ts.astimezone(timezone(timedelta(hours=8))).strftime(
        "run_%Y%m%dT%H%M%S+0800"
    )


def parse_csv(content: bytes, **renames: str) -> tuple[list[str], list[list[str]]]:
    """Parse CSV content into a normalized header and data rows."""
    rows = [
        row
        for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        if row
    ]
    columns = [
        re.sub("[^a-z0-9]+", "_", name.lower()).strip("_") for name in (rows or [[]])[0]
    ]
    return [(_RENAMES | renames).get(name, name) for name in columns], rows[1:]


def open_record(content: bytes) -> int | None:
    """Scan byte by byte for an unclosed quoted field and return its record number (0 for the header), or None."""
    record_no, state = -1, "line start"
    for char in content.removeprefix(BOM_UTF8).decode("latin-1"):
        record_no += state == "line start" and char not in "\r\n"
        if state == "quoted":
            state = "closing" if char == '"' else "quoted"
        elif char == '"' and state != "plain":
            state = "quoted"
        else:
            state = (
                "line start"
                if char in "\r\n"
                else "field start" if char == "," else "plain"
            )
    return record_no if state == "quoted" else None


def parse_file_records(file: dict, **renames: str) -> list[dict]:
    header, rows = parse_csv(file["content"], **renames)
    records = []
    for record_no, row in enumerate(rows, 1):
        values = dict(reversed(list(zip(header, row, strict=False))))
        lineage = {
            "source_file": file["file_name"],
            "record_no": record_no,
            "source_file_id": made_up.identity(file),
        }
        records.append(
            lineage
            | {
                n: None if values.get(n) in _NULL_TOKENS else values.get(n)
                for n in FIELDS
            }
        )
    return records


def get_latest_deliveries(deliveries: list[dict]) -> list[dict]:
    """Return the latest delivery of each CSV file, sorted by file name."""
    latest_by_name = {
        file["file_name"]: file
        for file in sorted(deliveries, key=lambda file: file["delivery_id"])
    }
    return [
        latest_by_name[name] for name in sorted(latest_by_name) if name.endswith(".csv")
    ]


class SequentialWarehouse:
    """Reference warehouse that applies loads sequentially using the plain SQL statements."""

    def __init__(self, folder: Path, tables: dict[str, list[dict]]):
        self.folder = folder
        self.tables = dict(tables)
        self.known = {entry["file_id"] for entry in tables.get("processed_files", [])}
        self.years = [
            row["last_assessment_year"] for row in tables.get("load_state", [])
        ]

    @property
    def watermark(self) -> int | None:
        return max((year for year in self.years if year is not None), default=None)

    def query(self, name: str, **replacements: str) -> list[dict]:
        data_dir = made_up.write_tables(self.folder, self.tables)
        return run_sql(
            data_dir, plain_sql.build_statement(name, **replacements)
        ).to_pylist()

    def load(
        self,
        deliveries: list[dict],
        run_ts: datetime,
        backfill: bool = False,
        **renames: str,
    ) -> dict:
        """Run one load and return its metrics."""
        new_files = [
            file
            for file in get_latest_deliveries(deliveries)
            if made_up.identity(file) not in self.known
        ]
        self.known.update(map(made_up.identity, new_files))
        records = [
            record
            for file in new_files
            for record in parse_file_records(file, **renames)
        ]
        raw_rows = [
            made_up.rename_to_source_columns(record) | {"record_id": n, "run_no": 1}
            for n, record in enumerate(records)
        ]
        self.tables["tax_returns"] = raw_rows
        min_year = None if backfill else self.watermark
        staged_rows = [
            row
            for row in self.query("validated_records")
            if min_year is None
            or row["assessment_year"] is None
            or row["assessment_year"] >= min_year
        ]
        self.tables["tax_returns"] = [raw_rows[row["record_id"]] for row in staged_rows]
        self.years += [row["assessment_year"] for row in staged_rows]
        if new_files:
            run_query = f"SELECT '{run_id(run_ts)}' AS run_id, TIMESTAMPTZ '{run_ts.isoformat()}' AS run_ts"
            self.tables["stored_returns"] = self.query(
                "merge_fact_history", default_run=run_query
            )
            self.tables["stored_taxpayers"] = self.query(
                "merge_taxpayer_history", default_run=run_query
            )
        return {
            "run_id": run_id(run_ts),
            "files": len(new_files),
            "raw_rows": len(raw_rows),
            "staged_rows": len(staged_rows),
            "quarantined_rows": sum(not row["is_valid"] for row in staged_rows),
            "watermark": self.watermark,
        }

    def load_schedule(self) -> list[dict]:
        """Run all scheduled loads and return per-run metrics, with fact counts taken from the final table."""
        run_metrics = []
        for run in self._schedule():
            deliveries = [
                file
                for file in self.tables["inbox_files"]
                if file["run_no"] == run["run_no"]
            ]
            run_metrics.append(
                {"run_no": run["run_no"]}
                | self.load(deliveries, run["run_ts"], run["allow_backfill"])
            )
        facts = self.tables["stored_returns"]
        for row in run_metrics:
            row["facts_created"] = sum(
                fact["created_run_id"] == row["run_id"] for fact in facts
            )
            row["facts_last_seen"] = sum(
                fact["last_seen_run_id"] == row["run_id"] for fact in facts
            )
        return run_metrics

    def appended_taxpayers(self) -> list[dict]:
        """Return the SCD Type 2 history after each run appends versions for new or changed taxpayers."""
        versions = sorted(
            map(dict, self.tables["stored_taxpayers"]), key=lambda row: row["version"]
        )
        latest_by_id = {row["taxpayer_id"]: row for row in versions}
        records = self.tables["tax_returns"]
        for run in self._schedule():
            run_ts = run["run_ts"]
            load_id = run_id(run["run_ts"])
            self.tables["tax_returns"] = [
                row for row in records if row["run_no"] == run["run_no"]
            ]
            incoming_rows = sorted(
                self.query("build_dim_taxpayer"),
                key=lambda row: row.pop("first_record_id"),
            )
            for taxpayer_id, candidate in {
                row["taxpayer_id"]: row for row in incoming_rows
            }.items():
                latest = latest_by_id.get(taxpayer_id)
                if latest and all(
                    latest[attribute] == candidate[attribute]
                    for attribute in ATTRIBUTES
                ):
                    latest.update(last_seen_run_id=load_id, updated_at=run_ts)
                    continue
                if latest:
                    latest.update(
                        is_current=False, effective_end=run_ts, updated_at=run_ts
                    )
                candidate.update(
                    created_run_id=load_id,
                    last_seen_run_id=load_id,
                    created_at=run_ts,
                    updated_at=run_ts,
                )
                candidate.update(
                    effective_start=run_ts,
                    effective_end=made_up.OPEN_END,
                    is_current=True,
                )
                latest_by_id[taxpayer_id] = candidate | {
                    "version": latest["version"] + 1 if latest else 1
                }
                versions.append(latest_by_id[taxpayer_id])
        return versions

    def _schedule(self) -> list[dict]:
        return sorted(self.tables["load_runs"], key=lambda run: run["run_ts"])
