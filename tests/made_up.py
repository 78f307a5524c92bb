"""Synthetic test data. All names, national IDs, amounts and corrupted values are fictitious."""

import csv
import hashlib
import io
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from levyline.schema import COLUMN_MAP, FIELDS
from levyline.sources.tables import SCHEMAS

OPEN_END = datetime.fromisoformat("2262-04-11T00:00+08:00")
PLACEHOLDER_NRIC = "G0000000Y"
RECORD_SCHEMA = ", ".join(["record_id bigint", *(f"{name} string" for name in FIELDS)])

# Run numbers are not in chronological order, two runs share a local date, and run 2's local time
# falls in a US daylight saving time gap.
RUNS = [
    {
        "run_no": 2,
        "run_ts": datetime.fromisoformat("2024-03-10T02:30:00.250+08:00"),
        "allow_backfill": False,
    },
    {
        "run_no": 1,
        "run_ts": datetime.fromisoformat("2024-09-02T02:00:00.999+08:00"),
        "allow_backfill": False,
    },
    {
        "run_no": 3,
        "run_ts": datetime.fromisoformat("2024-09-02T14:00:00+08:00"),
        "allow_backfill": True,
    },
    {
        "run_no": 4,
        "run_ts": datetime.fromisoformat("2025-01-01T00:00:01+08:00"),
        "allow_backfill": False,
    },
]

_NRICS = [f"S{number:07d}A" for number in range(1, 25)]
_POSTAL_CODES = ["018000", "018000", "460001", "550123", "640000", "730001", "999999"]
_NAMES = [
    "Ana Tan",
    "ana tan ",
    "Anna Tan",
    "Ana Tén",
    "Ana Tna",
    "Bo 𠀋 Lim",
    "Bo Lim",
    "Bo  Lim",
    " ",
    None,
]
_OCCUPATIONS = [
    "Nurse",
    "Nurse",
    "nurse",
    "Nurs",
    " Nurse\t",
    "Purse",
    "Cook",
    "Cöok",
    "\xa0",
    None,
]
_DIRTY_VALUES = [
    None,
    "",
    "N/A",
    "None",
    " NA",
    "$40",
    "1,200",
    "4.1E+04",
    "7.005",
    "-3",
    "2023.0",
    "９９",
    "1" * 30,
]
_LOAD_TIMES = [
    datetime(year, month, 1, 2, 3, 4, 567, UTC)
    for year in (2021, 2022, 2023)
    for month in (1, 7)
]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(20,0)": pa.decimal128(20, 0),
}


def hash_key(text: str) -> Decimal:
    return Decimal(int(hashlib.sha256(text.encode()).hexdigest()[:16], 16))


def make_record(**overrides: object) -> dict:
    """Build a raw record from defaults that pass every validation rule, then apply ``overrides``."""
    return {
        "taxpayer_id": "AC1",
        "nric": "S0000001A",
        "full_name": "Ana Tan",
        "filing_status": "Single",
        "assessment_year": "2023",
        "filing_date": "2024-03-01",
        "annual_income": "100",
        "chargeable_income": "90",
        "tax_payable": "9",
        "tax_paid": "9",
        "total_reliefs": "10",
        "number_of_dependents": "0",
        "occupation": "Nurse",
        "residential_status": "Resident",
        "postal_code": "018000",
        "housing_type": "Flat",
        "cpf_contribution": "20",
        "foreign_income": None,
    } | overrides


def to_csv_bytes(
    records: list[dict], columns: tuple[str, ...] = FIELDS, **dialect: object
) -> bytes:
    """Serialize records as CSV bytes, using the source column names in the header."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow(COLUMN_MAP.get(name, name) for name in columns)
    writer.writerows([row.get(name) for name in columns] for row in records)
    return buffer.getvalue().encode()


def rename_to_source_columns(row: dict) -> dict:
    return {COLUMN_MAP.get(name, name): value for name, value in row.items()}


def write_table(data_dir: Path, name: str, rows: list[dict]) -> None:
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in columns
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to ``data_dir`` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_table(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_tables(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables from low-cardinality values so that ties and duplicates are common."""
    rng = random.Random(seed)
    records = [
        {
            "record_id": record_id,
            "run_no": rng.choice([1, 1, 2, 3, 9]),
            "source_file": rng.choice("abc"),
        }
        | rename_to_source_columns(_generate_dirty_record(rng))
        for record_id in rng.sample(range(-50, 5000), 500)
    ]
    records[-1] |= rename_to_source_columns(make_record(tax_payable="900"))
    files = _generate_file_deliveries(rng)
    processed_file = files[0]
    return {
        "tax_returns": records,
        "inbox_files": files,
        "load_runs": RUNS,
        "load_state": [
            {
                "run_id": f"old_{year}",
                "run_timestamp": load_time,
                "last_assessment_year": year,
            }
            for year, load_time in zip((2021, 2022, None), _LOAD_TIMES, strict=False)
        ],
        "processed_files": [
            {
                "file_id": file_id,
                "file_name": file_id,
                "processed_at": _LOAD_TIMES[0],
                "is_new": True,
            }
            for file_id in (identity(processed_file), "odd:name.csv")
        ],
        "stored_returns": _generate_stored_returns(rng),
        "stored_taxpayers": _generate_stored_taxpayers(rng),
        "stored_geo": _generate_stored_geo(),
        "sector_revisions": [
            {
                "revision_id": 1,
                "sector": "01",
                "region": "Harbour",
                "valid_from": date(2026, 1, 1),
            },
            {
                "revision_id": 2,
                "sector": "01",
                "region": "Bay",
                "valid_from": date(2026, 1, 1),
            },
            {
                "revision_id": 3,
                "sector": "01",
                "region": "Old Town",
                "valid_from": date(2020, 1, 1),
            },
            {
                "revision_id": 4,
                "sector": "46",
                "region": "Future",
                "valid_from": date(2026, 1, 2),
            },
        ],
    }


def identity(file: dict) -> str:
    return f"{file['file_name']}:{len(file['content'])}:{int(file['file_mtime'].timestamp())}"


def _generate_dirty_record(rng: random.Random) -> dict:
    year = rng.choice([2020, 2021, 2022, 2022, 2023])
    nric = PLACEHOLDER_NRIC if rng.random() < 0.35 else rng.choice(_NRICS)
    is_shared_account = nric == PLACEHOLDER_NRIC or rng.random() < 0.04
    row = make_record(
        taxpayer_id=f"AC{rng.randrange(30) if is_shared_account else int(nric[1:8])}",
        nric=rng.choice([nric] * 8 + [f"\u3000{nric}\t", nric.lower()]),
        full_name=rng.choice(["Ana Tan"] * 10 + _NAMES),
        occupation=rng.choice(["Nurse"] * 10 + _OCCUPATIONS),
        postal_code=rng.choice(["018000"] * 6 + _POSTAL_CODES),
        assessment_year=str(year),
        filing_date=f"{year + 1}-{rng.choice(['03-01'] * 4 + ['03-31', '05-01', '02-30'])}",
        chargeable_income=rng.choice(["90"] * 12 + ["90.01", "90.02", "91", "91.01"]),
        tax_paid=rng.choice(["9", "9.00", "5", None]),
        residential_status=rng.choice(
            ["Resident"] * 12 + ["NONRESIDENT", "Other", None]
        ),
    )
    if rng.random() < 0.3:
        row[rng.choice([name for name in FIELDS if name != "assessment_year"])] = (
            rng.choice(_DIRTY_VALUES)
        )
    if rng.random() < 0.03:
        row["assessment_year"] = rng.choice([None, "2022.5", "2022.0", "-3"])
    return row


def _generate_file_deliveries(rng: random.Random) -> list[dict]:
    def generate_records(count: int) -> list[dict]:
        return [_generate_dirty_record(rng) for _ in range(count)]

    crlf_csv = to_csv_bytes(generate_records(30))
    lf_csv = to_csv_bytes(generate_records(30), lineterminator="\n")
    quoted_csv = to_csv_bytes(
        [make_record(full_name='A "B",\r\nC\\'), *generate_records(30)],
        FIELDS[::-1],
        quoting=csv.QUOTE_ALL,
    )
    files = [
        (2, "known.csv", 0, crlf_csv),
        (2, "b (1)+x.csv", 0, lf_csv),
        (2, "_Z:é.csv", 0, b"\xef\xbb\xbf" + quoted_csv),
        (2, "empty.csv", 0, b""),
        (2, "notes.CSV", 0, crlf_csv),
        (1, "b (1)+x.csv", 0.5, lf_csv),
        (1, "known.csv", 9, crlf_csv),
        (
            1,
            "camel.csv",
            0,
            to_csv_bytes(generate_records(20)).replace(b"filing_date", b"filingDate"),
        ),
        (1, "header only.csv", 0, to_csv_bytes([])),
        (3, "b (1)+x.csv", 0, lf_csv.replace(b"Nurse", b"Baker")),
        (3, "copy [1].csv", 0, lf_csv),
        (
            3,
            "narrow.csv",
            0,
            to_csv_bytes(generate_records(30), (*FIELDS[1:-1], "Agent Remarks"))
            + b"\r\nS0000001A,Ana",
        ),
        (4, "known.csv", 9, crlf_csv),
        (9, "stray.csv", 0, to_csv_bytes(generate_records(5))),
    ]
    base_mtime = datetime(2024, 1, 1, tzinfo=UTC)
    return [
        {
            "delivery_id": 10 * index,
            "run_no": run_no,
            "file_name": name,
            "file_mtime": base_mtime + timedelta(seconds=offset_seconds),
            "content": content,
        }
        for index, (run_no, name, offset_seconds, content) in enumerate(files)
    ]


def _generate_versions(rng: random.Random, start_times: list[datetime]) -> list[dict]:
    """Generate audit and validity columns for one key, corrupting about 20% of its versions."""
    rows, version = [], 0
    for start, end in zip(start_times, [*start_times[1:], OPEN_END], strict=True):
        is_corrupt = rng.random() < 0.2
        version += rng.choice([1, 2]) if is_corrupt else 1
        rows.append(
            {
                "created_run_id": f"old_{rng.randrange(5)}",
                "last_seen_run_id": f"old_{rng.randrange(5)}",
                "created_at": rng.choice(_LOAD_TIMES),
                "updated_at": rng.choice(
                    [*_LOAD_TIMES, datetime(2030, 1, 1, tzinfo=UTC)]
                ),
                "version": version,
                "effective_start": start,
                "effective_end": (
                    rng.choice([*_LOAD_TIMES, OPEN_END]) if is_corrupt else end
                ),
                "is_current": rng.random() < 0.5 if is_corrupt else end == OPEN_END,
            }
        )
    return rows


def _generate_stored_returns(rng: random.Random) -> list[dict]:
    rows = []
    for nric in [PLACEHOLDER_NRIC, *_NRICS[:16]]:
        for year in rng.sample([2019, 2020, 2021, 2022], 3):
            num_versions = 15 if nric == PLACEHOLDER_NRIC else rng.randint(1, 3)
            start_times = sorted(
                datetime(year + 1, rng.choice([3, 3, 5]), 1, tzinfo=UTC)
                for _ in range(num_versions)
            )
            for version in _generate_versions(rng, start_times):
                income = Decimal(rng.choice([100, 100, 100, 50, 0, 250, 10_000]))
                filing = {
                    "return_id": rng.randrange(20),
                    "return_key": hash_key(f"{nric}:{year}"),
                    "taxpayer_id": hash_key(f"NRIC:{nric}"),
                    "assessment_year": year if rng.random() < 0.97 else 1990,
                    "filing_date": version["effective_start"].date(),
                    "annual_income": income,
                    "total_reliefs": Decimal(10),
                    "chargeable_income": income - 10,
                    "cpf_contribution": Decimal(20),
                    "tax_payable": rng.choice([Decimal(9)] * 4 + [None]),
                    "tax_paid": rng.choice([Decimal(9), Decimal(5), Decimal(-1), None]),
                }
                rows.append(filing | version)
    return rows


def _generate_stored_taxpayers(rng: random.Random) -> list[dict]:
    rows = []
    for nric in [PLACEHOLDER_NRIC, *_NRICS[2:18], "T7654321Z"]:
        start_times = sorted(
            rng.choices(
                _LOAD_TIMES, k=20 if nric == PLACEHOLDER_NRIC else rng.randint(1, 3)
            )
        )
        for version in _generate_versions(rng, start_times):
            postal_code = rng.choice(_POSTAL_CODES)
            taxpayer = {
                "taxpayer_id": hash_key(f"NRIC:{nric}"),
                "nric": nric,
                "full_name": rng.choice(["Ana Tan"] * 4 + [None]),
                "filing_status": "Single",
                "residential_status": rng.choice(["Resident"] * 4 + ["RESIDENT"]),
                "number_of_dependents": rng.choice([0, 0, 0, 2, None]),
                "occupation": rng.choice(["Nurse", "Nurse", "Cook", None]),
                "postal_code": postal_code,
                "housing_type": "Flat",
                "geo_id": hash_key(f"GEO:{postal_code}"),
            }
            rows.append(taxpayer | version)
    return rows


def _generate_stored_geo() -> list[dict]:
    locations = [
        ("018000", "Central", "2024-03-09T18:30:00.4Z", "2021-05-01 02:03:04"),
        ("460001", "Out of date", "migrated", "2030-01-01T00:00:00-03:30"),
        ("550123", "Out of date", None, "2021-02-30"),
        ("999999", "Unknown", "2020-02-29", "2026-01-01T00:00:00+08:00"),
        ("770000", "North", None, None),
    ]
    return [
        {
            "geo_id": hash_key(f"GEO:{postal_code}"),
            "postal_code": postal_code,
            "region": region,
            "created_run_id": "old_0",
            "last_seen_run_id": "old_1",
            "created_at": created_at,
            "updated_at": updated_at,
        }
        for postal_code, region, created_at, updated_at in locations
    ]
