"""Tests for parsing, key, region, timestamp and percentage functions. All national IDs are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from levyline.functions import geography, keys, money, parsing, times
from levyline.runs import Run
from levyline.sources.headers import standardize_names
from tests.compare import table, collect_sorted_tuples


def assert_function_results(spark, function, cases, data_type="string"):
    input_df = table(spark, f"value {data_type}", [(value,) for value in cases])
    assert (
        dict(collect_sorted_tuples(input_df.withColumn("result", function("value"))))
        == cases
    )


def test_parse_money_rounds_to_cents_half_away_from_zero(spark):
    cases = {
        "7": "7.00",
        " +7.5 ": "7.50",
        "7.005": "7.01",
        "-7.005": "-7.01",
        "7.00499999999999999999999999999999999999999999": "7.00",
        ".5": "0.50",
        "5.": "5.00",
        "4.1E+04": "41000.00",
        "5e-3": "0.01",
        "0" * 3000 + "1": "1.00",
        "1e-999999999": "0.00",
        "0e999": "0.00",
        "9999999999999999.994": "9999999999999999.99",
    }
    assert_function_results(
        spark,
        parsing.parse_money,
        {text: Decimal(value) for text, value in cases.items()},
    )


def test_parse_money_returns_null_for_invalid_input(spark):
    malformed = [
        None,
        "",
        " ",
        ".",
        "-",
        "NaN",
        "Infinity",
        "$40",
        "1,200",
        "(5)",
        "1d",
        "0x10",
        "1_0",
        "４２",
    ]
    too_large = ["9999999999999999.995", "1e16", "1e999999999", "9" * 3000]
    assert_function_results(
        spark,
        parsing.parse_money,
        dict.fromkeys([*malformed, "\t7", "7\n", "1e", "1 2", *too_large]),
    )


def test_parse_whole_number_requires_exact_integer_in_int32_range(spark):
    valid = {
        "2023": 2023,
        " 2023.0 ": 2023,
        "2.023e3": 2023,
        "-0": 0,
        "0e-999": 0,
        "20230e-1": 2023,
    }
    boundary_cases = {
        "2147483647": 2**31 - 1,
        "-2147483648.000000000000": -(2**31),
        "00000000000000000007": 7,
    }
    invalid = [
        None,
        "two",
        "1.5",
        "2023.00000000000000000001",
        "1e-999",
        "2147483648",
        "1e999",
        "2023/24",
    ]
    assert_function_results(
        spark,
        parsing.parse_whole_number,
        valid | boundary_cases | dict.fromkeys(invalid),
    )


def test_parse_date_requires_valid_iso_date(spark):
    invalid = [
        None,
        "2023-02-29",
        "2024-2-9",
        " 2024-02-09",
        "2024-02-09 00:00:00",
        "0000-01-01",
        "2024",
    ]
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    assert_function_results(spark, parsing.parse_date, valid | dict.fromkeys(invalid))


def test_null_tokens_are_matched_before_trimming_whitespace(spark):
    cases = {
        "N/A": None,
        "": None,
        " NA": "NA",
        "n/a": "n/a",
        "\t\xa0a b\u3000\n": "a b",
        "\u2003": "",
    }
    assert_function_results(spark, parsing.parse_code, cases)
    assert_function_results(
        spark, parsing.parse_text, {"None": None, " a ": " a ", None: None}
    )


def test_headers_are_normalized_before_mapping():
    headers = [" Annual Income (SGD) ", "filingDate", "TAX--PAID", "??"]
    column_map = {"annual_income": "Annual income, SGD", "tax_paid": ""}
    assert standardize_names(headers, column_map) == [
        "annual_income",
        "filingdate",
        "tax_paid",
        "",
    ]


def test_keys_use_all_64_bits(spark):
    assert_function_results(
        spark, keys.geo_key, {"018000": 13822778996641521848, "": None, None: None}
    )
    assert_function_results(
        spark, keys.taxpayer_key, {"T0000001A": 2647961433087968752, "": None}
    )
    keys_by_year = {2023: 12066569350736751732, 2024: 15696413587619802409, None: None}
    assert_function_results(
        spark, lambda year: keys.return_key("'T0000001A'", year), keys_by_year, "int"
    )


def test_regions_change_at_sector_boundaries(spark):
    sectors_by_region = {
        "Central": "01 37",
        "East": "38 52",
        "Northeast": "53 57 79 82",
        "West": "58 71",
        "North": "72 73 75 78",
        "Unknown": "00 74 83 99 AB -1",
    }
    cases = {
        f"{sector}0000": region
        for region, sectors in sectors_by_region.items()
        for sector in sectors.split()
    }
    assert_function_results(
        spark, geography.region, cases | {"1": "Unknown", None: "Unknown"}
    )


@pytest.mark.usefixtures("as_if_large")
def test_timestamps_are_independent_of_session_time_zone(spark):
    instant = datetime(2024, 3, 9, 18, 30, tzinfo=UTC)
    valid = [
        "2024-03-09 18:30:00",
        "2024-03-09T18:30:00.000Z",
        "2024-03-09T15:00:00-03:30",
    ]
    invalid = [
        None,
        "now",
        "2024-02-30",
        "2024-03-09T24:00:00",
        "2024-03-09T18:30",
        "2024-03-09T18:30:00.1234567",
    ]
    date_only = {"2024-03-09": datetime(2024, 3, 9, tzinfo=UTC)}
    assert_function_results(
        spark,
        times.parse_instant,
        dict.fromkeys(valid, instant) | dict.fromkeys(invalid) | date_only,
    )
    assert_function_results(
        spark,
        times.local_text,
        {instant: "2024-03-10T02:30:00.000000+08:00", None: None},
        "timestamp",
    )
    assert_function_results(
        spark, times.local_date, {instant: date(2024, 3, 10)}, "timestamp"
    )
    assert_function_results(
        spark, times.run_id, {instant: Run.at(instant).id}, "timestamp"
    )
    assert Run.at("2024-03-10T02:30:00.9").id == "run_20240310T023000+0800"


def test_percent_rounds_half_up(spark):
    counts_df = table(
        spark, "part bigint, whole bigint", [(0, 0), (1, 32), (1, 4000), (2, 3)]
    )
    assert collect_sorted_tuples(counts_df.select(money.percent("part", "whole"))) == [
        (0.0,),
        (0.03,),
        (3.13,),
        (66.67,),
    ]
