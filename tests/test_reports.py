"""Tests for reports and audits, using synthetic datasets small enough to verify by hand."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from levyline.analytics import integrity, population, quality, revenue
from levyline.operators import quality_reports
from levyline.operators.validation import validate
from levyline.schema import build_ddl
from tests.compare import table, collect_sorted_tuples
from tests.made_up import RECORD_SCHEMA, make_record


@pytest.fixture(scope="module")
def mart(spark):
    rows = [
        (2021, date(2022, 3, 1), "East", "460001", "Cook", 100, 10, 10),
        (2021, date(2022, 3, 7), "East", "460002", "Cook", 300, 30, 10),
        (2021, date(2022, 3, 8), "West", "640000", "Nurse", 500, 50, 60),
        (2022, date(2023, 3, 1), "East", "460001", "Nurse", 700, 70, 120),
        (2024, date(2025, 3, 1), "West", "640000", None, 900, 90, None),
    ]
    amount_cols = ("annual_income", "tax_payable", "tax_paid")
    schema = build_ddl(
        "assessment_year",
        "filing_date",
        "region",
        "postal_code",
        "occupation",
        *amount_cols,
    )
    decimal_rows = [
        (*row[:5], *(amount and Decimal(amount) for amount in row[5:])) for row in rows
    ]
    return table(spark, schema, decimal_rows).selectExpr(
        "*", "annual_income - 50 AS chargeable_income"
    )


def test_yoy_growth_compares_only_consecutive_years(mart):
    yearly_rows = collect_sorted_tuples(revenue.by_year(mart))
    assert yearly_rows == [
        (2021, 3, 90, 80, None),
        (2022, 1, 70, 120, 0.5),
        (2024, 1, 90, 0, None),
    ]


def test_rolling_payment_window_spans_seven_days(mart):
    daily_df = revenue.aggregate_by_day(mart).filter("assessment_year = 2021")
    assert collect_sorted_tuples(
        daily_df, "returns_to_date", "paid_to_date", "paid_last_7_days"
    ) == [
        (1, 10, 10),
        (2, 20, 20),
        (3, 80, 70),
    ]


def test_averages_ignore_null_amounts_and_keep_null_group(mart):
    averages_df = population.compute_demographic_averages(mart, ["occupation"]).drop(
        "attribute"
    )
    assert collect_sorted_tuples(averages_df) == [
        (None, 1, 900, 850, 90, None),
        ("Cook", 2, 200, 150, 20, 10),
        ("Nurse", 2, 600, 550, 60, 90),
    ]


def test_revenue_shares_sum_to_one_at_each_rollup_level(mart):
    assert collect_sorted_tuples(
        revenue.aggregate_by_geography(mart),
        "region",
        "postal_code",
        "tax_paid",
        "paid_share",
    ) == [
        (None, None, 200, 1.0),
        ("East", None, 140, 0.7),
        ("East", "460001", 130, 0.65),
        ("East", "460002", 10, 0.05),
        ("West", None, 60, 0.3),
        ("West", "640000", 60, 0.3),
    ]


def test_overpayments_increase_compliance_without_offsetting_shortfall(mart):
    assert collect_sorted_tuples(population.compute_compliance(mart)) == [
        (None, 1, 90, 0, 0.0, 0, 0),
        ("Cook", 2, 40, 20, 0.5, 1, 20),
        ("Nurse", 2, 120, 180, 1.5, 0, 0),
    ]


def test_pass_rates_are_computed_independently_per_rule(spark):
    records = [
        make_record(),
        make_record(nric="x"),
        make_record(nric="x", postal_code="1"),
        make_record(residential_status=None),
    ]
    rates_df = quality.compute_pass_rates(
        validate(table(spark, RECORD_SCHEMA, records))
    )
    assert collect_sorted_tuples(rates_df) == [
        ("Nurse", 4, 0.5, 0.75, 1.0, 1.0, 1.0, 0.5)
    ]


def test_failure_spike_raises_alarm_only_for_affected_rule_and_run(spark):
    # Run 4 has the same failure rate as run 3, but too few rows to be statistically significant.
    counts_by_run = {1: (200, 10), 2: (200, 12), 3: (200, 50), 4: (4, 1)}
    records = [
        make_record(run_no=run_no, postal_code="1" if i < failure_count else "018000")
        for run_no, (row_count, failure_count) in counts_by_run.items()
        for i in range(row_count)
    ]
    runs_df = table(
        spark,
        "run_no int, run_ts timestamp",
        [(n, datetime(2025, n, 1, tzinfo=UTC)) for n in counts_by_run],
    )
    trends_df = quality.compute_failure_trends(
        validate(table(spark, f"run_no int, {RECORD_SCHEMA}", records)), runs_df
    )
    assert collect_sorted_tuples(
        trends_df.filter("alarm"), "run_no", "rule", "earlier_rate", "round(z_score, 2)"
    ) == [(3, "rule_postal_code", 0.055, 6.93)]


def test_preaggregation_combines_valid_records_into_one_row(spark):
    records = [
        make_record(record_id=i, nric="x" if i == 70 else "S0000001A")
        for i in range(100)
    ]
    aggregated_df = quality_reports.preaggregate_results(
        validate(table(spark, RECORD_SCHEMA, records)), [], "record_id"
    )
    assert collect_sorted_tuples(aggregated_df, "row_id", "tax_paid") == [
        (None, 891),
        (70, 9),
    ]


def test_history_audit_reports_each_violation_type(spark):
    versions_by_key = {
        "sound": [(1, 0, 5, False), (2, 5, 99, True)],
        "no_current": [(1, 0, 99, False)],
        "many_current": [(1, 0, 5, True), (2, 5, 99, True)],
        "version_gap": [(1, 0, 5, False), (3, 5, 99, True)],
        "interval_gap": [(1, 0, 4, False), (2, 5, 99, True)],
        "overlap": [(1, 0, 6, False), (2, 5, 99, True)],
        "negative_interval": [(1, 5, 4, True)],
    }
    schema = "key string, version int, effective_start int, effective_end int, is_current boolean"
    history_df = table(
        spark,
        schema,
        [(key, *row) for key, rows in versions_by_key.items() for row in rows],
    )
    violations = collect_sorted_tuples(
        integrity.find_history_violations(history_df, "key"), "history_key", "fault"
    )
    assert violations == [
        (violation, violation)
        for violation in sorted(versions_by_key)
        if violation != "sound"
    ]


def test_referential_audit_finds_orphaned_and_unreferenced_keys(spark):
    facts_df = table(spark, "taxpayer_id int", [(1,), (2,), (2,), (3,)])
    taxpayer_rows = [(1, 7, True), (3, 7, False), (4, 8, True)]
    taxpayers_df = table(
        spark, "taxpayer_id int, geo_id int, is_current boolean", taxpayer_rows
    )
    geo_df = table(
        spark,
        "geo_id int, postal_code string, region string",
        [(7, "460001", "West"), (9, "640000", "West")],
    )
    assert collect_sorted_tuples(
        integrity.find_referential_violations(facts_df, taxpayers_df, geo_df)
    ) == [
        ("fact_without_current_taxpayer", 3, 1),
        ("fact_without_taxpayer", 2, 2),
        ("outdated_region", 7, 1),
        ("taxpayer_without_fact", 4, 1),
        ("taxpayer_without_geo", 8, 1),
        ("unused_geo", 9, 1),
    ]
