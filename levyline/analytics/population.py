"""Taxpayer population reports: demographics, compliance, income growth, retention and audit samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.functions.keys import hash_key
from levyline.functions.money import ratio, revenue_aggregates, total
from levyline.operators.skew import latest
from levyline.operators.windows import row_number, sum_all, with_window
from levyline.sources.scratch import materialize_if_expensive

DEMOGRAPHICS = ("full_name", "filing_status", "residential_status", "occupation")
_AVERAGED_COLUMNS = ("annual_income", "chargeable_income", "tax_payable", "tax_paid")
# Applied after deduplicating to one row per taxpayer and year, so each window partition is small.
_TAXPAYER_YEAR_WINDOW = "PARTITION BY taxpayer_id ORDER BY assessment_year"


def compute_demographic_averages(
    mart: DataFrame, attributes: Sequence[str] = DEMOGRAPHICS
) -> DataFrame:
    """Compute average income and tax for every value of each attribute in a single aggregation."""
    stack_args = ", ".join(f"'{name}', string({name})" for name in attributes)
    return (
        mart.selectExpr(
            f"stack({len(attributes)}, {stack_args}) AS (attribute, value)",
            *_AVERAGED_COLUMNS,
        )
        .groupBy("attribute", "value")
        .agg(
            F.expr("count(*) AS return_count"),
            *(
                ratio(f"sum({name})", f"count({name})").alias(f"avg_{name}")
                for name in _AVERAGED_COLUMNS
            ),
        )
    )


def compute_compliance(mart: DataFrame, group_col: str = "occupation") -> DataFrame:
    """Compute each group's ratio of tax paid to tax payable, underpaid return count and shortfall."""
    return (
        mart.groupBy(group_col)
        .agg(
            *revenue_aggregates(),
            F.expr("count_if(tax_paid < tax_payable) AS underpaid_returns"),
            total("if(tax_paid < tax_payable, tax_payable - tax_paid, 0)", "shortfall"),
        )
        .withColumn("compliance_ratio", ratio("tax_paid", "tax_payable"))
        .selectExpr(
            group_col,
            "return_count",
            "tax_payable",
            "tax_paid",
            "compliance_ratio",
            "underpaid_returns",
            "shortfall",
        )
    )


def compute_income_growth(mart: DataFrame) -> DataFrame:
    """Compute the exact median of per-taxpayer year-over-year income growth, by year and occupation."""
    yearly_returns = latest(
        mart, ["taxpayer_id", "assessment_year"], "version", "return_key"
    )
    growth_rates = (
        yearly_returns.selectExpr(
            "*",
            f"lag(struct(assessment_year, annual_income)) OVER ({_TAXPAYER_YEAR_WINDOW}) AS old",
        )
        .filter("old.assessment_year + 1 = assessment_year AND old.annual_income > 0")
        .withColumn(
            "growth", ratio("annual_income - old.annual_income", "old.annual_income")
        )
        .withColumn("halved", F.expr("2 * annual_income <= old.annual_income"))
        .select("assessment_year", "occupation", "taxpayer_id", "growth", "halved")
    )
    group_cols = ["assessment_year", "occupation"]
    ranked = with_window(
        materialize_if_expensive(growth_rates),
        group_cols,
        ["growth", "taxpayer_id"],
        place=row_number(),
        n=sum_all("1"),
    )
    return ranked.groupBy(*group_cols).agg(
        F.expr("count(*) AS taxpayers"),
        F.expr(
            "avg(growth) FILTER (WHERE 2 * place BETWEEN n AND n + 2) AS median_growth"
        ),
        F.expr("count_if(halved) AS halved"),
    )


def retention(filings: DataFrame) -> DataFrame:
    """Compute yearly retention and counts of active, returning and lapsing filers by first-filing cohort."""
    filing_years = (
        filings.select("taxpayer_id", "assessment_year")
        .distinct()
        .selectExpr(
            f"first(assessment_year) OVER ({_TAXPAYER_YEAR_WINDOW}) AS cohort_year",
            "assessment_year",
            f"lag(assessment_year) OVER ({_TAXPAYER_YEAR_WINDOW}) AS earlier",
            f"lead(assessment_year) OVER ({_TAXPAYER_YEAR_WINDOW}) AS later",
        )
    )
    return (
        filing_years.groupBy("cohort_year", "assessment_year")
        .agg(
            F.expr("count(*) AS filers"),
            F.expr("count_if(earlier + 1 < assessment_year) AS returned"),
            F.expr("count_if(later IS NULL OR later - 1 > assessment_year) AS lapsing"),
        )
        .withColumn(
            "retention", ratio("filers", "max(filers) OVER (PARTITION BY cohort_year)")
        )
        .selectExpr(
            "cohort_year",
            "assessment_year",
            "filers",
            "retention",
            "returned",
            "lapsing",
        )
    )


def sample_for_audit(mart: DataFrame, sampling_interval: int = 50) -> DataFrame:
    """Draw a sample of returns stratified by region and year, with sampling weights.

    Takes one in ``sampling_interval`` per stratum, rounded up. Ordering by a key and version hash is deterministic.
    """
    strata_cols = ["region", "assessment_year"]
    hashed = mart.selectExpr("return_key", "version", *strata_cols).withColumn(
        "lot", hash_key("concat('AUDIT:', return_key, ':', version)")
    )
    ranked = with_window(
        materialize_if_expensive(hashed),
        strata_cols,
        ["lot", "return_key", "version"],
        draw=row_number(),
        stratum_size=sum_all("1"),
    )
    sample_size_sql = (
        f"(stratum_size + {sampling_interval - 1}) div {sampling_interval}"
    )
    return (
        ranked.filter(f"draw <= {sample_size_sql}")
        .selectExpr("return_key", "version", *strata_cols, "stratum_size")
        .withColumn("weight", ratio("stratum_size", sample_size_sql))
    )
