"""Reports on tax assessed and collected, by period, geography and income."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.functions.geography import region
from levyline.functions.money import difference, ratio, revenue_aggregates, total
from levyline.functions.times import utc_month
from levyline.operators.skew import latest, top_n_per_key
from levyline.operators.windows import sum_all, sum_before, with_window
from levyline.schema import MONEY_TOTAL_TYPE
from levyline.sources.scratch import materialize_if_expensive


def by_year(returns: DataFrame) -> DataFrame:
    """Aggregate revenue by assessment year, with year-over-year growth in tax paid."""
    # The unpartitioned window is safe: its input has only one row per year.
    previous_year_window = (
        "ORDER BY bigint(assessment_year) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    return (
        returns.groupBy("assessment_year")
        .agg(*revenue_aggregates())
        .withColumn("_before", F.expr(f"sum(tax_paid) OVER ({previous_year_window})"))
        .withColumn("paid_growth", ratio("tax_paid - _before", "_before"))
        .drop("_before")
    )


def aggregate_by_day(returns: DataFrame) -> DataFrame:
    """Aggregate revenue by filing date, with running and rolling seven-day totals per assessment year."""
    running_window = "PARTITION BY assessment_year ORDER BY unix_date(filing_date)"
    return (
        returns.groupBy("assessment_year", "filing_date")
        .agg(*revenue_aggregates())
        .selectExpr(
            "*",
            f"sum(return_count) OVER ({running_window}) AS returns_to_date",
            f"CAST(sum(tax_paid) OVER ({running_window}) AS {MONEY_TOTAL_TYPE}) AS paid_to_date",
            f"CAST(sum(tax_paid) OVER ({running_window} RANGE 6 PRECEDING) AS {MONEY_TOTAL_TYPE}) AS paid_last_7_days",
        )
    )


def aggregate_by_geography(mart: DataFrame) -> DataFrame:
    """Roll up revenue by postal code, by region and overall, with each row's share of total tax paid."""
    postal_totals = materialize_if_expensive(
        mart.groupBy("region", "postal_code").agg(*revenue_aggregates())
    )
    subtotal_exprs = [
        F.expr("coalesce(sum(return_count), 0) AS return_count"),
        total("tax_payable"),
        total("tax_paid"),
    ]
    region_totals = postal_totals.groupBy("region").agg(*subtotal_exprs)
    grand_total = postal_totals.agg(*subtotal_exprs)
    return (
        postal_totals.selectExpr("'postal_code' AS level", "*")
        .unionByName(
            region_totals.selectExpr("'region' AS level", "*"), allowMissingColumns=True
        )
        .unionByName(
            grand_total.selectExpr("'total' AS level", "*"), allowMissingColumns=True
        )
        .withColumn("_all_paid", grand_total.select("tax_paid").scalar())
        .withColumn("paid_share", ratio("tax_paid", "_all_paid"))
        .drop("_all_paid")
    )


def aggregate_by_region_and_year(valid: DataFrame) -> DataFrame:
    """Aggregate valid records by region and year, using each taxpayer's latest filing for the year."""
    latest_filings = latest(
        valid, ["nric", "assessment_year"], "filing_date", "record_id"
    )
    return latest_filings.groupBy(region().alias("region"), "assessment_year").agg(
        *revenue_aggregates()
    )


def aggregate_by_region_change(revised_geo: DataFrame, mart: DataFrame) -> DataFrame:
    """Aggregate postal code counts and revenue for each pair of old and new regions."""
    return (
        revised_geo.selectExpr("geo_id", "old_region", "region AS new_region")
        .join(mart.groupBy("geo_id").agg(*revenue_aggregates()), "geo_id", "left")
        .groupBy("old_region", "new_region")
        .agg(
            F.expr("count(*) AS postal_codes"),
            F.expr("coalesce(sum(return_count), 0) AS return_count"),
            total("tax_payable"),
            total("tax_paid"),
        )
    )


def get_top_arrears(mart: DataFrame, limit: int = 10) -> DataFrame:
    """Return the taxpayers with the largest arrears in each region, net of overpayments in other years."""
    balances = (
        mart.filter("tax_payable IS NOT NULL AND tax_paid IS NOT NULL")
        .groupBy("taxpayer_id", "nric", "region")
        .agg(
            F.expr("count(*) AS return_count"),
            total("tax_payable - tax_paid", "arrears"),
        )
    )
    ranked = top_n_per_key(
        balances.filter("arrears > 0"),
        ["region"],
        "arrears DESC, taxpayer_id",
        limit,
        "position",
    )
    return ranked.selectExpr(
        "region", "position", "taxpayer_id", "nric", "return_count", "arrears"
    )


def aggregate_by_income_decile(returns: DataFrame) -> DataFrame:
    """Aggregate income and tax by year and exact income decile. Equal incomes fall in the same decile."""
    income_totals = returns.groupBy("assessment_year", "annual_income").agg(
        F.expr("count(*) AS returns"),
        total("annual_income", "income"),
        total("tax_payable"),
    )
    cumulative_counts = with_window(
        materialize_if_expensive(income_totals),
        ["assessment_year"],
        ["annual_income"],
        below=sum_before("returns"),
        in_year=sum_all("returns"),
    )
    return (
        cumulative_counts.groupBy(
            "assessment_year", F.expr("int(1 + 10 * below div in_year) AS decile")
        )
        .agg(
            F.expr("sum(returns) AS return_count"),
            F.expr("min(annual_income) AS min_income"),
            F.expr("max(annual_income) AS max_income"),
            total("income", "annual_income"),
            total("tax_payable"),
        )
        .withColumns(
            {
                "effective_rate": ratio("tax_payable", "annual_income"),
                "tax_share": ratio(
                    "tax_payable",
                    "sum(tax_payable) OVER (PARTITION BY assessment_year)",
                ),
            }
        )
    )


def compute_month_end_balances(fact_history: DataFrame) -> DataFrame:
    """Compute tax assessed, paid and outstanding at the end of each UTC month, per assessment year.

    Each version contributes a positive delta in its start month and a negative delta in its end month.
    Balances are running sums of these deltas, which avoids exploding each version into one row per month.
    """
    intervals = fact_history.withColumns(
        {"_opens": utc_month("effective_start"), "_closes": utc_month("effective_end")}
    )
    monthly_deltas = (
        intervals.filter("_opens < _closes")
        .selectExpr("*", "stack(2, _opens, 1, _closes, -1) AS (month, sign)")
        .groupBy("assessment_year", "month")
        .agg(
            F.expr("sum(sign) AS return_count"),
            total("sign * tax_payable", "tax_payable"),
            total("sign * tax_paid", "tax_paid"),
        )
    )
    last_month = fact_history.agg(utc_month("max(effective_start)")).scalar()
    running_window = "PARTITION BY assessment_year ORDER BY month"
    balances = (
        monthly_deltas.withColumn("_last", last_month)
        .filter("month <= _last")
        .selectExpr(
            "month",
            f"coalesce(add_months(lead(month) OVER ({running_window}), -1), _last) AS unchanged_until",
            "assessment_year",
            f"sum(return_count) OVER ({running_window}) AS return_count",
            f"CAST(sum(tax_payable) OVER ({running_window}) AS {MONEY_TOTAL_TYPE}) AS tax_payable",
            f"CAST(sum(tax_paid) OVER ({running_window}) AS {MONEY_TOTAL_TYPE}) AS tax_paid",
        )
    )
    months_to_fill_sql = "12 * (year(unchanged_until) - year(month)) + month(unchanged_until) - month(month)"
    return (
        balances.filter("return_count > 0")
        .selectExpr("*", f"explode(sequence(0, {months_to_fill_sql})) AS _later")
        .selectExpr(
            "last_day(add_months(month, _later)) AS month_end",
            "assessment_year",
            "return_count",
            "tax_payable",
            "tax_paid",
        )
        .withColumn("outstanding", difference("tax_payable", "tax_paid"))
    )
