"""Reconciliation of delivered records against the warehouse.

Both reports take validated records with the ``run_ts`` and ``is_late`` columns, as returned by ``flag_late``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.functions.money import revenue_aggregates, total
from levyline.operators.star import FILING_FIELDS, filter_new_filings, with_fact_keys
from levyline.sources.scratch import materialize_if_expensive


def find_missing_late_filings(
    delivered: DataFrame, fact_history: DataFrame
) -> DataFrame:
    """Find valid filings that arrived late in every delivery and are missing from the warehouse."""
    late_filings = (
        delivered.filter("is_valid")
        .groupBy(*FILING_FIELDS)
        .agg(
            F.expr("min(record_id) AS record_id"),
            F.expr("min_by(run_no, record_id) AS run_no"),
            F.expr("count(*) AS times_dropped"),
            F.expr("every(is_late) AS always_late"),
        )
        .filter("always_late")
    )
    return filter_new_filings(with_fact_keys(late_filings), fact_history).drop(
        "always_late"
    )


def summarize_load_outcomes(delivered: DataFrame, fact_history: DataFrame) -> DataFrame:
    """Summarize each run's row counts and tax by outcome: ``late``, ``quarantined``, ``repeated`` or ``loaded``.

    Each new filing is loaded once, by the first run that accepts it. All other accepted records are
    duplicates, so their totals are derived by subtraction, which avoids ranking them.
    """
    outcome_sql = "CASE WHEN is_late THEN 'late' WHEN is_valid THEN 'repeated' ELSE 'quarantined' END"
    records = materialize_if_expensive(
        delivered.selectExpr(
            "run_no", "run_ts", *FILING_FIELDS, f"{outcome_sql} AS outcome"
        )
    )
    accepted = (
        records.filter("outcome = 'repeated'")
        .groupBy(*FILING_FIELDS)
        .agg(F.expr("min_by(run_no, run_ts) AS run_no"))
    )
    adjustments = (
        filter_new_filings(with_fact_keys(accepted), fact_history)
        .groupBy("run_no")
        .agg(*revenue_aggregates("row_count"))
        .selectExpr(
            "run_no",
            """stack(2, 'loaded', row_count, tax_payable, tax_paid,
                        'repeated', -row_count, -tax_payable, -tax_paid)
               AS (outcome, row_count, tax_payable, tax_paid)""",
        )
    )
    return (
        records.groupBy("run_no", "outcome")
        .agg(*revenue_aggregates("row_count"))
        .unionByName(adjustments)
        .groupBy("run_no", "outcome")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            total("tax_payable"),
            total("tax_paid"),
        )
        .filter("row_count > 0")
    )
