"""Assessment-year watermark: each load drops records for years below the highest year seen so far."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.functions.parsing import parse_whole_number
from levyline.operators.skew import lookup_join
from levyline.sources.scratch import materialize_if_expensive

_IS_LATE = "coalesce(assessment_year < watermark_before AND NOT allow_backfill, false)"


def get_saved_watermark(state: DataFrame) -> DataFrame:
    """Return a single-value DataFrame holding the highest watermark saved by any run, or null."""
    return state.agg(F.max("last_assessment_year"))


def drop_late(
    records: DataFrame, watermark: int | None, year_column: str = "assessment_year"
) -> DataFrame:
    """Drop raw records below the watermark. Records with an unparseable year are kept for validation."""
    if watermark is None:
        return records
    return records.filter(
        F.coalesce(parse_whole_number(year_column) >= watermark, F.lit(True))
    )


def compute_run_watermarks(
    returns: DataFrame, runs: DataFrame, state: DataFrame
) -> DataFrame:
    """Add ``watermark_before`` and ``watermark_after`` to each run.

    A dropped row is below the watermark and could not have advanced it. The watermark is therefore
    the running maximum of all delivered years, and runs need not be processed sequentially. The
    unpartitioned window processes only one row per run.
    """
    max_years = returns.groupBy("run_no").agg(
        F.expr("max(assessment_year) AS _highest")
    )
    prior_max = "max(_highest) OVER (ORDER BY run_ts, run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        runs.join(max_years, "run_no", "left")
        .withColumn(
            "watermark_before",
            F.greatest(F.expr(prior_max), get_saved_watermark(state).scalar()),
        )
        .withColumn("watermark_after", F.greatest("watermark_before", "_highest"))
        .drop("_highest")
    )


def flag_late(returns: DataFrame, runs: DataFrame, state: DataFrame) -> DataFrame:
    """Filter cleaned returns to the given runs and add ``run_ts`` and ``is_late``."""
    watermarks = materialize_if_expensive(compute_run_watermarks(returns, runs, state))
    matched = lookup_join(returns, watermarks, ["run_no"], ["record_id"]).filter(
        "run_ts IS NOT NULL"
    )
    return matched.selectExpr(*returns.columns, "run_ts", f"{_IS_LATE} AS is_late")


def build_watermark_report(
    validated: DataFrame, runs: DataFrame, state: DataFrame
) -> DataFrame:
    """Report each run's kept and late row counts, and the watermark before and after it.

    A ``highest_valid_year`` below ``watermark_after`` indicates that a mistyped year advanced the watermark.
    """
    year_counts = materialize_if_expensive(
        validated.groupBy("run_no", "assessment_year").agg(
            F.expr("count(*) AS records"), F.expr("bool_or(is_valid) AS any_valid")
        )
    )
    return (
        compute_run_watermarks(year_counts, runs, state)
        .join(year_counts, "run_no", "left")
        .selectExpr("*", f"{_IS_LATE} AS is_late")
        .groupBy("run_no", "run_ts", "watermark_before", "watermark_after")
        .agg(
            F.expr("coalesce(sum(records) FILTER (WHERE NOT is_late), 0) AS kept_rows"),
            F.expr("coalesce(sum(records) FILTER (WHERE is_late), 0) AS late_rows"),
            F.expr(
                "max(assessment_year) FILTER (WHERE any_valid AND NOT is_late) AS highest_valid_year"
            ),
        )
    )
