"""Data quality reports: validation failures, field profiles, duplicates and quarantine resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.functions.money import ratio, total
from levyline.functions.parsing import array_sql, is_null_token_sql
from levyline.operators.conform import clean
from levyline.operators.skew import lookup_join
from levyline.operators.validation import filter_quarantined, get_rule_columns
from levyline.operators.windows import next_value, with_window
from levyline.schema import FIELDS
from levyline.sources.scratch import materialize_if_expensive

_RATE_NAMES = {
    "rule_nric_format": "nric_rate",
    "rule_postal_code": "postal_rate",
    "rule_filing_date_after_assessment": "filing_date_rate",
    "rule_chargeable_income": "income_rate",
    "rule_cpf_residency": "cpf_rate",
    "is_valid": "valid_rate",
}


def compute_pass_rates(
    validated: DataFrame, group_col: str = "occupation"
) -> DataFrame:
    """Compute the overall and per-rule pass rates for each group. Null results count as passes."""
    rate_exprs = [
        F.expr(
            f"count_if({flag} IS NOT FALSE) / count(*) AS {_RATE_NAMES.get(flag, flag + '_rate')}"
        )
        for flag in [*get_rule_columns(validated), "is_valid"]
    ]
    return validated.groupBy(group_col).agg(
        F.expr("count(*) AS total_rows"), *rate_exprs
    )


def compute_failure_trends(
    validated: DataFrame, runs: DataFrame, z_threshold: float = 3.0
) -> DataFrame:
    """Compare each rule's failure rate per run with its rate over all earlier runs.

    ``z_score`` comes from a two-proportion z-test, so a small run needs a larger increase to trigger an ``alarm``.
    """
    failure_counts_sql = ", ".join(
        f"struct('{rule}' AS rule, count_if(NOT {rule}) AS failed)"
        for rule in get_rule_columns(validated)
    )
    running_window = "OVER (PARTITION BY rule ORDER BY run_ts, run_no)"
    variance_sql = "pooled_rate * (1 - pooled_rate) * (1 / total_rows + try_divide(1, earlier_rows))"
    return (
        validated.groupBy("run_no")
        .agg(
            F.expr("count(*) AS total_rows"),
            F.expr(f"array({failure_counts_sql}) AS counts"),
        )
        .join(runs, "run_no")
        .selectExpr("*", "inline(counts)")
        .selectExpr(
            "*",
            "failed / total_rows AS failure_rate",
            f"sum(total_rows) {running_window} - total_rows AS earlier_rows",
            f"sum(failed) {running_window} - failed AS earlier_failed",
            f"sum(failed) {running_window} / sum(total_rows) {running_window} AS pooled_rate",
        )
        .withColumn("earlier_rate", ratio("earlier_failed", "earlier_rows"))
        .withColumn(
            "z_score", ratio("failure_rate - earlier_rate", f"sqrt({variance_sql})")
        )
        .withColumn("alarm", F.expr(f"coalesce(z_score > {z_threshold}, false)"))
        .select(
            "run_no",
            "rule",
            "total_rows",
            "failure_rate",
            "earlier_rate",
            "z_score",
            "alarm",
        )
    )


def build_file_scorecard(validated: DataFrame, max_rate_ratio: int = 2) -> DataFrame:
    """Report each file's failure rate and worst rule, flagging rates above ``max_rate_ratio`` times the run's."""
    rules = get_rule_columns(validated)
    file_stats = materialize_if_expensive(
        validated.groupBy("run_no", "source_file").agg(
            F.expr("count(*) AS total_rows"),
            F.expr("count_if(NOT is_valid) AS quarantined_rows"),
            F.expr(
                f"array({', '.join(f'count_if(NOT {rule})' for rule in rules)}) AS failures"
            ),
        )
    )
    run_stats = file_stats.groupBy("run_no").agg(
        F.expr("sum(total_rows) AS run_rows"),
        F.expr("sum(quarantined_rows) AS run_quarantined"),
    )
    rule_names_sql = ", ".join(f"'{rule}'" for rule in rules)
    return lookup_join(
        file_stats, run_stats, ["run_no"], spread=["source_file"]
    ).selectExpr(
        "run_no",
        "source_file",
        "total_rows",
        "quarantined_rows",
        "quarantined_rows / total_rows AS failure_rate",
        "run_quarantined / run_rows AS run_failure_rate",
        "CAST(quarantined_rows AS decimal(18)) * run_rows"
        f" > CAST({max_rate_ratio} * run_quarantined AS decimal(18)) * total_rows AS flagged",
        f"elt(int(array_position(failures, nullif(array_max(failures), 0))), {rule_names_sql}) AS worst_rule",
    )


def summarize_failure_combinations(validated: DataFrame) -> DataFrame:
    """Summarize quarantined rows and their tax payable by combination of rule results."""
    rules = get_rule_columns(validated)
    # The unpartitioned window is safe: five rules produce only a few dozen combinations.
    return (
        filter_quarantined(validated)
        .groupBy(*rules)
        .agg(F.expr("count(*) AS row_count"), total("tax_payable"))
        .selectExpr(
            *rules,
            "row_count",
            "row_count / sum(row_count) OVER () AS share",
            "tax_payable",
        )
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Profile each raw field per run: missing, unparseable and distinct value counts, and maximum length."""
    cleaned_with_raw = clean(
        records.selectExpr(
            "run_no", *FIELDS, *(f"{name} AS _raw_{name}" for name in FIELDS)
        )
    )
    stack_args = ", ".join(
        f"{index}, _raw_{name}, string({name})" for index, name in enumerate(FIELDS)
    )
    value_counts = (
        cleaned_with_raw.selectExpr(
            "run_no", f"stack({len(FIELDS)}, {stack_args}) AS (field_no, raw, value)"
        )
        .groupBy("run_no", "field_no", "value")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                f"count_if(value IS NULL AND NOT {is_null_token_sql('raw')}) AS unreadable"
            ),
            F.expr("max(length(raw)) AS max_length"),
        )
    )
    return value_counts.groupBy(
        "run_no", F.expr(f"{array_sql(FIELDS)}[field_no] AS field")
    ).agg(
        F.expr("sum(n) AS total_rows"),
        F.expr("sum(if(value IS NULL, n - unreadable, 0)) AS missing_values"),
        F.expr("sum(unreadable) AS unreadable_values"),
        F.expr("count(value) AS distinct_values"),
        F.expr("max(max_length) AS max_length"),
    )


def find_duplicate_records(returns: DataFrame) -> DataFrame:
    """Find exact duplicates among cleaned records, counting the copies, runs and files in each group."""
    # Group by a hash of the record to avoid shuffling all eighteen fields.
    digest_sql = f"unhex(sha2(to_json(struct({', '.join(FIELDS)})), 256)) AS digest"
    record_keys = ["digest", "nric", "assessment_year"]
    return (
        returns.selectExpr("*", digest_sql)
        .groupBy(*record_keys, "run_no", "source_file")
        .agg(
            F.expr("min(record_id) AS first"),
            F.expr("max(record_id) AS last"),
            F.expr("count(*) AS n"),
        )
        .groupBy(*record_keys)
        .agg(
            F.expr("min(first) AS first_record_id"),
            F.expr("max(last) AS last_record_id"),
            F.expr("sum(n) AS copies"),
            F.expr("count(DISTINCT run_no) AS runs"),
            F.expr("count(*) AS files"),
        )
        .filter("copies > 1")
        .selectExpr(
            "first_record_id",
            "last_record_id",
            "nric",
            "assessment_year",
            "copies",
            "runs",
            "files",
        )
    )


def find_quarantine_resolutions(validated: DataFrame) -> DataFrame:
    """Match each quarantined record to the next valid record for the same account and year."""
    has_keys_sql = "taxpayer_id IS NOT NULL AND assessment_year IS NOT NULL"
    records = materialize_if_expensive(
        validated.selectExpr(
            "taxpayer_id", "assessment_year", "record_id", "run_no", "is_valid"
        )
    )
    with_next_valid = with_window(
        records,
        ["taxpayer_id", "assessment_year"],
        ["record_id"],
        fix=next_value(
            f"if(is_valid AND {has_keys_sql}, struct(record_id, run_no), NULL)"
        ),
    )
    return filter_quarantined(with_next_valid).selectExpr(
        "record_id",
        "run_no",
        f"CASE WHEN fix IS NOT NULL THEN 'resolved' WHEN {has_keys_sql} THEN 'open' ELSE 'untraceable' END AS status",
        "fix.record_id AS resolved_record_id",
        "fix.run_no AS resolved_run_no",
    )
