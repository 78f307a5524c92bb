"""Data quality reports for a load.

Each report takes staged rows and ``batch_key``, the columns that identify a batch. If no columns are given,
all rows form one batch, and the scores and summary still return rows even if that batch is empty.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.functions import money
from levyline.operators.skew import top_n_per_key
from levyline.operators.validation import (
    get_domain_columns,
    filter_quarantined,
    get_rule_columns,
)
from levyline.sources.scratch import materialize

SAMPLE_SIZE = 3
SAMPLE_FIELDS = ("rule", "sample_row_id", "nric", "postal_code", "filing_date")
_WEIGHT_COLUMN = "_records"
_SMALL_ROW_COUNT = 1_000_000

# Names used in the summary: abbreviated rule names for failure counts, and aliases for monetary totals.
_SHORT_RULE_NAMES = {
    "rule_nric_format": "nric",
    "rule_postal_code": "postal",
    "rule_filing_date_after_assessment": "filing_date",
}
_TOTAL_COLUMNS = {
    "annual_income": "annual_income_total",
    "total_reliefs": "reliefs_total",
    "chargeable_income": "chargeable_income_total",
    "tax_payable": "tax_payable_total",
    "tax_paid": "tax_paid_total",
}


def select_row_results(staged: DataFrame, batch_key: Sequence[str] = ()) -> DataFrame:
    """Select each row's id and its rule and domain flags, excluding personal data."""
    return staged.selectExpr(
        *batch_key,
        "row_id",
        *get_rule_columns(staged),
        *get_domain_columns(staged).values(),
    )


def compute_domain_scores(
    validated: DataFrame, batch_key: Sequence[str] = ()
) -> DataFrame:
    """Compute the number and percentage of rows that pass each quality domain."""
    pass_counts_sql = ", ".join(
        f"struct('{domain}' AS domain, count_if({flag}) AS passing_rows)"
        for domain, flag in get_domain_columns(validated).items()
    )
    return (
        validated.groupBy(*batch_key)
        .agg(
            F.expr(f"array({pass_counts_sql}) AS domains"),
            F.expr("count(*) AS total_rows"),
        )
        .selectExpr(*batch_key, "inline(domains)", "total_rows")
        .withColumn("score_pct", money.percent("passing_rows", "total_rows"))
    )


def count_rule_failures(
    validated: DataFrame, batch_key: Sequence[str] = ()
) -> DataFrame:
    """Count the quarantined rows that do not pass each rule. The highest count has ``position`` 1."""
    counts = validated.groupBy(*batch_key).agg(
        F.expr(f"{_breakdown_sql(validated)} AS breakdown")
    )
    ranked = counts.selectExpr(*batch_key, "posexplode(breakdown) AS (place, entry)")
    return ranked.selectExpr(*batch_key, "entry.*", "place + 1 AS position")


def sample_rule_failures(
    staged: DataFrame, batch_key: Sequence[str] = (), sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the first ``sample_size`` quarantined rows that do not pass each rule."""
    failed_rules_sql = ", ".join(
        f"if({rule}, NULL, '{rule}')" for rule in get_rule_columns(staged)
    )
    failures = filter_quarantined(staged).selectExpr(
        *batch_key,
        f"explode(array({failed_rules_sql})) AS rule",
        "row_id AS sample_row_id",
        "nric",
        "postal_code",
        "filing_date",
    )
    samples = top_n_per_key(
        failures.filter("rule IS NOT NULL"),
        [*batch_key, "rule"],
        "sample_row_id",
        sample_size,
        "_rank",
    )
    return samples.drop("_rank").withColumn(
        "filing_date", F.expr("concat(filing_date, 'T00:00:00')")
    )


def preaggregate_results(
    validated: DataFrame, batch_key: Sequence[str], order_column: str
) -> DataFrame:
    """Pre-aggregate records that have no ``row_id`` for ``summary`` and ``sample_rule_failures`` in one pass.

    Valid rows are reduced to counts and sums before the shuffle. Invalid rows are kept individually,
    with the unique ``order_column`` as their ``row_id``.
    """
    sample_fields_sql = ", ".join([f"{order_column} AS row_id", *SAMPLE_FIELDS[2:]])
    failure_details = F.expr(
        f"if(is_valid, NULL, struct({sample_fields_sql})) AS failing"
    )
    return (
        validated.groupBy(
            *batch_key, *get_rule_columns(validated), "is_valid", failure_details
        )
        .agg(F.expr(f"count(*) AS {_WEIGHT_COLUMN}"), *map(money.total, _TOTAL_COLUMNS))
        .select("*", "failing.*")
        .drop("failing")
    )


def with_row_ids(
    samples: DataFrame, records: DataFrame, batch_key: Sequence[str], order_column: str
) -> DataFrame:
    """Convert sample ids from ``order_column`` values to row numbers by counting the records up to each sample."""
    samples = materialize(samples)
    sample_ids = samples.select(*batch_key, "sample_row_id").distinct()
    # Each batch has only a few samples, so broadcast them unless the number of batches is very large.
    joined = records.select(*batch_key, order_column).join(
        F.broadcast(sample_ids) if samples.count() <= _SMALL_ROW_COUNT else sample_ids,
        [*batch_key],
    )
    counts = (
        joined.filter(f"{order_column} <= sample_row_id")
        .groupBy(*batch_key, "sample_row_id")
        .count()
    )
    numbered = samples.join(counts, [*batch_key, "sample_row_id"]).withColumn(
        "sample_row_id", F.col("count")
    )
    return numbered.select(*samples.columns)


def summary(
    staged: DataFrame, samples: DataFrame, batch_key: Sequence[str] = ()
) -> DataFrame:
    """Summarize raw or pre-aggregated rows per batch as counts, totals, and a nested breakdown and samples."""
    rules = get_rule_columns(staged)
    failure_counts = [
        F.expr(
            f"{_count_sql(staged, f'{rule} IS NOT TRUE')} AS invalid_{_shorten_rule_name(rule)}_count"
        )
        for rule in rules
    ]
    totals = staged.groupBy(*batch_key).agg(
        F.expr(f"{_count_sql(staged, 'true')} AS total_rows"),
        *failure_counts,
        *(money.total(amount, name) for amount, name in _TOTAL_COLUMNS.items()),
        F.expr(f"{_breakdown_sql(staged)} AS quarantine_breakdown"),
    )
    sortable_sample = F.struct(
        F.array_position(F.lit(rules), F.col("rule")),
        F.struct(*SAMPLE_FIELDS).alias("sample"),
    )
    sample_arrays = samples.groupBy(*batch_key).agg(
        F.sort_array(F.collect_list(sortable_sample))["sample"].alias(
            "quarantine_samples"
        )
    )
    if not batch_key:
        return totals.withColumn("quarantine_samples", sample_arrays.scalar())
    return totals.join(sample_arrays, list(batch_key), "left").withColumn(
        "quarantine_samples", F.expr("coalesce(quarantine_samples, array())")
    )


def _shorten_rule_name(rule: str) -> str:
    return _SHORT_RULE_NAMES.get(rule, rule.removeprefix("rule_"))


def _count_sql(df: DataFrame, condition: str) -> str:
    """Return aggregate SQL that counts matching records, weighting pre-aggregated rows by their record count."""
    return (
        f"sum(if({condition}, {_WEIGHT_COLUMN}, 0))"
        if _WEIGHT_COLUMN in df.columns
        else f"count_if({condition})"
    )


def _breakdown_sql(validated: DataFrame) -> str:
    """Return aggregate SQL for an array of failure counts per rule, largest first; empty if nothing is quarantined."""
    counts_sql = ", ".join(
        f"struct(-{_count_sql(validated, f'NOT is_valid AND {rule} IS NOT TRUE')} AS minus, '{rule}' AS rule)"
        for rule in get_rule_columns(validated)
    )
    entry_sql = "named_struct('rule', c.rule, 'invalid_count', -c.minus)"
    return f"if(bool_or(NOT is_valid), transform(sort_array(array({counts_sql})), c -> {entry_sql}), array())"
