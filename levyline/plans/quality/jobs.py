"""Data quality jobs that clean, validate and profile raw records."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from levyline.analytics import identities, quality
from levyline.functions.money import difference
from levyline.functions.rules import standard_rules
from levyline.operators import quality_reports, validation
from levyline.plans.shared import inputs
from levyline.plans.shared.inputs import resolve_output_folder
from levyline.schema import ATTRIBUTES, MEASURES
from levyline.session import run_in_parallel
from levyline.sources.scratch import materialize
from levyline.sources.store import Store
from levyline.sources.tables import read_table
from levyline.sources.zones import overwrite_partitions, overwrite_runs
from levyline.warehouse.tables import DOMAIN_SCORES, ROW_RESULTS, SUMMARY

_RUN_KEY = ["run_no"]
_INPUT_ORDER = ["record_id"]


def clean_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize raw column names and types. Unparseable values become null, and no records are dropped."""
    return inputs.read_cleaned_records(spark, data_dir).selectExpr(
        "record_id",
        "taxpayer_id",
        "nric",
        *ATTRIBUTES,
        "assessment_year",
        "filing_date",
        *MEASURES,
    )


def validate_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all records, write staging data and quality results partitioned by run, and return the flags."""
    folder = resolve_output_folder(spark, output_dir)
    validated = validation.validate(
        validation.stage(
            inputs.read_raw_records(spark, data_dir), _RUN_KEY, _INPUT_ORDER
        )
    )
    staged = _write_by_run(validated, folder, "staging")
    results = _write_by_run(
        quality_reports.select_row_results(staged, _RUN_KEY), folder, ROW_RESULTS
    )
    return staged.selectExpr("record_id", *results.columns, "is_valid")


def quarantine_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid records and their reports partitioned by run, and return the records with their failed rules."""
    folder = resolve_output_folder(spark, output_dir)
    failures = validation.stage_failures(
        inputs.validated_records(spark, data_dir), _RUN_KEY, _INPUT_ORDER
    )
    runs = (
        inputs.read_raw_records(spark, data_dir)
        .selectExpr("collect_set(run_no)")
        .first()[0]
    )
    quarantined = overwrite_runs(failures, f"{folder}/quarantine", runs)
    run_in_parallel(
        spark,
        lambda: overwrite_runs(
            quality_reports.count_rule_failures(quarantined, _RUN_KEY),
            f"{folder}/quarantine_breakdown",
            runs,
        ),
        lambda: overwrite_runs(
            quality_reports.sample_rule_failures(quarantined, _RUN_KEY),
            f"{folder}/quarantine_samples",
            runs,
        ),
    )
    return quarantined.withColumn(
        "failed_rules", validation.failed_rules(quarantined)
    ).selectExpr(
        "record_id",
        "run_no",
        "row_id",
        "source_file",
        "nric",
        "postal_code",
        "assessment_year",
        "filing_date",
        "failed_rules",
    )


def revalidate_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    income_tolerance: Decimal = Decimal("1.00"),
) -> DataFrame:
    """Revalidate quarantined records with a wider tolerance and move those that pass to ``released``.

    Both tables are updated in one atomic commit, so each record is always in exactly one of them.
    """
    store = Store(spark, resolve_output_folder(spark, output_dir))
    quarantined = store.publish(
        "quarantine",
        validation.filter_quarantined(inputs.validated_records(spark, data_dir)),
    )
    revalidated = validation.apply_rules(quarantined, standard_rules(income_tolerance))
    txn = store.begin("release")
    run_in_parallel(
        spark,
        lambda: txn.write("released", validation.filter_valid(revalidated)),
        lambda: txn.write("quarantine", validation.filter_quarantined(revalidated)),
    )
    txn.commit()
    return revalidated.select(
        "record_id",
        difference("annual_income - total_reliefs", "chargeable_income").alias(
            "income_gap"
        ),
        revalidated.is_valid.alias("released"),
        validation.failed_rules(revalidated).alias("still_failing"),
    )


def quality_domain_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and store each run's completeness, validity and accuracy scores."""
    scores = quality_reports.compute_domain_scores(
        inputs.validated_records(spark, data_dir), _RUN_KEY
    )
    return Store(spark, resolve_output_folder(spark, output_dir)).publish(
        DOMAIN_SCORES, scores
    )


def quarantine_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rules within each run by the number of quarantined records that do not pass them."""
    return quality_reports.count_rule_failures(
        inputs.validated_records(spark, data_dir), _RUN_KEY
    )


def quarantine_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three quarantined records per run and rule."""
    validated = inputs.validated_records(spark, data_dir)
    return _add_sample_row_ids(
        spark, data_dir, validated.withColumnRenamed("record_id", "row_id")
    )


def summary_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store one row per run with its failure counts, monetary totals, breakdown and samples."""
    aggregates = materialize(
        quality_reports.preaggregate_results(
            inputs.validated_records(spark, data_dir), _RUN_KEY, "record_id"
        )
    )
    summary = quality_reports.summary(
        aggregates, _add_sample_row_ids(spark, data_dir, aggregates), _RUN_KEY
    )
    return Store(spark, resolve_output_folder(spark, output_dir)).publish(
        SUMMARY, summary
    )


def occupation_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's pass rate by occupation."""
    return quality.compute_pass_rates(inputs.validated_records(spark, data_dir))


def rule_failure_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rules whose failure rate in a run is significantly higher than in previous runs."""
    return quality.compute_failure_trends(
        inputs.validated_records(spark, data_dir),
        read_table(spark, data_dir, "load_runs"),
    )


def file_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag source files whose failure rate is more than twice that of their run."""
    return quality.build_file_scorecard(inputs.validated_records(spark, data_dir))


def rule_failure_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rules fail together and the quarantined tax amount for each combination."""
    return quality.summarize_failure_combinations(
        inputs.validated_records(spark, data_dir)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field per run: missing, unparseable and distinct value counts, and maximum length."""
    return quality.profile_fields(inputs.read_raw_records(spark, data_dir))


def repeated_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate submissions, ignoring formatting differences."""
    return quality.find_duplicate_records(inputs.read_cleaned_records(spark, data_dir))


def quarantine_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which quarantined records were resolved by a valid resubmission and which remain unresolved."""
    return quality.find_quarantine_resolutions(
        inputs.validated_records(spark, data_dir)
    )


def suggest_missing_nric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest NRICs for records without a valid one, using address and fuzzy name matching."""
    return identities.suggest_nrics(inputs.validated_records(spark, data_dir))


def standardize_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map typos and case variants of occupations to their canonical spelling."""
    return identities.standard_occupations(inputs.read_cleaned_records(spark, data_dir))


def link_taxpayer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sender accounts that share NRICs to find split or conflated taxpayer identities."""
    return identities.group_linked_accounts(inputs.validated_records(spark, data_dir))


def _add_sample_row_ids(
    spark: SparkSession, data_dir: str, results_by_record_id: DataFrame
) -> DataFrame:
    samples = quality_reports.sample_rule_failures(results_by_record_id, _RUN_KEY)
    return quality_reports.with_row_ids(
        samples, inputs.read_raw_records(spark, data_dir), _RUN_KEY, "record_id"
    )


def _write_by_run(df: DataFrame, folder: str, name: str) -> DataFrame:
    return overwrite_partitions(df, f"{folder}/{name}", *_RUN_KEY)
