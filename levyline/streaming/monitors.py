"""Streaming jobs for data quality monitoring, filing deduplication and taxpayer change detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from levyline.functions.keys import taxpayer_key
from levyline.operators.mart import get_current_taxpayers
from levyline.operators.skew import lookup_join, prefilter_by_keys
from levyline.operators.star import FILING_FIELDS, filter_new_filings, with_fact_keys
from levyline.operators.validation import get_rule_columns
from levyline.schema import ATTRIBUTES, FACT_CONTENT
from levyline.sources.scratch import materialize, materialize_if_expensive
from levyline.sources.store import Store
from levyline.streaming.batches import foreach_batch, write_batch

RULE_COUNTS = "rule_counts"
NEW_FILINGS = "new_filings"
NOTICES = "notices"


def monitor_quality(validated_df: DataFrame, output_dir: str) -> DataStreamWriter:
    """Route records to ``records/batch=…/output=valid`` or ``=quarantine``, and update ``rule_counts`` per batch."""
    rules = get_rule_columns(validated_df)
    rule_metrics_sql = ", ".join(
        f"struct('{rule}' AS rule, count(*) AS total_rows, count_if(NOT {rule}) AS failed_rows,"
        f" min(record_id) FILTER (WHERE NOT {rule}) AS first_failed_record_id)"
        for rule in rules
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        store = Store(batch_df.sparkSession, output_dir)
        if store.is_committed(batch_label):
            return
        routed_df = batch_df.selectExpr(
            "*", "if(is_valid, 'valid', 'quarantine') AS output"
        )
        batch_counts_df = (
            write_batch(routed_df, f"{output_dir}/records", batch_label, "output")
            .groupBy("run_no")
            .agg(F.expr(f"array({rule_metrics_sql}) AS tallies"))
            .selectExpr("run_no", "inline(tallies)")
        )
        total_counts_df = (
            batch_counts_df.unionByName(
                store.read(RULE_COUNTS, batch_counts_df.schema).drop("failure_rate")
            )
            .groupBy("run_no", "rule")
            .agg(
                F.expr("sum(total_rows) AS total_rows"),
                F.expr("sum(failed_rows) AS failed_rows"),
                F.expr("min(first_failed_record_id) AS first_failed_record_id"),
                F.expr("sum(failed_rows) / sum(total_rows) AS failure_rate"),
            )
        )
        store.publish(RULE_COUNTS, total_counts_df, batch_label)

    return foreach_batch(validated_df, output_dir, process_batch)


def deduplicate_filings(
    valid_df: DataFrame, fact_history_df: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Deduplicate valid filings and append those not already in the warehouse to ``new_filings``.

    Duplicates can arrive years later, so the state never expires. This uses an aggregation because
    ``dropDuplicates`` would shuffle all duplicates of a filing to one task without partial aggregation.
    """
    first_seen_df = (
        valid_df.withColumn("_triggered", F.now())
        .groupBy(*FILING_FIELDS)
        .agg(F.expr("min(_triggered) = max(_triggered) AS is_first"))
        .filter("is_first")
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        filings_df = materialize(with_fact_keys(batch_df).selectExpr(*FACT_CONTENT))
        existing_df = prefilter_by_keys(fact_history_df, filings_df, "return_key")
        write_batch(
            filter_new_filings(filings_df, existing_df),
            f"{output_dir}/{NEW_FILINGS}",
            batch_label,
        )

    return foreach_batch(first_seen_df, output_dir, process_batch)


def notify_changes(
    valid_df: DataFrame, taxpayers_df: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Append a row to ``notices`` for each valid record whose taxpayer is new or differs from the current version."""
    current_df = materialize_if_expensive(
        get_current_taxpayers(taxpayers_df).selectExpr(
            "taxpayer_id", f"struct(version, {', '.join(ATTRIBUTES)}) AS stored"
        )
    )
    changed_attrs_sql = ", ".join(
        f"if({name} <=> stored.{name}, NULL, '{name}')" for name in ATTRIBUTES
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        batch_df = materialize_if_expensive(batch_df)
        lookup_df = prefilter_by_keys(current_df, batch_df, "taxpayer_id")
        diff_df = lookup_join(
            batch_df, lookup_df, ["taxpayer_id"], spread=["record_id"]
        ).selectExpr(
            "record_id",
            "taxpayer_id",
            "if(stored IS NULL, 'new', 'changed') AS change",
            "stored.version AS stored_version",
            f"if(stored IS NULL, NULL, concat_ws(',', {changed_attrs_sql})) AS changed_attributes",
        )
        write_batch(
            diff_df.filter("NOT (changed_attributes <=> '')"),
            f"{output_dir}/{NOTICES}",
            batch_label,
        )

    incoming_df = valid_df.withColumn("taxpayer_id", taxpayer_key())
    return foreach_batch(
        incoming_df.selectExpr("record_id", "taxpayer_id", *ATTRIBUTES),
        output_dir,
        process_batch,
    )
