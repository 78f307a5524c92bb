"""Tables maintained incrementally from a stream of valid returns that may arrive out of order.

Returns can be filed or amended years late, and mistyped dates can lie in the future. Those dates would advance
an event-time watermark and cause late returns to be dropped, so none of these jobs sets one. Each job keeps
its table in a ``Store`` in its folder, and a batch rewrites only the partitions containing updated keys.
``min_buckets`` is the initial bucket count, which increases as the table grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from levyline.functions.geography import region
from levyline.functions.keys import return_key
from levyline.functions.money import revenue_aggregates, total
from levyline.operators.skew import latest, prefilter_by_keys
from levyline.session import run_in_parallel
from levyline.sources.partitions import (
    DEFAULT_BUCKETS,
    PartitionedTable,
    choose_bucket_count,
)
from levyline.sources.scratch import materialize_if_expensive
from levyline.sources.store import Transaction, Store
from levyline.streaming.batches import foreach_batch, foreach_change

CURRENT_RETURNS = "current_returns"
WEEKLY_COLLECTIONS = "weekly_collections"
REVENUE_TOTALS = "revenue_totals"
SESSIONS = "sessions"
_STORED_FILINGS = "stored_filings"
_STREAMED_FILINGS = "streamed_filings"

SESSION_GAP_DAYS = 30


def track_current_returns(
    valid_df: DataFrame, folder: str, min_buckets: int = DEFAULT_BUCKETS
) -> DataStreamWriter:
    """Maintain ``current_returns``: each taxpayer's latest filing per year, regardless of arrival order."""

    def upsert_returns(updates_df: DataFrame, txn: Transaction) -> None:
        key_columns = ["nric", "assessment_year"]
        num_buckets = choose_bucket_count(txn, CURRENT_RETURNS, min_buckets)
        PartitionedTable(
            txn,
            CURRENT_RETURNS,
            key_columns,
            updates_df.limit(0),
            num_buckets,
            by_year=True,
        ).upsert(updates_df)

    return foreach_change(_aggregate_latest_filings(valid_df), folder, upsert_returns)


def track_weekly_collections(valid_df: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain ``weekly_collections``: filing counts and declared tax per filing week (starting Monday) and region."""
    weekly_groups = valid_df.groupBy(
        F.expr("trunc(filing_date, 'week') AS week_start"), region().alias("region")
    )

    def upsert_collections(updates_df: DataFrame, txn: Transaction) -> None:
        unchanged_df = txn.read(WEEKLY_COLLECTIONS, updates_df.schema).join(
            updates_df, ["week_start", "region"], "left_anti"
        )
        txn.write(WEEKLY_COLLECTIONS, updates_df.unionByName(unchanged_df))

    return foreach_change(
        weekly_groups.agg(*revenue_aggregates("filings")), folder, upsert_collections
    )


def track_revenue_totals(
    valid_df: DataFrame,
    fact_history_df: DataFrame,
    folder: str,
    min_buckets: int = DEFAULT_BUCKETS,
) -> DataStreamWriter:
    """Maintain yearly ``revenue_totals`` from a warehouse baseline, counting one filing per return.

    Each batch adds the superseding filings and retracts those they replace, so the totals are
    updated incrementally without re-aggregating the warehouse.
    """
    columns = (
        "return_key",
        "assessment_year",
        "filing_date",
        "tax_payable",
        "tax_paid",
    )

    def update_totals(updates_df: DataFrame, txn: Transaction) -> None:
        if _STORED_FILINGS not in txn.tables:
            latest_df = latest(
                fact_history_df, ["return_key"], "filing_date", "version"
            )
            baseline_df = txn.write(
                _STORED_FILINGS, latest_df.selectExpr(*columns, "0 AS streamed")
            )
            totals_df = _to_signed_totals(baseline_df, 1)
        else:
            baseline_df = txn.read(_STORED_FILINGS)
            totals_df = txn.read(REVENUE_TOTALS)
        num_buckets = choose_bucket_count(txn, _STREAMED_FILINGS, min_buckets)
        streamed_table = PartitionedTable(
            txn,
            _STREAMED_FILINGS,
            ["return_key"],
            baseline_df.limit(0),
            num_buckets,
            by_year=True,
        )
        incoming_df = updates_df.withColumn("return_key", return_key()).selectExpr(
            *columns, "1 AS streamed"
        )
        superseding_df = materialize_if_expensive(
            _find_superseding_filings(
                incoming_df,
                baseline_df,
                streamed_table.read(streamed_table.touched_by(incoming_df)),
            )
        )
        replaced_df = superseding_df.filter("replaced IS NOT NULL").select("replaced.*")
        updated_totals_df = (
            totals_df.union(_to_signed_totals(superseding_df, 1))
            .union(_to_signed_totals(replaced_df, -1))
            .groupBy("assessment_year")
            .agg(
                F.expr("sum(return_count) AS return_count"),
                F.expr("sum(streamed_returns) AS streamed_returns"),
                total("tax_payable"),
                total("tax_paid"),
            )
        )
        run_in_parallel(
            txn.spark,
            lambda: txn.write(
                REVENUE_TOTALS, updated_totals_df.filter("return_count > 0")
            ),
            lambda: streamed_table.upsert(superseding_df.drop("replaced")),
        )

    return foreach_change(_aggregate_latest_filings(valid_df), folder, update_totals)


def track_sessions(
    valid_df: DataFrame,
    folder: str,
    gap_days: int = SESSION_GAP_DAYS,
    min_buckets: int = DEFAULT_BUCKETS,
) -> DataStreamWriter:
    """Maintain ``sessions``: each national id's filings, sessionized with a maximum gap of ``gap_days``.

    The table is the only state. Each batch is aggregated to one row per id and day, then merged with the
    existing sessions for those ids, so a late filing can bridge two sessions.
    """

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        store = Store(batch_df.sparkSession, folder)
        if store.is_committed(label):
            return
        daily_df = materialize_if_expensive(_merge_spans(batch_df, "day"))
        txn = store.begin(label)
        num_buckets = choose_bucket_count(txn, SESSIONS, min_buckets)
        sessions_table = PartitionedTable(
            txn, SESSIONS, ["nric"], daily_df.limit(0), num_buckets
        )
        sessions_table.merge(
            daily_df,
            lambda existing_df: _sessionize_spans(
                existing_df.unionByName(daily_df), gap_days
            ),
        )
        txn.commit()

    filings_df = valid_df.selectExpr(
        "nric",
        "filing_date AS day",
        "filing_date AS first_date",
        "filing_date AS last_date",
        "1 AS filings",
        "tax_payable AS min_payable",
        "tax_payable AS max_payable",
    )
    return foreach_batch(filings_df, folder, merge_batch)


def _aggregate_latest_filings(valid_df: DataFrame) -> DataFrame:
    """Aggregate the stream to the latest filing per return, breaking ties by highest ``record_id``."""
    return (
        valid_df.groupBy("nric", "assessment_year")
        .agg(
            F.expr(
                "max(struct(filing_date, record_id, annual_income, tax_payable, tax_paid)) AS filing"
            ),
            F.expr("count(*) AS submissions"),
            F.expr("min(filing_date) AS first_filing_date"),
        )
        .selectExpr(
            "nric",
            "assessment_year",
            "filing.record_id",
            "filing.filing_date",
            "filing.annual_income",
            "filing.tax_payable",
            "filing.tax_paid",
            "submissions",
            "first_filing_date",
        )
    )


def _find_superseding_filings(
    incoming_df: DataFrame, baseline_df: DataFrame, streamed_df: DataFrame
) -> DataFrame:
    """Return incoming filings no older than their baseline filing, with any superseded filing in ``replaced``."""

    def build_lookup(filings_df: DataFrame, alias: str) -> DataFrame:
        return prefilter_by_keys(filings_df, incoming_df, "return_key").selectExpr(
            "return_key", f"struct(*) AS {alias}"
        )

    return (
        incoming_df.join(build_lookup(baseline_df, "stored"), "return_key", "left")
        .filter("stored IS NULL OR filing_date >= stored.filing_date")
        .join(build_lookup(streamed_df, "earlier"), "return_key", "left")
        .selectExpr(*incoming_df.columns, "coalesce(earlier, stored) AS replaced")
    )


def _to_signed_totals(filings_df: DataFrame, sign: int) -> DataFrame:
    return filings_df.selectExpr(
        "assessment_year",
        f"{sign}L AS return_count",
        f"{sign}L * streamed AS streamed_returns",
        f"{sign} * tax_payable AS tax_payable",
        f"{sign} * tax_paid AS tax_paid",
    )


def _sessionize_spans(spans_df: DataFrame, gap_days: int) -> DataFrame:
    """Merge possibly overlapping date spans into sessions. Even a hot id has few spans per day, which limits skew."""
    window_spec = "PARTITION BY nric ORDER BY first_date, last_date"
    previous_max_date = f"max(last_date) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    gaps_df = spans_df.selectExpr(
        "*", f"datediff(first_date, {previous_max_date}) > {gap_days} AS after_gap"
    )
    return _merge_spans(
        gaps_df.selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS session"),
        "session",
    )


def _merge_spans(spans_df: DataFrame, group_column: str) -> DataFrame:
    """Aggregate to one span per national id and ``group_column`` value."""
    return (
        spans_df.groupBy("nric", group_column)
        .agg(
            F.expr("min(first_date) AS first_date"),
            F.expr("max(last_date) AS last_date"),
            F.expr("sum(filings) AS filings"),
            F.expr("min(min_payable) AS min_payable"),
            F.expr("max(max_payable) AS max_payable"),
        )
        .drop(group_column)
    )
