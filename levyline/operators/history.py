"""Merge batches into slowly changing (SCD) tables. Rows missing from a batch are never deleted."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.functions import times
from levyline.operators.conform import parse_timestamps
from levyline.operators.lanes import (
    SHARD_COLUMN,
    repartition_by_shard,
    compute_shard_count,
    get_shard_columns,
)
from levyline.operators.skew import (
    absent_from,
    key_hash_sql,
    latest,
    lookup_join,
    present_in,
    split_skewed_keys,
)
from levyline.operators.windows import (
    next_value,
    row_number,
    sum_all,
    sum_before,
    with_window,
)
from levyline.runs import BATCH_PREFIX, Run
from levyline.schema import (
    ATTRIBUTES,
    AUDIT_COLUMNS,
    FACT_COLUMNS,
    FACT_CONTENT,
    TAXPAYER_COLUMNS,
    TAXPAYER_CONTENT,
)
from levyline.sources.scratch import materialize_if_expensive
from levyline.sources.sizes import is_much_larger, estimate_filing_count, is_small

_INHERITED_COLUMNS = ("created_run_id", "created_at")
_VERSIONS_PER_SHARD = 5_000

_Transform = Callable[[DataFrame], DataFrame]


def merge_geography(stored: DataFrame, incoming: DataFrame, run: Run) -> DataFrame:
    """Upsert by postal code (SCD Type 1), keeping the most recently updated row and the original creation fields."""
    old = parse_timestamps(stored).selectExpr("postal_code", "struct(*) AS old")
    new = incoming.withColumns(run.audit()).selectExpr(
        "postal_code", "struct(*) AS new"
    )
    return (
        old.join(new, "postal_code", "full")
        .selectExpr(
            "*",
            "if(new IS NULL OR old.updated_at > new.updated_at, old, new) AS winner",
        )
        .selectExpr(
            "winner.geo_id",
            "postal_code",
            "winner.region",
            "coalesce(old.created_run_id, new.created_run_id) AS created_run_id",
            "coalesce(new.last_seen_run_id, old.last_seen_run_id) AS last_seen_run_id",
            "coalesce(old.created_at, winner.created_at) AS created_at",
            "winner.updated_at",
        )
    )


def merge_facts(
    stored: DataFrame,
    incoming: DataFrame,
    run: Run,
    by_update_time: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Merge facts (SCD Type 2) in filing date order. Tax returns that are not in the batch are unchanged.

    An amendment adds a version, a replayed filing only refreshes its audit columns, and a late-arriving filing
    is inserted by date and renumbers later versions. Same-day filings are ordered by ``updated_at`` if
    ``by_update_time`` is set, then stored rows (by version) before incoming rows (by ``return_id``).

    If the batch is much smaller than the history, joins select the affected returns first. Otherwise those
    joins would cost more than merging the full history, where a window identifies the affected returns.
    With ``buckets``, the result is sharded by ``return_key`` for that many buckets unless it is small,
    and rows of non-skewed keys need no other shuffle.
    """
    order = [
        "filing_date",
        *(["updated_at"] if by_update_time else []),
        "_incoming",
        "_place",
    ]

    def merge(filings: DataFrame) -> DataFrame:
        with_position = filings.selectExpr(
            "*", "if(_incoming, return_id, version) AS _place"
        )
        # An incoming row inherits the creation fields of the first stored version with the same content.
        inherited = {
            name: f"if(_incoming, last({name}) {{}}, {name})"
            for name in _INHERITED_COLUMNS
        }
        return _renumber_filings(
            _rank_duplicate_filings(
                with_position, ["_incoming", "_place"], **inherited
            ),
            order,
            run,
            buckets,
        )

    return _merge_filings(stored, incoming, run, merge, buckets)


def merge_streamed_facts(
    stored: DataFrame, incoming: DataFrame, run: Run, buckets: int | None = None
) -> DataFrame:
    """Merge facts like ``merge_facts``, but with versions that do not depend on batch boundaries.

    A streamed fact's ``return_id`` is its position in the whole stream, which orders same-day filings
    regardless of arrival time. Filings loaded from files sort first, in their stored order.
    """
    is_streamed_sql = f"startswith(last_seen_run_id, '{BATCH_PREFIX}')"
    audit_overrides = {
        name: F.col(
            f"_created.{name}" if name in _INHERITED_COLUMNS else f"_seen.{name}"
        )
        for name in AUDIT_COLUMNS
    }

    def merge(filings: DataFrame) -> DataFrame:
        with_position = filings.selectExpr(
            "*",
            f"{is_streamed_sql} AS _streamed",
            f"if({is_streamed_sql}, return_id, version) AS _place",
        )
        ranked = _rank_duplicate_filings(
            with_position,
            ["_streamed", "_place", "return_id"],
            _created="min(struct(created_at, created_run_id)) {}",
            _seen="max(struct(updated_at, last_seen_run_id)) {}",
        )
        return _renumber_filings(
            ranked,
            ["filing_date", "_streamed", "_place", "_copy"],
            run,
            buckets,
            **audit_overrides,
        )

    return _merge_filings(stored, incoming, run, merge, buckets)


def merge_taxpayers(
    stored: DataFrame, incoming: DataFrame, run: Run, buckets: int | None = None
) -> DataFrame:
    """Merge taxpayers (SCD Type 2) in load time order, with one version per distinct set of attributes.

    All validity intervals are recomputed from ``updated_at``, so existing intervals can shift or become
    empty. Use ``append_taxpayers`` to preserve them. With ``buckets``, the result is sharded by
    ``taxpayer_id`` for that many buckets unless it is small, and rows of non-skewed keys need no
    other shuffle.
    """

    def merge(df: DataFrame) -> DataFrame:
        deduplicated = _prepare_for_window(
            _deduplicate_by_content(df, TAXPAYER_CONTENT)
        )
        order = ["updated_at", "_incoming", "_place"]
        merged = with_validity(
            deduplicated, "taxpayer_id", order, F.col("updated_at"), buckets
        )
        return _stamp_expired_versions(merged, run).selectExpr(*TAXPAYER_COLUMNS)

    old = stored.selectExpr(
        *TAXPAYER_CONTENT,
        *AUDIT_COLUMNS,
        "is_current",
        "false AS _incoming",
        "version AS _place",
    )
    new = incoming.withColumns(run.audit()).selectExpr(
        *TAXPAYER_CONTENT,
        *AUDIT_COLUMNS,
        "false AS is_current",
        "true AS _incoming",
        "first_record_id AS _place",
    )
    return _merge_by_key(old.union(new), "taxpayer_id", merge, buckets)


def unsettled_taxpayers(merged: DataFrame) -> DataFrame:
    """Return ids from ``merge_taxpayers`` whose intervals the next merge will shift, even if not in its batch."""
    return merged.filter("effective_start != updated_at").select("taxpayer_id")


def append_taxpayers(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append a taxpayer version for each attribute change, preserving existing start times.

    ``incoming`` holds taxpayer rows from any number of runs, each with its ``run_id`` and ``run_ts``.
    Only the last new set of attributes in each run is used. All runs are applied in one pass, and each
    window partition holds one row per run plus one stored row, however often a taxpayer files.
    """
    latest_per_run = latest(
        incoming, ["taxpayer_id", "run_ts"], "first_record_id"
    ).selectExpr(
        *TAXPAYER_CONTENT,
        "run_id AS created_run_id",
        "run_id AS last_seen_run_id",
        "run_ts AS created_at",
        "run_ts AS updated_at",
        "run_ts AS effective_start",
        "true AS is_current",
        "run_ts",
    )
    max_versions = stored.groupBy("taxpayer_id").agg(F.expr("max(version) AS _highest"))
    with_max_version = lookup_join(
        stored, max_versions, ["taxpayer_id"], spread=["version"]
    )
    timeline = with_max_version.filter("version = _highest").unionByName(
        latest_per_run.withColumn("effective_end", times.open_end_timestamp()),
        allowMissingColumns=True,
    )

    window_spec = "PARTITION BY taxpayer_id ORDER BY run_ts NULLS FIRST"
    attributes_sql = f"struct({', '.join(ATTRIBUTES)})"
    changes = timeline.selectExpr(
        "*",
        f"NOT ({attributes_sql} <=> lag({attributes_sql}) OVER ({window_spec})) AS _opens",
    )
    numbered = changes.selectExpr(
        "*",
        f"coalesce(first(version) OVER ({window_spec}), 1) - 1"
        f" + count_if(_opens) OVER ({window_spec}) AS _version",
    )
    last_seen_sql = "max(struct(run_ts, last_seen_run_id, updated_at))"
    versions = (
        numbered.selectExpr(
            "*", f"{last_seen_sql} OVER (PARTITION BY taxpayer_id, _version) AS _seen"
        )
        .filter("_opens")
        .selectExpr("*", f"lead(run_ts) OVER ({window_spec}) AS _closed_at")
        .withColumns(
            {
                "version": F.expr("_version"),
                "last_seen_run_id": F.expr("_seen.last_seen_run_id"),
                "updated_at": F.expr("coalesce(_closed_at, _seen.updated_at)"),
                "effective_end": F.expr("coalesce(_closed_at, effective_end)"),
                "is_current": F.expr("is_current AND _closed_at IS NULL"),
            }
        )
    )
    older_versions = with_max_version.filter("version < _highest").drop("_highest")
    return versions.selectExpr(*TAXPAYER_COLUMNS).unionByName(older_versions)


def with_validity(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    start: Column,
    buckets: int | None = None,
) -> DataFrame:
    """Add version numbers and validity intervals per key. Each version ends when the next one starts."""
    versions = with_window(
        df.withColumn("effective_start", start),
        [key],
        order,
        None,
        buckets,
        version=row_number(),
        effective_end=next_value("effective_start"),
    )
    return versions.withColumns(
        {
            "effective_end": F.coalesce("effective_end", times.open_end_timestamp()),
            "is_current": F.expr("effective_end IS NULL"),
        }
    )


def split_history(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    buckets: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split stored versions into those whose key is in the batch and the rest, sharding the rest for ``buckets``."""
    unaffected = absent_from(stored, incoming, key)
    if buckets and not is_small(unaffected):
        salt_sql = f"nvl(version, 0) DIV {_VERSIONS_PER_SHARD}"
        unaffected = repartition_by_shard(
            unaffected, key, compute_shard_count(buckets, stored), salt_sql
        ).drop(SHARD_COLUMN)
    return present_in(stored, incoming, key), unaffected


def should_split_history(
    stored: DataFrame, incoming: DataFrame, buckets: int | None
) -> bool:
    """Return whether ``split_history`` makes a merge cheaper. When sharding, its joins must not need a shuffle."""
    return is_much_larger(stored, incoming) and (not buckets or is_small(incoming))


def _merge_filings(
    stored: DataFrame,
    incoming: DataFrame,
    run: Run,
    merge: _Transform,
    buckets: int | None,
) -> DataFrame:
    """Add audit columns to incoming filings and ``merge`` them with at least the stored versions of their returns."""
    unaffected = None
    if should_split_history(stored, incoming, buckets):
        stored, unaffected = split_history(stored, incoming, ["return_key"], buckets)
    old = stored.selectExpr(*FACT_COLUMNS, "false AS _incoming")
    new = incoming.withColumns(run.audit()).selectExpr("*", "true AS _incoming")
    merged = _merge_by_key(
        old.unionByName(new, allowMissingColumns=True), "return_key", merge, buckets
    )
    return merged if unaffected is None else merged.unionByName(unaffected)


def _merge_by_key(
    df: DataFrame, key: str, merge: _Transform, buckets: int | None
) -> DataFrame:
    """Apply a ``merge`` that deduplicates by content and then numbers each key's rows.

    When sharding for ``buckets``, both steps share one shuffle. Only skewed keys need a shuffle per step,
    which distributes them first by content and then by block.
    """
    if not buckets or is_small(df):
        return merge(df)
    non_skewed, skewed = split_skewed_keys(df, [key], estimate_filing_count(df))
    merged = merge(
        repartition_by_shard(non_skewed, [key], compute_shard_count(buckets, df))
    )
    return merged if skewed is None else merged.unionByName(merge(skewed))


def _prepare_for_window(df: DataFrame) -> DataFrame:
    """Materialize expensive unsharded input, because ``with_window`` reads it more than once."""
    return df if get_shard_columns(df) else materialize_if_expensive(df)


def _content_partition_sql(filings: DataFrame) -> str:
    return f"PARTITION BY {', '.join(['_hash', *FACT_CONTENT, *get_shard_columns(filings)])}"


def _prune_duplicate_filings(filings: DataFrame) -> DataFrame:
    """Add a content ``_hash`` and keep all stored rows plus at least the last incoming row per duplicate group."""
    hashed = filings.withColumn("_hash", _content_hash(FACT_CONTENT))
    if get_shard_columns(filings):
        return hashed
    # Stored rows tie for rank 1. Spark also applies the rank limit before the shuffle, dropping duplicates early.
    rank_sql = f"dense_rank() OVER ({_content_partition_sql(filings)} ORDER BY _incoming, if(_incoming, return_id, 0) DESC) AS _rank"
    return hashed.selectExpr("*", rank_sql).filter("_rank <= 2").drop("_rank")


def _rank_duplicate_filings(
    filings: DataFrame, order: Sequence[str], **extra_columns: str
) -> DataFrame:
    """Prune duplicates, rank the rest in ``_copy``, and set ``_survives`` on each group's last row by ``order``.

    In the SQL of ``extra_columns``, ``{}`` is a placeholder for the window over the whole group, in descending order.
    """
    window_spec = f"{_content_partition_sql(filings)} ORDER BY {', '.join(f'{name} DESC' for name in order)}"
    unbounded_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    window_exprs = {
        "_copy": f"row_number() OVER ({window_spec})",
        "_was_current": "bool_or(is_current) {}",
        **extra_columns,
    }
    ranked = _prune_duplicate_filings(filings).withColumns(
        {
            name: F.expr(sql.format(unbounded_window))
            for name, sql in window_exprs.items()
        }
    )
    return ranked.withColumn("_survives", F.expr("_copy = 1")).drop("_hash")


def _renumber_filings(
    ranked: DataFrame,
    order: Sequence[str],
    run: Run,
    buckets: int | None,
    **audit_overrides: Column,
) -> DataFrame:
    """Rebuild versions from the ``_survives`` rows of each return with an incoming row. Other returns are unchanged.

    ``audit_overrides`` replaces the given audit columns on the rebuilt versions.
    """
    start = F.when(F.col("_survives"), times.midnight_utc("filing_date"))
    filings = _prepare_for_window(ranked.withColumn("_start", start))
    numbered = with_window(
        filings,
        ["return_key"],
        order,
        estimate_filing_count(filings),
        buckets,
        _earlier=sum_before("int(_survives)"),
        _end=next_value("_start"),
        _arrivals=sum_all("int(_incoming)"),
    )
    updated_at = audit_overrides.get("updated_at", F.col("updated_at"))
    updates = audit_overrides | {
        "version": F.expr("_earlier + 1"),
        "effective_start": F.col("_start"),
        "effective_end": F.coalesce("_end", times.open_end_timestamp()),
        "is_current": F.expr("_end IS NULL"),
        "updated_at": F.when(
            F.expr("_was_current AND _end IS NOT NULL"), run.timestamp
        ).otherwise(updated_at),
    }
    is_affected = F.expr("_arrivals > 0")
    columns = {
        name: F.when(is_affected, value).otherwise(F.col(name))
        for name, value in updates.items()
    }
    return (
        numbered.filter(F.col("_survives") | ~is_affected)
        .withColumns(columns)
        .selectExpr(*FACT_COLUMNS)
    )


def _deduplicate_by_content(df: DataFrame, content_columns: Sequence[str]) -> DataFrame:
    """Keep the last row of each duplicate group, ordering stored rows before incoming rows and then by ``_place``.

    An incoming row inherits the creation fields of the first stored version with the same content.
    Partial aggregation combines any number of duplicates before the shuffle.
    """
    metadata_columns = ["_incoming", "_place", *AUDIT_COLUMNS]
    grouped = (
        df.selectExpr(
            *content_columns,
            *get_shard_columns(df),
            "is_current",
            f"struct({', '.join(metadata_columns)}) AS _row",
        )
        .groupBy(
            _content_hash(content_columns), *content_columns, *get_shard_columns(df)
        )
        .agg(
            F.expr("min(_row) AS _first"),
            F.expr("max(_row) AS _last"),
            F.expr("bool_or(is_current) AS _was_current"),
        )
    )
    return grouped.selectExpr(
        *content_columns,
        *get_shard_columns(df),
        "_was_current",
        *(
            f"_last.{name}"
            for name in metadata_columns
            if name not in _INHERITED_COLUMNS
        ),
        *(
            f"if(_last._incoming, _first.{name}, _last.{name}) AS {name}"
            for name in _INHERITED_COLUMNS
        ),
    )


def _content_hash(content_columns: Sequence[str]) -> Column:
    """Return a hash to use as the first grouping key. Struct aggregates sort, and it resolves most comparisons."""
    return F.expr(key_hash_sql(content_columns))


def _stamp_expired_versions(versions: DataFrame, run: Run) -> DataFrame:
    is_expired = F.expr("_was_current AND NOT is_current")
    return versions.withColumn(
        "updated_at", F.when(is_expired, run.timestamp).otherwise(F.col("updated_at"))
    )
