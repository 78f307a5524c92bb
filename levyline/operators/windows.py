"""Skew-aware ordered window functions that avoid processing a hot key or a whole table in one task.

``with_window`` range-partitions each hot key into blocks of consecutive rows, using boundaries from a
sample. The window is evaluated within each block, and values needed from other blocks (such as the
preceding row count or the next value) are carried over through one summary row per block.
Other keys are not split, and without hot keys the plan is a plain window.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.operators.lanes import (
    SHARD_COLUMN,
    repartition_by_shard,
    compute_shard_count,
    get_shard_columns,
)
from levyline.operators.skew import (
    BlockSample,
    sample_for_skew,
    key_hash_in_sql,
    key_hash_sql,
)
from levyline.sources.sizes import is_small

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_NUM_RANDOM_BOUNDARIES = 15


@dataclass(frozen=True)
class WindowFunction:
    """SQL templates for evaluating a window function block by block.

    ``local`` computes the value within a block, and ``summary`` aggregates a block. ``carry`` is evaluated
    over a key's block summaries, and ``combine`` merges the local and carried values into the result.
    """

    local: str
    summary: str
    carry: str
    combine: str


def row_number() -> WindowFunction:
    """Return the 1-based row number within each key, as a bigint."""
    return WindowFunction(
        local="bigint(row_number() OVER ({window}))",
        summary="count(*)",
        carry=f"sum({{summary}}) OVER ({{window}} {_PRECEDING_FRAME})",
        combine="{local} + coalesce({carry}, 0)",
    )


def sum_before(value: str) -> WindowFunction:
    """Sum an integer expression over the key's preceding rows, returning 0 for the first row."""
    return WindowFunction(
        local=f"coalesce(sum({value}) OVER ({{window}} {_PRECEDING_FRAME}), 0)",
        summary=f"sum({value})",
        carry=f"sum({{summary}}) OVER ({{window}} {_PRECEDING_FRAME})",
        combine="{local} + coalesce({carry}, 0)",
    )


def sum_all(value: str) -> WindowFunction:
    """Sum an integer expression over all of the key's rows."""
    return WindowFunction(
        local=f"sum({value}) OVER ({{window}} {_UNBOUNDED_FRAME})",
        summary=f"sum({value})",
        carry=f"sum({{summary}}) OVER ({{window}} {_UNBOUNDED_FRAME})",
        combine="coalesce({carry}, {local})",
    )


def first_value(value: str) -> WindowFunction:
    """Return the value from the key's first row. Wrap nullable values in a struct."""
    return WindowFunction(
        local=f"nth_value({value}, 1) OVER ({{window}} ROWS UNBOUNDED PRECEDING)",
        summary=f"min_by({value}, {{order}})",
        carry="first({summary}) OVER ({window})",
        combine="coalesce({carry}, {local})",
    )


def previous_value(value: str) -> WindowFunction:
    """Return the nearest non-null value from the key's preceding rows."""
    return _nearest_non_null(value, "lag", "max_by")


def next_value(value: str) -> WindowFunction:
    """Return the nearest non-null value from the key's following rows."""
    return _nearest_non_null(value, "lead", "min_by")


def _nearest_non_null(value: str, offset_func: str, agg_func: str) -> WindowFunction:
    return WindowFunction(
        local=f"{offset_func}({value}) IGNORE NULLS OVER ({{window}})",
        summary=f"{agg_func}({value}, {{order}}) FILTER (WHERE {value} IS NOT NULL)",
        carry=f"{offset_func}({{summary}}) IGNORE NULLS OVER ({{window}})",
        combine="coalesce({local}, {carry})",
    )


def with_window(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
    buckets: int | None = None,
    /,
    **columns: WindowFunction,
) -> DataFrame:
    """Add window columns partitioned by ``key`` and sorted ascending by ``order``. An empty key spans all rows.

    ``order`` must be unique within a key. Large inputs are scanned more than once (counted unless a ``row_count``
    estimate is given, then sampled and aggregated on a few columns), so call ``materialize_if_expensive`` first.
    With ``buckets``, the result is sharded by key for that number of buckets, unless it is small.
    Input that is already sharded by key is scanned once and keeps its partitioning.
    """
    if get_shard_columns(df):
        # Sorting on the numeric key hash first resolves nearly every comparison.
        return _with_plain_window(
            df,
            _window_spec_sql([key_hash_sql(key), *key, SHARD_COLUMN], order),
            columns,
        )
    boundaries = _find_block_boundaries(df, key, order, row_count)
    num_shards = (
        compute_shard_count(buckets, df) if buckets and not is_small(df) else None
    )
    if boundaries is None:
        if num_shards:
            return _with_plain_window(
                repartition_by_shard(df, key, num_shards),
                _window_spec_sql([*key, SHARD_COLUMN], order),
                columns,
            ).drop(SHARD_COLUMN)
        return _with_plain_window(df, _window_spec_sql(key, order), columns)

    blocks = boundaries.number_blocks(df)
    block_key = [*key, "_block"]
    if num_shards:
        blocks = repartition_by_shard(blocks, key, num_shards, "_block")
        block_key = [*block_key, SHARD_COLUMN]
    window = _window_spec_sql(block_key, order)
    local_results = blocks.withColumns(
        {
            f"_local_{name}": F.expr(func.local.format(window=window))
            for name, func in columns.items()
        }
        | {"_block_key": F.struct(*key, "_block")}
    )
    carries = _compute_block_carries(
        boundaries.number_blocks(df.filter(boundaries.is_crowded)), key, order, columns
    )
    # Safe to broadcast: there is one carry row per block, and the block count scales with the task count.
    joined = local_results.join(F.broadcast(carries), "_block_key", "left")
    result_columns = {
        name: F.expr(
            func.combine.format(local=f"_local_{name}", carry=f"_carry_{name}")
        )
        for name, func in columns.items()
    }
    return joined.withColumns(result_columns).selectExpr(
        *dict.fromkeys([*df.columns, *columns])
    )


def with_summary_window(
    summaries: DataFrame, order: Sequence[str], **columns: WindowFunction
) -> DataFrame:
    """Apply an unpartitioned ``with_window`` to pre-aggregated rows. Small inputs may run in a single task."""
    if is_small(summaries):
        return _with_plain_window(summaries, _window_spec_sql([], order), columns)
    return with_window(summaries, [], order, **columns)


def _with_plain_window(
    df: DataFrame, window: str, columns: dict[str, WindowFunction]
) -> DataFrame:
    return df.withColumns(
        {
            name: F.expr(func.local.format(window=window))
            for name, func in columns.items()
        }
    )


@dataclass(frozen=True)
class _BlockBoundaries:
    """Block boundaries for hot keys, stored as one row with a sorted array of at most ``count`` positions."""

    positions: DataFrame
    count: int
    position: str
    is_crowded: str

    def number_blocks(self, df: DataFrame) -> DataFrame:
        """Add ``_block``: the number of boundaries at or before the row for hot keys, and 0 otherwise."""
        positions = self.positions.scalar()
        blocks = df.selectExpr(
            "*", f"if({self.is_crowded}, {self.position}, NULL) AS _at", "0 AS _block"
        )
        # Binary search using one projection per bit, so that it stays within codegen.
        for bit in reversed(range(self.count.bit_length())):
            candidate = F.expr(f"_block + {1 << bit}")
            reaches_boundary = F.col("_at") >= F.try_element_at(positions, candidate)
            blocks = blocks.withColumn(
                "_block", F.when(reaches_boundary, candidate).otherwise(F.col("_block"))
            )
        # explode() acts as an optimization barrier. Without it, the optimizer would inline every projection
        # to trace a join key back to the scan, taking time exponential in the number of projections.
        return blocks.selectExpr(*df.columns, "explode(array(_block)) AS _block")


def _find_block_boundaries(
    df: DataFrame, key: Sequence[str], order: Sequence[str], row_count: int | None
) -> _BlockBoundaries | None:
    position = f"struct({key_hash_sql(key)} AS _key, {', '.join(order)})"
    sample = sample_for_skew(df, [*key, *order], row_count)
    boundaries = (
        _compute_even_boundaries(sample, key, order, position) if sample else None
    )
    if boundaries or key:
        return boundaries
    # Avoid a single-partition window even for a small table, where a few random boundaries are enough.
    sampled = (
        df.selectExpr(f"{position} AS at")
        .orderBy(F.xxhash64("at"))
        .limit(_NUM_RANDOM_BOUNDARIES)
    )
    return _BlockBoundaries(
        sampled.selectExpr("sort_array(collect_list(at))"),
        _NUM_RANDOM_BOUNDARIES,
        position,
        "true",
    )


def _compute_even_boundaries(
    sample: BlockSample, key: Sequence[str], order: Sequence[str], position: str
) -> _BlockBoundaries | None:
    """Place a boundary every ``sample.per_block`` sampled rows of a key. Return ``None`` if no key has that many."""
    boundary_table = (
        sample.rows.selectExpr(
            f"{position} AS at",
            f"row_number() OVER ({_window_spec_sql(key, order)}) AS n",
        )
        .filter(f"n % {sample.per_block} = 0")
        .selectExpr(
            "sort_array(collect_list(at)) AS positions",
            "collect_set(at._key) AS crowded",
        )
        .toArrow()
    )
    hot_key_hashes = boundary_table["crowded"][0].as_py()
    if not hot_key_hashes:
        return None
    positions = sample.rows.sparkSession.createDataFrame(
        boundary_table.select(["positions"])
    )
    return _BlockBoundaries(
        positions,
        len(boundary_table["positions"][0]),
        position,
        key_hash_in_sql(key, hot_key_hashes),
    )


def _compute_block_carries(
    blocks: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: dict[str, WindowFunction],
) -> DataFrame:
    """Compute the values carried into each block from other blocks with the same key."""
    position = f"struct({', '.join(order)})"
    window = _window_spec_sql(key, ["_block"])
    summary_exprs, carry_exprs = [], []
    for name, func in columns.items():
        summary_exprs.append(
            F.expr(f"{func.summary.format(order=position)} AS _summary_{name}")
        )
        carry = func.carry.format(summary=f"_summary_{name}", window=window)
        carry_exprs.append(f"{carry} AS _carry_{name}")
    block_key = f"struct({', '.join([*key, '_block'])}) AS _block_key"
    return (
        blocks.groupBy(*key, "_block")
        .agg(*summary_exprs)
        .selectExpr(block_key, *carry_exprs)
    )


def _window_spec_sql(key: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(key)} " if key else ""
    return f"{partition_clause}ORDER BY {', '.join(order)}"
