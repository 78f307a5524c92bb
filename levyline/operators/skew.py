"""Skew-aware joins and per-key row selection.

A placeholder national id or a widely shared address can account for a third of a table. Spark's built-in
skew handling only applies when both sides of a join come directly from a shuffle, which is not the case
after an aggregation. Skewed keys are therefore detected by sampling and salted explicitly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levyline.operators.lanes import (
    SHARD_COLUMN,
    repartition_by_shard,
    compute_shard_count,
)
from levyline.sources.sizes import is_small, will_broadcast

MIN_BLOCK_ROWS_SETTING = "spark.levyline.minBlockRows"
_MIN_BLOCK_ROWS = 5_000
# Blocks are hash-partitioned, so each task needs many of them to balance the load.
_BLOCKS_PER_TASK = 16
_SAMPLES_PER_BLOCK = 8


@dataclass(frozen=True)
class BlockSample:
    """A uniform sample in which ``per_block`` rows represent the most data one task should receive for a key."""

    rows: DataFrame
    per_block: int


def sample_for_skew(
    rows: DataFrame, columns: Sequence[str], row_count: int | None = None
) -> BlockSample | None:
    """Sample ``columns`` to detect skewed keys, or return ``None`` if there are too few rows for skew.

    The sample size scales with the number of tasks, not the data volume. The sample only affects
    partitioning, never results. Passing an estimated ``row_count`` avoids a Spark job.
    """
    if is_small(rows):
        return None
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = _BLOCKS_PER_TASK * max(
        num_partitions, spark.sparkContext.defaultParallelism
    )
    row_count = rows.count() if row_count is None else row_count
    min_block_rows = int(spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(_MIN_BLOCK_ROWS)))
    block_rows = max(row_count // num_blocks, min_block_rows)
    if row_count <= block_rows:
        return None
    samples_per_block = min(_SAMPLES_PER_BLOCK, block_rows)
    return BlockSample(
        rows.selectExpr(*columns).sample(samples_per_block / block_rows, seed=0),
        samples_per_block,
    )


def key_hash_sql(key: Sequence[str]) -> str:
    """Return SQL that hashes a key of any type to a bigint. An empty key hashes to a constant."""
    return f"xxhash64({', '.join(key) or 0})"


def key_hash_in_sql(key: Sequence[str], hashes: Sequence[int]) -> str:
    """Return a SQL predicate that checks whether a row's key hash is in ``hashes``."""
    return f"{key_hash_sql(key)} IN ({', '.join(f'{value}L' for value in hashes)})"


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], spread: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table that has at most a few rows per key. Null keys never match.

    Spark decides whether to broadcast. Uses ``salted_lookup_join`` unless the lookup table will be
    broadcast or ``rows`` is too small for skew to matter.
    """
    if is_small(rows) or will_broadcast(lookup):
        return rows.join(lookup, list(key), "left")
    return salted_lookup_join(rows, lookup, key, spread)


def salted_lookup_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], spread: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table, salting skewed keys by a hash of the ``spread`` columns.

    A key's salt count is proportional to its row count. Only lookup rows of skewed keys are replicated.
    """
    salt_count = _compute_salt_counts(rows, key)
    if salt_count is None:
        return rows.join(lookup, list(key), "left")
    salted, replicated = _with_salts(rows, lookup, spread, salt_count)
    return salted.join(replicated, [*key, "_salt"], "left").drop("_salt")


def bucketed_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread: Sequence[str],
    buckets: int,
    *order: str,
) -> DataFrame:
    """Join like ``salted_lookup_join``, sharding the result by key for that many ``buckets`` unless it is small.

    With ``order``, only each key's ``latest`` lookup row is joined. That deduplication reuses the join's shuffle.
    """

    def deduplicate(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        return latest(df, partition_by, *order) if order else df

    if is_small(rows) and is_small(lookup):
        return rows.join(deduplicate(lookup, key), list(key), "left")
    num_shards = compute_shard_count(buckets, rows, lookup)
    salt_count = _compute_salt_counts(rows, key)
    join_key = [*key, "_salt", SHARD_COLUMN]
    if order and salt_count is not None:
        # Lookup rows of skewed keys are replicated to many shards, so deduplicate them first.
        lookup = lookup.filter(salt_count == 1).union(
            deduplicate(lookup.filter(salt_count > 1), key)
        )
    join_sides = _with_salts(
        rows, lookup, spread, F.lit(1) if salt_count is None else salt_count
    )
    salted, replicated = (
        repartition_by_shard(side, key, num_shards, "_salt") for side in join_sides
    )
    return salted.join(deduplicate(replicated, join_key), join_key, "left").drop(
        "_salt", SHARD_COLUMN
    )


def find_duplicates_by_key(
    rows: DataFrame,
    key: Sequence[str],
    spread: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Return the rows whose key occurs more than once, using a single shuffle. Null keys compare equal.

    When most keys are unique, aggregating first would barely reduce the data, and joining back would need a second
    shuffle. Skewed keys are known from the sample to be duplicates, and are salted by the ``spread`` columns.
    """
    salt_count = _compute_salt_counts(rows, key, row_count)
    if salt_count is None:
        is_duplicate = F.count("*").over(Window.partitionBy(*key)) > 1
    else:
        is_duplicate = (salt_count > 1) | (
            F.count("*").over(
                Window.partitionBy(*key, F.pmod(F.hash(*spread), salt_count))
            )
            > 1
        )
    return rows.withColumn("_repeats", is_duplicate).filter("_repeats").drop("_repeats")


def split_skewed_keys(
    rows: DataFrame, key: Sequence[str], row_count: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into ``(non_skewed, skewed)`` by key. ``skewed`` is ``None`` if no key is too large for one task."""
    salt_count = _compute_salt_counts(rows, key, row_count)
    return (
        (rows, None)
        if salt_count is None
        else (rows.filter(salt_count == 1), rows.filter(salt_count > 1))
    )


def present_in(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``others``, using a null-safe semi join."""
    return _filter_by_key_presence(rows, others, key, "left_semi")


def absent_from(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``others``, using a null-safe anti join."""
    return _filter_by_key_presence(rows, others, key, "left_anti")


def prefilter_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the keys of a small batch, so a later join does not shuffle the whole table.

    If the batch is too large to broadcast, the table is returned unfiltered.
    """
    return (
        table.join(F.broadcast(batch.select(key)), key, "left_semi")
        if is_small(batch)
        else table
    )


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order_sql: str, limit: int, rank_column: str
) -> DataFrame:
    """Return the first ``limit`` rows per key, ordered by ``order_sql`` and numbered in ``rank_column``.

    Spark also applies the limit before the shuffle, so few rows are shuffled even for a skewed key.
    """
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_sql})"
    )
    return rows.selectExpr("*", f"{row_number_sql} AS {rank_column}").filter(
        f"{rank_column} <= {limit}"
    )


def latest(rows: DataFrame, key: Sequence[str], *order: str) -> DataFrame:
    """Return the row with the highest ``order`` values for each key."""
    order_sql = ", ".join(f"{column} DESC" for column in order)
    return top_n_per_key(rows, key, order_sql, 1, "_rank").drop("_rank")


def _filter_by_key_presence(
    rows: DataFrame, others: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Apply a null-safe semi or anti join. Unless broadcast, it shuffles both sides, so Spark handles any skew."""
    distinct_keys = others.selectExpr(
        *(f"{name} AS _other_{name}" for name in key)
    ).distinct()
    return rows.join(
        distinct_keys,
        F.expr(" AND ".join(f"{name} <=> _other_{name}" for name in key)),
        how,
    )


def _with_salts(
    rows: DataFrame, lookup: DataFrame, spread: Sequence[str], salt_count: Column
) -> tuple[DataFrame, DataFrame]:
    """Assign each row a ``_salt``, and replicate each lookup row once per salt of its key."""
    return (
        rows.withColumn("_salt", F.pmod(F.hash(*spread), salt_count)),
        lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))),
    )


def _compute_salt_counts(
    rows: DataFrame, key: Sequence[str], row_count: int | None = None
) -> Column | None:
    """Return an expression for the number of salts a row's key needs, or ``None`` if no key is skewed."""
    sample = sample_for_skew(rows, key, row_count)
    if sample is None:
        return None
    # Round salt counts up to powers of two, so a few set lookups cover any number of skewed keys.
    salt_tiers = (
        sample.rows.groupBy(F.expr(f"{key_hash_sql(key)} AS key_hash"))
        .count()
        .filter(f"count > {sample.per_block}")
        .groupBy(F.expr(f"shiftleft(1, int(ceil(log2(count / {sample.per_block}))))"))
        .agg(F.collect_list("key_hash"))
        .collect()
    )
    when_clauses = " ".join(
        f"WHEN {key_hash_in_sql(key, hashes)} THEN {salt_count}"
        for salt_count, hashes in salt_tiers
    )
    return F.expr(f"CASE {when_clauses} ELSE 1 END") if salt_tiers else None
