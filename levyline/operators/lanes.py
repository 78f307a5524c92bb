"""Share one shuffle between a join or window and the bucketed write of its result.

A shard is the part of a bucket that one task processes. All rows of a non-skewed key are colocated in one shard,
so the task can join or number them and write to that bucket's partitions without reshuffling the wider result.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.sources.sizes import tasks_for

SHARD_COLUMN = "_lane"


def bucket_sql(key: Sequence[str], buckets: int) -> str:
    """Return SQL for the zero-based bucket id of a row's key."""
    return f"pmod(xxhash64({', '.join(key)}), {buckets})"


def compute_shard_count(buckets: int, *tables: DataFrame) -> int:
    """Return a multiple of ``buckets`` that uses all cores and fits each shard of these tables in task memory."""
    return buckets * ceil(max(map(tasks_for, tables)) / buckets)


def repartition_by_shard(
    df: DataFrame, key: Sequence[str], num_shards: int, salt_sql: str = "0"
) -> DataFrame:
    """Add ``SHARD_COLUMN`` and repartition by it. ``salt_sql`` offsets the shard id to distribute skewed keys."""
    shard_id = F.expr(
        f"int(pmod({bucket_sql(key, num_shards)} + {salt_sql}, {num_shards}))"
    )
    return df.withColumn(SHARD_COLUMN, shard_id).repartitionById(
        num_shards, F.col(SHARD_COLUMN)
    )


def get_shard_columns(df: DataFrame) -> list[str]:
    """Return ``[SHARD_COLUMN]`` if present, else ``[]``. Including it in a window or grouping avoids a shuffle."""
    return [SHARD_COLUMN] if SHARD_COLUMN in df.columns else []
