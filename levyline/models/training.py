"""Shared utilities for model training."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

# Split by taxpayer, so that none of a held-out taxpayer's returns can leak into training.
HOLDOUT_CONDITION = "taxpayer_id % 5 = 0"

# The partition count grows with the square root of the row count: 1 for this many rows, 1,000 for ten billion.
_SINGLE_PARTITION_MAX_ROWS = 10_000


@contextmanager
def training_set(
    rows: DataFrame, identity: Sequence[str]
) -> Iterator[tuple[DataFrame, int]]:
    """Cache ``rows`` for an iterative fit, and yield the cached DataFrame and its row count.

    Rows are repartitioned and sorted by the ``identity`` columns, so a seeded fit does not depend on
    the input's partitioning or order.
    """
    count = rows.count()
    num_partitions = max(1, math.ceil(math.sqrt(count / _SINGLE_PARTITION_MAX_ROWS)))
    cached = (
        rows.repartition(num_partitions, *identity)
        .sortWithinPartitions(*identity)
        .persist()
    )
    try:
        yield cached, count
    finally:
        cached.unpersist()
