"""Helpers for moving data between Arrow and NumPy inside tasks, in size-limited batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    With text data, Spark's default batches are so large that their off-heap buffers, in both the JVM and Python,
    take hundreds of megabytes per executor. This setting does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each string, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def batch_by_size(
    items: Iterable, target_size: int, size: Callable[..., int] = len
) -> Iterator[list]:
    """Batch consecutive items, yielding each batch as soon as its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.cumsum([0, *lengths], dtype=np.int64)
