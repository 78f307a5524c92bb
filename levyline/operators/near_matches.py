"""Fuzzy matching of strings within edit distance 1, without comparing all pairs.

Two such strings are equal, or become equal when one character is deleted from one or both of them
(the deletion neighbourhood of Bocek, Hunt and Stiller, "Fast Similarity Search in Large
Dictionaries", 2007). An equi-join on hashes of those variants therefore finds every match with few
false positives, regardless of how many strings share a blocking key.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.session import ship_module_to_executors

ship_module_to_executors(__name__)

# Any odd number can be inverted modulo 2**64; this one mixes bits well.
_HASH_BASE = 0x9E3779B97F4A7C15


def join_within_one_edit(
    left: DataFrame,
    right: DataFrame,
    text_column: str,
    blocking_key: Sequence[str] = (),
) -> DataFrame:
    """Join left and right strings that share a blocking key and are at most one edit apart.

    Both sides must hold distinct, non-null rows of the ``blocking_key`` columns and ``text_column``.
    The result adds ``match``, the right-side string, and ``distance``, which is 0 or 1.
    """
    row_hash_sql = f"xxhash64({', '.join([*blocking_key, text_column])})"
    deletion_hashes_udf = F.arrow_udf(_compute_deletion_hashes, "array<bigint>")

    def build_signatures(texts: DataFrame, id_column: str) -> DataFrame:
        hashed = texts.selectExpr("*", f"{row_hash_sql} AS {id_column}").withColumn(
            "_hash", F.explode(deletion_hashes_udf(text_column))
        )
        return hashed.selectExpr(
            id_column, f"xxhash64({', '.join([*blocking_key, '_hash'])}) AS _signature"
        )

    # Shuffle only hashes to find candidates, then join the strings back to rule out hash collisions.
    candidates = build_signatures(left, "_left").join(
        build_signatures(right, "_right"), "_signature"
    )
    matches = right.selectExpr(
        *blocking_key, f"{row_hash_sql} AS _right", f"{text_column} AS match"
    )
    return (
        candidates.select("_left", "_right")
        .distinct()
        .join(
            left.selectExpr(*blocking_key, text_column, f"{row_hash_sql} AS _left"),
            "_left",
        )
        .join(matches, ["_right", *blocking_key])
        .selectExpr(
            *blocking_key,
            text_column,
            "match",
            f"levenshtein({text_column}, match, 1) AS distance",
        )
        .filter("distance >= 0")
    )


def _compute_deletion_hashes(texts: pa.Array) -> pa.Array:
    """Hash each string and each of its distinct single-character deletions.

    Each deletion's polynomial hash is derived from two prefix sums, so the cost is linear in the length.
    A zero sentinel is appended to every string; deleting it yields the hash of the string itself.
    """
    strings = texts.to_pylist()
    sizes = np.fromiter((len(s) + 1 for s in strings), np.int64, len(strings))
    ends = np.cumsum(sizes)
    codes = np.frombuffer(
        "".join(s + " " for s in strings).encode("utf-32-le"), np.uint32
    ) + np.uint64(1)
    codes[ends - 1] = 0

    start_indices = np.repeat(ends - sizes, sizes)
    end_indices = np.repeat(ends, sizes)
    powers = np.cumprod(np.full(sizes.max(initial=0), _HASH_BASE, np.uint64))
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(codes * powers[np.arange(len(codes)) - start_indices])
    )
    prefix_hashes = prefix_sums[:-1] - prefix_sums[start_indices]
    suffix_hashes = prefix_sums[end_indices] - prefix_sums[1:]
    hashes = prefix_hashes + suffix_hashes * np.uint64(pow(_HASH_BASE, -1, 1 << 64))

    # Deleting any one of a run of repeated characters gives the same string, so keep only the last deletion.
    distinct_mask = (codes != np.roll(codes, -1)) | (codes == 0)
    offsets = np.append(0, np.cumsum(distinct_mask)[ends - 1]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, hashes[distinct_mask].view(np.int64))
