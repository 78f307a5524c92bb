"""Shared utilities for embedding operators: row validation, integer quantization and blockwise query processing."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

_MIN_BLOCKS = 8
_QUERIES_PER_BLOCK = 65_536


def is_finite() -> Column:
    """Return whether ``embedding`` is non-null and has no null, NaN or infinite components."""
    return F.expr("forall(embedding, x -> abs(double(x)) < double('inf')) IS TRUE")


def quantize_embedding(scale: int, offset: int = 0) -> Column:
    """Quantize a finite ``embedding`` into a ``vector`` of ``floor(scale * x) + offset``. Fails beyond 62 bits."""
    scaled_expr = f"{scale} * double(x)"
    overflow_error_expr = "raise_error(concat('The component ', x, ' is too large for an integer vector'))"
    component_expr = f"if(abs({scaled_expr}) < {2**62}D, floor({scaled_expr}) + {offset}, {overflow_error_expr})"
    return F.expr(f"transform(embedding, x -> {component_expr}) AS vector")


def deduplicate_by_id(rows: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-null ``vec_id`` (cast to bigint), keeping the smallest tuple of ``columns``."""
    non_null_df = rows.filter("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS vec_id", *columns
    )
    return (
        non_null_df.groupBy("vec_id")
        .agg(F.min(F.struct(*columns)).alias("smallest"))
        .select("vec_id", "smallest.*")
    )


def assign_blocks(materialized_df: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Assign each row a ``block`` by hashing ``vec_id``, and return the result with the number of blocks.

    Blocks hold at most about ``block_rows`` rows. Hashing the id spreads a frequent label or vector across all blocks.
    """
    n_blocks = max(_MIN_BLOCKS, math.ceil(materialized_df.count() / block_rows))
    return (
        materialized_df.withColumn(
            "block", F.expr(f"int(pmod(xxhash64(vec_id), {n_blocks}))")
        ),
        n_blocks,
    )


def against_each_block(
    queries: DataFrame,
    rows: DataFrame,
    blocks: int,
    answer: Callable[[pa.Table, pa.Table], pa.Table],
    layout: str,
) -> DataFrame:
    """Cogroup each bounded batch of the materialized ``queries`` with each ``block`` of rows and apply ``answer``.

    Queries with a ``blocks`` array are routed only to those blocks. The rows are shuffled once per 65,536 queries.
    Either table passed to ``answer`` can be empty. ``layout`` is the output schema.
    """
    n_query_batches = max(1, math.ceil(queries.count() / _QUERIES_PER_BLOCK))

    def group_by_task(df: DataFrame, batch_expr: str, block_expr: str) -> GroupedData:
        assigned_df = (
            df.withColumn("share", F.expr(batch_expr))
            .withColumn("block", F.expr(block_expr))
            .drop("blocks")
        )
        tasks_df = assigned_df.withColumn("task", F.expr(f"share * {blocks} + block"))
        return tasks_df.repartitionById(n_query_batches * blocks, "task").groupBy(
            "task"
        )

    target_blocks_expr = (
        "blocks" if "blocks" in queries.columns else f"sequence(0, {blocks - 1})"
    )
    grouped_queries = group_by_task(
        queries,
        f"int(pmod(xxhash64(vec_id), {n_query_batches}))",
        f"explode({target_blocks_expr})",
    )
    return grouped_queries.cogroup(
        group_by_task(rows, f"explode(sequence(0, {n_query_batches - 1}))", "block")
    ).applyInArrow(answer, layout)


def to_matrix(list_array: pa.Array | pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Convert an Arrow array of numeric lists to a zero-padded matrix with one row per list."""
    lengths = pc.list_value_length(list_array).to_numpy()
    values = pc.list_flatten(list_array).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert Arrow list columns to matrices padded to the same width."""
    width = max(pc.max(pc.list_value_length(column)).as_py() or 1 for column in columns)
    return [to_matrix(column, width) for column in columns]


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
