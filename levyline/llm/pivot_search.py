"""Exact top-k inner-product search over integer vectors, pruned with a table of pivot distances.

By the triangle inequality, the distance between a query and a candidate is at least the difference of their
distances to any pivot. The largest such difference is a lower bound on the distance, which gives an upper bound
on the inner product: ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``. Candidates are scored in descending order of their
bounds until no remaining one can reach the k-th best score (Micó, Oncina and Vidal, 1994).

The same bound applies to a whole cell, the set of rows with the same nearest pivot. A query searches its own
cell first, then probes only the cells whose bound reaches its current k-th score. Pruning removes most
candidates in clustered data, but few in uniform, high-dimensional data.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.llm.batches import offsets
from levyline.llm.training import bounded_sample
from levyline.llm.vectors import (
    against_each_block,
    quantize_embedding,
    to_list_array,
    to_matrices,
    to_matrix,
    is_finite,
)
from levyline.operators.skew import top_n_per_key
from levyline.sources.scratch import materialize

# Bounds are computed in floating point, so relax them by a margin well above their rounding error.
_BOUND_TOLERANCE = 1e-9
_INITIAL_CANDIDATES = 64


@dataclass(frozen=True)
class PivotTable:
    """Pivot vectors and materialized rows of ``vec_id``, ``vector``, ``distances`` to each pivot and ``cell``."""

    pivots: np.ndarray
    rows: DataFrame


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize finite embeddings as ``floor(scale * x)``, returning only ``vec_id`` and the integer ``vector``."""
    return embeddings.filter(is_finite()).select("vec_id", quantize_embedding(scale))


def build_pivot_table(
    vectors: DataFrame, num_pivots: int = 32, sample_rows: int = 2048
) -> PivotTable:
    """Index ``(vec_id, vector)`` rows, selecting pivots farthest-first from a sample of at most ``sample_rows``.

    Shorter vectors are treated as zero-padded, and duplicate ids keep their smallest vector.
    Rows with a null id, vector or component are dropped.
    """
    valid_df = _filter_valid_vectors(vectors)
    pivots = _select_pivots_farthest_first(
        to_matrix(bounded_sample(valid_df, sample_rows).toArrow()["vector"]), num_pivots
    )
    return PivotTable(pivots, materialize(_with_distances(valid_df, pivots)))


def search(
    table: PivotTable, queries: DataFrame, k: int = 10, block_rows: int = 8192
) -> DataFrame:
    """Find the top ``k`` candidates for each ``(vec_id, vector)`` query, or all candidates if there are fewer.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id, and the query's
    own id is excluded. Queries are filtered, padded and deduplicated like the table's rows, and the result is
    empty if either input is. The job fails if a top score overflows a bigint.
    """
    query_df = materialize(
        _with_distances(_filter_valid_vectors(queries), table.pivots)
    )
    cells = CellIndex(table, block_rows)

    def search_blocks(routed_df: DataFrame) -> DataFrame:
        schema = "query_id bigint, vec_id bigint, score bigint"
        return against_each_block(
            routed_df,
            cells.rows,
            cells.blocks,
            lambda batch, rows: _search(batch, rows, k),
            schema,
        )

    def take_top_k(df: DataFrame) -> DataFrame:
        return top_n_per_key(df, ["query_id"], "score DESC, vec_id", k, "rank").select(
            "query_id", "rank", "vec_id", "score"
        )

    own_cell_df = materialize(
        take_top_k(
            search_blocks(
                query_df.withColumns(
                    {"bar": F.lit(-np.inf), "blocks": cells.own_blocks()}
                )
            )
        )
    )
    thresholds_df = own_cell_df.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "double(score) AS bar"
    )
    probe_df = materialize(
        query_df.join(thresholds_df, "vec_id", "left").fillna({"bar": -np.inf})
    )
    return take_top_k(
        search_blocks(probe_df.withColumn("blocks", cells.other_blocks())).unionByName(
            own_cell_df.drop("rank")
        )
    )


class CellIndex:
    """Tracks each cell's min and max distance to every pivot, and partitions each cell's rows into blocks.

    ``rows`` holds the rows with their assigned block, and ``blocks`` is the total number of blocks.
    """

    def __init__(self, table: PivotTable, block_rows: int):
        count = len(table.pivots)
        self._lows = np.zeros((count, count))
        self._highs = np.zeros((count, count))
        cell_sizes = np.zeros(count, int)
        grouped = table.rows.select("cell", F.posexplode("distances")).groupBy(
            "cell", "pos"
        )
        for cell, pivot, *stats in grouped.agg(
            F.min("col"), F.max("col"), F.count("*")
        ).collect():
            self._lows[cell, pivot], self._highs[cell, pivot], cell_sizes[cell] = stats
        self._starts = offsets(-(-cell_sizes // block_rows))
        self.blocks = max(int(self._starts[-1]), 1)
        start, end = self._own_range()
        self.rows = table.rows.withColumn(
            "block", start + F.pmod(F.hash("vec_id"), end - start)
        )

    def own_blocks(self) -> Column:
        """Return the block ids of the query's own ``cell``."""
        start, end = self._own_range()
        return F.when(end > start, F.sequence(start, end - 1))

    def other_blocks(self) -> Column:
        """Return the block ids of other cells whose score upper bound reaches the query's threshold (``bar``)."""
        lows, highs = self._lows, self._highs
        block_cells = np.repeat(np.arange(len(lows)), np.diff(self._starts))

        @F.arrow_udf("array<int>")
        def find_candidate_blocks(
            distance_lists: pa.Array, own_cells: pa.Array, thresholds: pa.Array
        ) -> pa.Array:
            distances = to_matrix(distance_lists, len(lows))
            gaps = [
                np.maximum(low - distances, distances - high).max(axis=1)
                for low, high in zip(lows, highs)
            ]
            # The first pivot is the origin, so distances to it are vector norms.
            squared_norms = distances[:, :1] ** 2 + highs[:, 0] ** 2
            bounds = _score_upper_bounds(
                np.stack(gaps, axis=1),
                squared_norms,
                distances.max(axis=1, keepdims=True),
            )
            mask = (bounds[:, block_cells] >= thresholds.to_numpy()[:, None]) & (
                block_cells != own_cells.to_numpy()[:, None]
            )
            return pa.ListArray.from_arrays(
                offsets(mask.sum(axis=1)), mask.nonzero()[1].astype(np.int32)
            )

        return find_candidate_blocks("distances", "cell", "bar")

    def _own_range(self) -> tuple[Column, Column]:
        block_offsets = F.lit(self._starts.tolist())
        return block_offsets[F.col("cell")], block_offsets[F.col("cell") + 1]


class CandidateBlock:
    """An in-memory block of ``PivotTable`` rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._distances = np.ascontiguousarray(distances.T)
        self._squares = np.square(vectors, dtype=np.float64).sum(axis=1)

    def best(
        self,
        query_id: int,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        bar: float = -np.inf,
    ) -> tuple:
        """Return the top ``k`` ids, their scores and the number of candidates scored.

        Candidates whose upper bound is below the score threshold ``bar`` are pruned.
        """
        squared_norm = np.square(query, dtype=np.float64).sum()
        gaps = np.abs(self._distances - distances[:, None]).max(axis=0)
        bounds = _score_upper_bounds(
            gaps, self._squares + squared_norm, distances.max()
        )
        if squared_norm * self._squares.max() >= 2.0**124:
            # Use arbitrary-precision Python integers to avoid int64 overflow.
            query = query.astype(object)
        pending = np.flatnonzero((bounds >= bar) & (self._ids != query_id))
        pending = pending[np.argsort(-bounds[pending])]
        ids = scores = np.empty(0, np.int64)
        num_scored = 0
        while len(pending):
            batch, pending = np.split(pending, [max(_INITIAL_CANDIDATES, num_scored)])
            num_scored += len(batch)
            batch_scores = self._vectors[batch] @ query
            if len(scores) == k:
                batch = batch[batch_scores >= scores[-1]]
                batch_scores = batch_scores[batch_scores >= scores[-1]]
            ids = np.concatenate([ids, self._ids[batch]])
            scores = np.concatenate([scores, batch_scores])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(scores) == k:
                pending = pending[bounds[pending] >= scores[-1]]
        return ids, scores, num_scored


def compute_pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance from each vector to each pivot."""
    padded = np.pad(
        pivots.astype(np.float64), ((0, 0), (0, vectors.shape[1] - pivots.shape[1]))
    )
    return np.stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in padded], axis=1
    )


def _score_upper_bounds(
    gaps: np.ndarray, squared_norms: np.ndarray, max_distance: np.ndarray | float
) -> np.ndarray:
    """Compute inner-product upper bounds from each pair's distance lower bound (``gaps``) and sum of squared norms."""
    min_distances = np.maximum(
        gaps - _BOUND_TOLERANCE * (np.abs(gaps) + max_distance), 0
    )
    return (squared_norms * (1 + _BOUND_TOLERANCE) - min_distances**2) / 2


def _search(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if queries.num_rows and rows.num_rows:
        query_arrays, candidate_arrays = (
            (table["vec_id"].to_numpy(), vectors, to_matrix(table["distances"]))
            for table, vectors in zip(
                (queries, rows),
                to_matrices(queries["vector"], rows["vector"]),
                strict=True,
            )
        )
        block = CandidateBlock(*candidate_arrays)
        for query_id, query, distances, threshold in zip(
            *query_arrays, queries["bar"].to_numpy(), strict=True
        ):
            ids, scores, _ = block.best(query_id, query, distances, k, threshold)
            if not all(-(2**63) <= score < 2**63 for score in scores.tolist()):
                raise OverflowError(
                    f"A score of the query {query_id} does not fit a bigint"
                )
            results.append(
                np.stack([np.full_like(ids, query_id), ids, scores.astype(np.int64)])
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return valid_df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )


def _with_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    @F.arrow_udf("distances array<double>, cell int")
    def assign_cells(batch: pa.Array) -> pa.Array:
        distances = compute_pivot_distances(to_matrix(batch, pivots.shape[1]), pivots)
        # The origin is close to every vector, so it only gets a cell when it is the sole pivot.
        first_pivot = min(1, len(pivots) - 1)
        cells = (first_pivot + distances[:, first_pivot:].argmin(axis=1)).astype(
            np.int32
        )
        return pa.StructArray.from_arrays(
            [to_list_array(distances), cells], ["distances", "cell"]
        )

    deduplicated_df = vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return deduplicated_df.withColumn("measured", assign_cells("vector")).select(
        "vec_id", "vector", "measured.*"
    )


def _select_pivots_farthest_first(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Start with the origin, then repeatedly add the vector farthest from its nearest selected pivot."""
    pivots = [np.zeros(sample.shape[1], sample.dtype)]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < num_pivots and min_distances.max(initial=0) > 0:
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.stack(pivots)
