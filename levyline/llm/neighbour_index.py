"""Approximate nearest neighbour search by cosine similarity, using one HNSW graph per shard.

Rows are partitioned into shards of bounded size, and one task builds each shard's graph. The index is a regular
table, so it can be written to Parquet and reused. Each query traverses a small part of every shard's graph,
the candidate nodes are scored exactly, and Spark merges the per-shard top-k results.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.llm import vectors
from levyline.llm.batches import offsets
from levyline.llm.small_world import NO_NODE, HnswGraph
from levyline.llm.training import bounded_sample
from levyline.operators.skew import top_n_per_key
from levyline.sources.scratch import materialize

# Any wider beam would cost more than scanning a shard.
_BEAM_WIDTHS = (64, 96, 144, 216, 324, 486, 729, 1024)
# Cosine similarities within this tolerance count as ties when measuring recall.
_ROUNDING_TOLERANCE = 1e-15
_CALIBRATION_QUERIES = 128
# Size limit for one vectorized search batch: number of queries times beam width.
_BATCH_ENTRIES = 32_768


def prepare_nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    """Materialize the ``vec_id`` and ``embedding`` of all valid rows, dropping other columns.

    Rows are filtered out if the id is null, or if the embedding is null, empty, all zeros or has a null or
    non-finite component. Duplicate ids keep their smallest embedding.
    """
    valid_df = embeddings.filter(
        vectors.is_finite() & F.expr("exists(embedding, x -> x != 0)")
    )
    return materialize(vectors.deduplicate_by_id(valid_df, "embedding"))


def build_index(
    df: DataFrame, num_links: int = 16, beam_width: int = 32, shard_rows: int = 65_536
) -> DataFrame:
    """Build and materialize a sharded HNSW index over the output of ``prepare_nonzero_vectors``.

    The index has one row per ``node`` and shard (``block``), holding the node's ``embedding`` and a flat array of
    its ``neighbours`` on all layers. Identical embeddings in a shard share one node with sorted ``vec_ids``, so
    duplicates cannot fill each other's neighbour lists. Each inserted node gets ``num_links`` links per layer,
    chosen from the ``beam_width`` nearest nodes found for it.
    """

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        embeddings = vectors.to_matrix(shard["embedding"])
        _, group_ids = np.unique(
            embeddings.view(f"V{embeddings.strides[0]}").ravel(), return_inverse=True
        )
        node_ids = np.random.default_rng(0).permutation(group_ids.max() + 1)[group_ids]
        row_order = node_ids.argsort(kind="stable")
        node_offsets = offsets(np.bincount(node_ids))
        first_rows = row_order[node_offsets[:-1]]
        graph = HnswGraph.build(
            _NormalizedVectors(embeddings[first_rows]).points, num_links, beam_width
        )
        node_columns = {
            "node": np.arange(len(first_rows), dtype=np.int32),
            "links": np.full(len(first_rows), num_links, np.int32),
            "vec_ids": pa.ListArray.from_arrays(
                node_offsets, shard["vec_id"].to_numpy()[row_order]
            ),
            "neighbours": pa.ListArray.from_arrays(graph.offsets, graph.neighbours),
        }
        return pa.table(
            {name: shard[name].take(first_rows) for name in ("block", "embedding")}
            | node_columns
        )

    sharded_df, num_shards = vectors.assign_blocks(df, shard_rows)
    dtype = df.schema["embedding"].dataType.simpleString()
    schema = f"block int, embedding {dtype}, node int, links int, vec_ids array<bigint>, neighbours array<int>"
    return materialize(
        sharded_df.repartitionById(num_shards, "block")
        .groupBy("block")
        .applyInArrow(build_shard, schema)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 5, min_recall: float = 0.95
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query, or all rows if there are fewer.

    Queries must come from ``prepare_nonzero_vectors``. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and
    ``score``, the double-precision cosine similarity of the original embeddings. Shorter embeddings are
    zero-padded. Ties go to the smaller id, and the query's own id is excluded. The result is empty if there are
    no queries or no indexed rows.

    The required beam width depends on the data, so each task calibrates it on 128 of its queries, widening the
    beam until graph search reaches ``min_recall`` against a full scan of the shard. If a width of 1,024 is not
    enough, the task falls back to a full scan for all its queries.
    """
    return _search_and_merge_shards(
        index, queries, k, lambda searcher: searcher.search(min_recall)
    )


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    results: DataFrame,
    k: int = 5,
    max_queries: int = 500,
) -> float:
    """Compute recall@k of ``results`` on a random sample of at most ``max_queries`` queries.

    Ground truth comes from a full scan of the index. A row that ties with the k-th neighbour counts as a hit.
    """
    sample_df = materialize(bounded_sample(queries, max_queries))
    exact_df = _search_and_merge_shards(
        index.drop("neighbours"), sample_df, k, lambda searcher: searcher.scan()
    )
    thresholds_df = exact_df.groupBy("query_id").agg(
        F.min("score").alias("bar"), F.count("*").alias("wanted")
    )
    per_query = thresholds_df.join(results, "query_id", "left").groupBy(
        "query_id", "wanted"
    )
    hits_df = per_query.agg(
        F.expr(f"count_if(score >= bar - {_ROUNDING_TOLERANCE}) AS reached")
    )
    return hits_df.selectExpr("coalesce(sum(reached) / sum(wanted), 1)").first()[0]


class _NormalizedVectors:
    """Embeddings as safely scaled doubles (``values``), with their norms (``lengths``) and unit vectors (``points``)."""

    def __init__(self, matrix: np.ndarray):
        # Scaling by a power of two is exact, so cosine similarities are unchanged.
        self.values = np.ldexp(
            matrix,
            -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1],
            dtype=np.float64,
        )
        self.lengths = np.sqrt(_sum_in_order(np.square(self.values)))
        self.points = (self.values / self.lengths[:, None]).astype(np.float32)


class _ShardSearcher:
    """Searches one shard for a set of queries, returning the top ``k`` nodes and scores per query."""

    def __init__(self, queries: pa.Table, nodes: pa.Table, k: int):
        matrices = vectors.to_matrices(queries["embedding"], nodes["embedding"])
        self._queries, self._nodes = map(_NormalizedVectors, matrices)
        self._table = nodes
        self._count = min(k, len(nodes))
        self._first_ids = pc.list_element(nodes["vec_ids"], 0).to_numpy()
        self._everyone = np.arange(len(queries))

    def walk(
        self, beam_width: int, query_rows: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search over the HNSW graph."""
        adjacency = self._table["neighbours"].combine_chunks()
        num_links = self._table["links"][0].as_py()
        graph = HnswGraph(
            self._nodes.points,
            adjacency.values.to_numpy(),
            adjacency.offsets.to_numpy(),
            num_links,
        )
        return self._best(
            lambda batch: graph.search(self._queries.points[batch], beam_width),
            beam_width,
            query_rows,
        )

    def scan(
        self, query_rows: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a brute-force search over all nodes."""

        def find_top_nodes(batch: np.ndarray) -> np.ndarray:
            similarities = (
                self._queries.values[batch] @ self._nodes.values.T / self._nodes.lengths
            )
            return np.argpartition(similarities, -self._count, axis=1)[
                :, -self._count :
            ]

        return self._best(find_top_nodes, _BATCH_ENTRIES // 16, query_rows)

    def search(self, min_recall: float) -> tuple[np.ndarray, np.ndarray]:
        """Search with the narrowest beam that reaches ``min_recall`` on a query sample, or fall back to a full scan."""
        sample_rows = np.random.default_rng(0).permutation(self._everyone)[
            :_CALIBRATION_QUERIES
        ]
        thresholds = self.scan(sample_rows)[1][:, -1:] - _ROUNDING_TOLERANCE
        for beam_width in _BEAM_WIDTHS:
            if (
                beam_width >= self._count
                and np.mean(self.walk(beam_width, sample_rows)[1] >= thresholds)
                >= min_recall
            ):
                return self.walk(beam_width)
        return self.scan()

    def _best(
        self, get_candidates: Callable, width: int, query_rows: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        query_rows = self._everyone if query_rows is None else query_rows
        step = max(_BATCH_ENTRIES // width, 1)
        results = []
        for batch in np.split(query_rows, range(step, len(query_rows), step)):
            nodes = get_candidates(batch)
            dot_products = _sum_in_order(
                self._nodes.values[nodes] * self._queries.values[batch, None]
            )
            cosines = dot_products / (
                self._queries.lengths[batch, None] * self._nodes.lengths[nodes]
            )
            scores = np.where(nodes == NO_NODE, -np.inf, cosines)
            order = np.lexsort((self._first_ids[nodes], -scores))[:, : self._count]
            results.append(
                [
                    np.take_along_axis(values, order, axis=1)
                    for values in (nodes, scores)
                ]
            )
        return tuple(map(np.vstack, zip(*results, strict=True)))


def _search_and_merge_shards(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    search_fn: Callable[[_ShardSearcher], tuple],
) -> DataFrame:
    """Run ``search_fn`` on each shard and merge the results into the top ``k`` per query.

    Fetches ``k + 1`` nodes per shard and ids per node, because one of them may be the query itself.
    """
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_ids": pa.list_(pa.int64()), "score": pa.float64()}
    )

    def search_shard(batch: pa.Table, nodes: pa.Table) -> pa.Table:
        if not len(batch) or not len(nodes):
            return schema.empty_table()
        batch = batch.sort_by("vec_id")
        nodes = nodes.sort_by("node")
        top_nodes, scores = search_fn(_ShardSearcher(batch, nodes, k + 1))
        valid = top_nodes != NO_NODE
        ids = pc.list_slice(nodes["vec_ids"], 0, k + 1)
        return pa.table(
            [
                batch["vec_id"].take(valid.nonzero()[0]),
                ids.take(top_nodes[valid]),
                scores[valid],
            ],
            schema=schema,
        )

    num_shards = index.selectExpr("coalesce(max(block), 0) + 1").first()[0]
    matches_df = vectors.against_each_block(
        queries,
        index,
        num_shards,
        search_shard,
        "query_id bigint, vec_ids array<bigint>, score double",
    )
    pairs_df = matches_df.selectExpr(
        "query_id", "explode(vec_ids) AS vec_id", "score"
    ).filter("vec_id != query_id")
    return top_n_per_key(
        pairs_df, ["query_id"], "score DESC, vec_id", k, "rank"
    ).select("query_id", "rank", "vec_id", "score")


def _sum_in_order(terms: np.ndarray) -> np.ndarray:
    """Sum sequentially so results are identical across shards regardless of zero padding. Overwrites ``terms``."""
    return np.cumsum(terms, axis=-1, out=terms)[..., -1]
