"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

Anchors are scored against the candidates in two blockwise passes, using exact Kronecker-packed inner products.
The first pass scores only candidates with the anchor's label and selects its positives. Their scores define the
ranges in which the second pass searches for negatives. Each block emits only its local top-k results.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.llm import vectors
from levyline.llm.packed_products import PackedCandidates
from levyline.operators.skew import top_n_per_key
from levyline.sources.scratch import materialize

_POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_TRIPLET_COLUMNS = (*_POSITIVE_COLUMNS, "negative_id", "negative_score")


@dataclass(frozen=True)
class MiningConfig:
    """The number of ``positives`` to mine per anchor and ``negatives`` to mine per positive.

    A negative must score between ``lowest_percent`` and ``highest_percent`` of its positive's score, inclusive.
    Candidates above that range are likely to be mislabelled, and those below it are too easy.
    """

    positives: int = 5
    negatives: int = 5
    lowest_percent: int = 80
    highest_percent: int = 100

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive score range for negatives. The range is empty if ``positive_score`` is below zero."""
        return (
            -(-self.lowest_percent * positive_score // 100),
            self.highest_percent * positive_score // 100,
        )


def prepare_labelled_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Materialize ``vec_id``, ``label`` and ``vector`` for valid rows, quantizing components to ``floor(scale * x)``.

    Rows with a null id, label or embedding are excluded, as are those with a null or non-finite component.
    Duplicate ids are resolved by keeping the smallest row by label and vector. Other columns are dropped.
    """
    valid_df = embeddings.filter(vectors.is_finite() & F.col("label").isNotNull())
    quantized = valid_df.select("vec_id", "label", vectors.quantize_embedding(scale))
    return materialize(vectors.deduplicate_by_id(quantized, "label", "vector"))


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    mining: MiningConfig = MiningConfig(),
    block_rows: int = 16_384,
) -> DataFrame:
    """Mine hard negatives for each anchor-positive pair. Both inputs come from ``prepare_labelled_vectors``.

    Scores are inner products, with shorter vectors zero-padded. Candidates are ranked by descending score, then
    ascending id. An anchor's positives are the top-ranked other rows with its label. Returns ``anchor_id``,
    ``positive_id``, a 1-based ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. If there
    are fewer positives or negatives than requested, all are returned, so empty input produces no rows. The
    job fails if the score of a positive overflows a bigint.
    """
    anchors = materialize(anchors.select("vec_id", "label", "vector"))
    blocks = vectors.assign_blocks(
        candidates.select("vec_id", "label", "vector"), block_rows
    )

    def search_blocks(
        queries: DataFrame, search_fn, columns: tuple[str, ...]
    ) -> DataFrame:
        def search_block(query_batch: pa.Table, block: pa.Table) -> pa.Table:
            return _to_arrow_table(
                search_fn(_AnchorCandidateBlock(query_batch, block), mining), columns
            )

        return vectors.against_each_block(
            queries,
            *blocks,
            search_block,
            ", ".join(f"{name} bigint" for name in columns),
        )

    positive_candidates = search_blocks(anchors, _find_positives, _POSITIVE_COLUMNS)
    positives = (
        top_n_per_key(
            positive_candidates,
            ["anchor_id"],
            "positive_score DESC, positive_id",
            mining.positives,
            "rank",
        )
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.expr("collect_list(array(positive_id, positive_score)) AS positives"))
    )
    negative_candidates = search_blocks(
        materialize(anchors.join(positives, "vec_id")),
        _find_negatives,
        _TRIPLET_COLUMNS,
    )
    ranked = top_n_per_key(
        negative_candidates,
        ["anchor_id", "positive_id"],
        "negative_score DESC, negative_id",
        mining.negatives,
        "rank",
    )
    return ranked.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


class _AnchorCandidateBlock:
    """A batch of anchors and a block of candidates sorted by id, with labels of any type encoded as integers."""

    def __init__(self, anchors: pa.Table, candidates: pa.Table):
        candidates = candidates.sort_by("vec_id")
        self.anchors = anchors
        self.ids = candidates["vec_id"].to_numpy()
        self.anchor_ids = anchors["vec_id"].to_numpy()
        self.anchor_vectors, self.vectors = vectors.to_matrices(
            anchors["vector"], candidates["vector"]
        )
        distinct_labels = pc.unique(anchors["label"])
        self.anchor_labels, self.labels = (
            pc.index_in(table["label"], distinct_labels).fill_null(-1).to_numpy()
            for table in (anchors, candidates)
        )


def _find_positives(
    meeting: _AnchorCandidateBlock, mining: MiningConfig
) -> Iterator[tuple]:
    for label in np.intersect1d(meeting.anchor_labels, meeting.labels):
        anchor_mask = meeting.anchor_labels == label
        candidate_mask = meeting.labels == label
        candidate_ids = meeting.ids[candidate_mask]
        anchors = meeting.anchor_vectors[anchor_mask]
        packed = PackedCandidates(meeting.vectors[candidate_mask], anchors)
        for anchor_id, anchor in zip(
            meeting.anchor_ids[anchor_mask], anchors, strict=True
        ):
            scores = packed.scores(anchor)
            top_indices = _best(
                scores, np.flatnonzero(candidate_ids != anchor_id), mining.positives
            )
            yield anchor_id, candidate_ids[top_indices], scores[top_indices]


def _find_negatives(
    meeting: _AnchorCandidateBlock, mining: MiningConfig
) -> Iterator[tuple]:
    packed = PackedCandidates(meeting.vectors, meeting.anchor_vectors)
    for anchor_index, positives in enumerate(meeting.anchors["positives"].to_pylist()):
        scores = packed.scores(meeting.anchor_vectors[anchor_index])
        score_ranges = [mining.window(score) for _, score in positives]
        eligible = np.flatnonzero(
            (scores >= min(score_ranges)[0])
            & (meeting.labels != meeting.anchor_labels[anchor_index])
        )
        for positive, (min_score, max_score) in zip(
            positives, score_ranges, strict=True
        ):
            top_indices = _best(
                scores,
                eligible[
                    (min_score <= scores[eligible]) & (scores[eligible] <= max_score)
                ],
                mining.negatives,
            )
            if len(top_indices):
                yield meeting.anchor_ids[anchor_index], *positive, meeting.ids[
                    top_indices
                ], scores[top_indices]


def _best(scores: np.ndarray, indices: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` indices by score, breaking ties by lowest index. ``indices`` must be sorted ascending."""
    if len(indices) > k:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]


def _to_arrow_table(
    results: Iterator[tuple], column_names: tuple[str, ...]
) -> pa.Table:
    """Build a table from tuples of scalars followed by equal-length arrays, repeating the scalars for each row."""
    chunks = [np.empty((len(column_names), 0), np.int64)]
    for values in results:
        chunks.append(np.empty((len(column_names), len(values[-1])), np.int64))
        try:
            for column, value in zip(chunks[-1], values, strict=True):
                column[:] = value
        except OverflowError as error:
            raise OverflowError(
                f"A score of the anchor {values[0]} does not fit a bigint"
            ) from error
    return pa.table(list(np.hstack(chunks)), names=column_names)
