"""Near-duplicate detection with SimHash, using the anchor points of a covering code to find candidate pairs.

Every word in the code's space has a home anchor: a codeword within the covering radius. A fingerprint that
probes all codewords within that radius plus the distance threshold therefore reaches the home anchor of every
neighbour (Afrati et al., "Anchor-points algorithms for Hamming and edit distances using MapReduce", 2014).

A selective code over all 64 bits would need thousands of probes. However, two fingerprints within distance
``d`` have a half within ``d // 2``, so each half is covered separately by the perfect Hamming (31, 26)
code. For ``d = 3``, this takes at most 32 probes among 2**27 anchors, with no false negatives.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.llm.batches import limit_arrow_batch_size, iter_utf8_bytes
from levyline.llm.joins import attach, document_key, join_lookup_table
from levyline.llm.union_find import resolve_roots, union_find
from levyline.sources.scratch import materialize

HASH_SEED = 42
_CHECK_BITS = 5
_CODE_BITS = 2**_CHECK_BITS - 1
_COVERING_RADIUS = 1


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash as a bigint, keeping the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Text shorter than one shingle is
    hashed whole, and null or blank text has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(data, shingle_words)
                for data in iter_utf8_bytes(texts)
            ],
            pa.int64(),
        )

    return simhash(text)


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and blank texts share
    a component. Duplicate rows are preserved, and a component with only null ids has a null id. Empty input
    produces an empty result.
    """
    return _assign_components(docs, shingle_words, max_distance).selectExpr(
        "document.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per component, with all its columns, chosen by smallest id (nulls last), then text hash."""
    components_df = _assign_components(docs, shingle_words, max_distance)
    canonical_df = materialize(
        components_df.filter("document = keeper").groupBy("document").count()
    )
    joined_df = attach(docs, canonical_df)
    deduplicated_df = joined_df.filter("count = 1")
    if not canonical_df.filter("count > 1").isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            joined_df.filter("count > 1").dropDuplicates(["document"])
        )
    return deduplicated_df.select("row.*")


def build_anchor_edges(
    fingerprints: DataFrame, max_distance: int = 3, tile_side: int = 1024
) -> DataFrame:
    """Build edges ``(a, b)`` that yield the same connected components as all pairs within ``max_distance``.

    The input must be materialized, with distinct ``fingerprint`` values. Each anchor compares the fingerprints
    whose home anchor it is (``residents``) with all that probe it (``visitors``). Skewed anchors are split into
    tiles of about ``tile_side`` fingerprints per side, and each tile emits a spanning forest instead of every
    matching pair.
    """
    probes_df = _expand_to_anchors(fingerprints, _COVERING_RADIUS + max_distance // 2)
    grids_df = (
        probes_df.groupBy("anchor")
        .agg(F.count_if("at_home").alias("residents"), F.count("*").alias("visitors"))
        .filter("residents > 0 AND visitors > 1")
        .selectExpr(
            "anchor",
            f"ceil(residents / {tile_side}) AS height",
            f"ceil(visitors / {tile_side}) AS width",
        )
    )
    matched_df = join_lookup_table(
        probes_df, materialize(grids_df), "anchor", spread="fingerprint"
    ).filter("height IS NOT NULL")
    probe_tiles = "transform(sequence(0, height - 1), y -> (y, pmod(lot, width) AS x, false AS resides))"
    home_tiles = "transform(sequence(0, width - 1), x -> (pmod(lot, height) AS y, x, true AS resides))"
    tiles_df = (
        matched_df.withColumn("lot", F.xxhash64("fingerprint"))
        .selectExpr(
            "anchor",
            "fingerprint",
            f"inline({probe_tiles} || if(at_home, {home_tiles}, array())) AS (y, x, resides)",
        )
        .groupBy("anchor", "y", "x")
        .agg(
            F.expr("collect_list(fingerprint) FILTER (WHERE resides) AS residents"),
            F.expr("collect_list(fingerprint) FILTER (WHERE NOT resides) AS visitors"),
        )
    )

    def build_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [np.empty((2, 0), np.int64)]
            for tile in zip(batch["residents"], batch["visitors"], strict=True):
                home_hashes, probe_hashes = (side.values.to_numpy() for side in tile)
                distances = np.bitwise_count(
                    (home_hashes[:, None] ^ probe_hashes).view(np.uint64)
                )
                home_indices, probe_indices = np.nonzero(
                    (distances <= max_distance) & (distances > 0)
                )
                if len(home_indices):
                    forests.append(
                        _spanning_forest(
                            home_hashes[home_indices], probe_hashes[probe_indices]
                        )
                    )
            yield pa.record_batch(list(np.hstack(forests)), names=["a", "b"])

    return tiles_df.select("residents", "visitors").mapInArrow(
        build_tile_edges, "a bigint, b bigint"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and ``keeper``, the smallest document key in its component."""
    limit_arrow_batch_size(docs.sparkSession)
    hashed_df = materialize(
        docs.select(
            document_key(),
            fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    roots = union_find(materialize(build_anchor_edges(distinct_df, max_distance)))
    components_df = resolve_roots(
        distinct_df.withColumn("component", F.col("fingerprint")),
        "component",
        roots,
        spread="fingerprint",
    )
    canonical_df = materialize(
        components_df.groupBy("component").agg(F.min("first").alias("keeper"))
    )
    lookup_df = join_lookup_table(
        components_df, canonical_df, "component", spread="fingerprint"
    ).select("fingerprint", "keeper")
    return join_lookup_table(
        hashed_df, materialize(lookup_df), "fingerprint", spread="document"
    )


def _compute_fingerprint(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _expand_to_anchors(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Emit a row per fingerprint and ``anchor`` within ``radius`` of either half. ``at_home`` flags each half's nearest."""
    # Flipping any set of bits with the same syndrome as the word produces a codeword.
    flip_masks = [[] for _ in range(2**_CHECK_BITS)]
    for weight in range(radius + 1):
        for positions in combinations(range(1, _CODE_BITS + 1), weight):
            flip_masks[reduce(xor, positions, 0)].append(
                sum(1 << pos - 1 for pos in positions)
            )
    parity_checks = [
        sum((pos + 1 >> bit & 1) << pos for pos in range(_CODE_BITS))
        for bit in range(_CHECK_BITS)
    ]
    syndrome = " + ".join(
        f"bit_count(word & {check}) % 2 * {1 << bit}"
        for bit, check in enumerate(parity_checks)
    )
    syndrome_table = ", ".join(
        f"array({', '.join(map(str, group))})" for group in flip_masks
    )
    mask = 2**_CODE_BITS - 1
    halves = f"array(fingerprint & {mask}, shiftright(fingerprint, 32) & {mask})"
    return (
        fingerprints.selectExpr("fingerprint", f"posexplode({halves}) AS (half, word)")
        .selectExpr(
            "*", f"posexplode(array({syndrome_table})[{syndrome}]) AS (nearness, flip)"
        )
        .selectExpr(
            "fingerprint",
            "(word ^ flip) * 2 + half AS anchor",
            "nearness = 0 AS at_home",
        )
    )


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return a ``(2, n)`` edge array linking each connected component's smallest vertex to its other vertices."""
    vertices, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parent = np.arange(len(vertices))
    while np.ptp(roots := parent[endpoints].reshape(2, -1), axis=0).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    forest = np.stack([vertices[parent], vertices])
    return forest[:, forest[0] != forest[1]]
