"""Character shingling and exact similarity verification of candidate lines, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.llm.joins import join_lookup_table
from levyline.sources.scratch import materialize

# Spark's per-row overhead far exceeds its per-expression overhead, so each row holds many shingles.
HASH_COLUMNS = tuple(f"hash_{i}" for i in range(31))
_FLIPS_PER_ROW = 8
_PARITY_WORDS = 32
_TILE_SIZE = 256
_LINES_PER_TASK = 10_000


def compute_shingle_hashes(
    lines_df: DataFrame,
    key_cols: Sequence[str],
    shingle_chars: int,
    hash_function: str = "xxhash64",
) -> DataFrame:
    """Hash each shingle of ``shingle_chars`` code points in ``line`` with the SQL function ``hash_function``.

    A line's hashes fill the ``HASH_COLUMNS`` of one or more rows, and its last hash is repeated to pad the last row.
    Shingles are sliced from UTF-32, where slicing takes constant time. A line shorter than one shingle is hashed whole.
    """
    hash_exprs = [
        f"{hash_function}(substring(piece, least({4 * offset + 1}, last), {4 * shingle_chars})) AS {name}"
        for offset, name in enumerate(HASH_COLUMNS)
    ]
    stride = 4 * len(HASH_COLUMNS)
    last_start_template = f"greatest(length({{}}) - {4 * shingle_chars - 1}, 1)"
    return (
        lines_df.selectExpr(*key_cols, "nvl(encode(line, 'UTF-32'), X'') AS units")
        .selectExpr(
            "*",
            f"explode(sequence(1, {last_start_template.format('units')}, {stride})) AS at",
        )
        .selectExpr(
            *key_cols,
            f"substring(units, at, {stride + 4 * (shingle_chars - 1)}) AS piece",
        )
        .selectExpr("*", f"{last_start_template.format('piece')} AS last")
        .selectExpr(*key_cols, *hash_exprs)
    )


class CandidateLines:
    """Exact Jaccard similarity checks over a materialized DataFrame of ``line_id`` and ``line``.

    Most dissimilar pairs are pruned without reading their text. Each distinct shingle flips one bit in its line's
    parity bitmap, so the Hamming distance between two bitmaps is a lower bound on the size of the symmetric
    difference of their shingle sets.
    """

    def __init__(self, lines_df: DataFrame, shingle_chars: int, threshold: float):
        self._texts = lines_df
        self._chars = shingle_chars
        self._threshold = threshold
        self._bitmaps = materialize(self._parity_bitmaps())

    def similar(self, pairs_df: DataFrame) -> DataFrame:
        """Filter materialized pairs ``(a, b)`` to those whose similarity meets the threshold."""
        with_bitmaps_df = _join_pair_endpoints(
            pairs_df, self._bitmaps, str(8 * _PARITY_WORDS)
        )
        return self._verify(
            with_bitmaps_df.filter(self._may_link).selectExpr(
                "a", "b", "one.size + other.size AS sizes"
            )
        )

    def similar_across_components(self, members_df: DataFrame) -> DataFrame:
        """Return the similar pairs ``(a, b)`` that share a bucket but not a connected component.

        ``members_df`` is a materialized DataFrame of ``bucket``, ``line_id`` and ``component``. Lines in a bucket's
        largest component are never compared with each other. The rest are joined against the whole bucket in tiles
        of bounded size, and only pairs that pass the bitmap prefilter are verified.
        """
        unresolved_df = join_lookup_table(
            members_df, _find_unresolved_buckets(members_df), "bucket", "line_id"
        ).filter("height IS NOT NULL")
        with_bitmaps_df = join_lookup_table(
            materialize(unresolved_df),
            self._bitmaps,
            "line_id",
            "bucket",
            str(8 * _PARITY_WORDS),
        )
        # Eliminating null checks keeps the generated comparison small enough for the JVM to compile.
        with_bitmaps_df = with_bitmaps_df.fillna(0)
        hash_expr = "xxhash64(line_id)"
        outside_largest_df = with_bitmaps_df.filter("component != largest").selectExpr(
            "*",
            f"pmod({hash_expr}, height) AS y",
            "explode(sequence(0, width - 1)) AS x",
        )
        all_members_df = with_bitmaps_df.selectExpr(
            "*",
            f"pmod({hash_expr}, width) AS x",
            "explode(sequence(0, height - 1)) AS y",
        )
        return self._verify(
            outside_largest_df.alias("one")
            .join(all_members_df.alias("other"), ["bucket", "y", "x"])
            .filter(
                f"(other.component = one.largest OR one.component < other.component) AND {self._may_link}"
            )
            .selectExpr(
                "least(one.line_id, other.line_id) AS a",
                "greatest(one.line_id, other.line_id) AS b",
                "one.size + other.size AS sizes",
            )
            .distinct()
        )

    @property
    def _may_link(self) -> str:
        hamming_expr = " + ".join(
            f"bit_count(one.parity_{word} ^ other.parity_{word})"
            for word in range(_PARITY_WORDS)
        )
        return f"{hamming_expr} <= ceil({(1 - self._threshold) / (1 + self._threshold)}D * (one.size + other.size))"

    def _verify(self, pairs_df: DataFrame) -> DataFrame:
        """Filter pairs by exact Jaccard similarity, deriving the intersection size as ``sizes`` minus the union size."""
        pairs_df = materialize(pairs_df)
        with_text_df = _join_pair_endpoints(
            pairs_df, self._texts, "octet_length(line)"
        ).repartition(_estimate_num_partitions(pairs_df), "a", "b")
        lines_df = with_text_df.selectExpr(
            *pairs_df.columns, "explode(array(one.line, other.line)) AS line"
        )
        union_sizes_df = materialize(
            self._sets(lines_df, pairs_df.columns).selectExpr(
                *pairs_df.columns, "size(shingles) AS united"
            )
        )
        return union_sizes_df.filter(
            f"(sizes - united) / united >= {self._threshold}D"
        ).select("a", "b")

    def _parity_bitmaps(self) -> DataFrame:
        """Compute each line's distinct shingle count (``size``) and parity bitmap (one column per 64-bit word)."""
        slots = range(_FLIPS_PER_ROW)
        flip_exprs = []
        for slot in slots:
            shingle_expr = f"get(shingles, at + {slot})"
            flip_exprs.append(
                f"nvl(shiftright({shingle_expr}, 6) & {_PARITY_WORDS - 1}, -1) AS word_{slot}"
            )
            flip_exprs.append(
                f"nvl(shiftleft(1L, int({shingle_expr} & 63)), 0) AS bit_{slot}"
            )
        parity_aggs = []
        for word in range(_PARITY_WORDS):
            xor_expr = " ^ ".join(
                f"if(word_{slot} = {word}, bit_{slot}, 0)" for slot in slots
            )
            parity_aggs.append(F.expr(f"bit_xor({xor_expr}) AS parity_{word}"))
        return (
            self._sets(
                self._texts.repartition(
                    _estimate_num_partitions(self._texts), "line_id"
                ),
                ["line_id"],
            )
            .selectExpr(
                "*", f"explode(sequence(0, size(shingles) - 1, {_FLIPS_PER_ROW})) AS at"
            )
            .selectExpr("line_id", "bigint(size(shingles)) AS size", *flip_exprs)
            .groupBy("line_id", "size")
            .agg(*parity_aggs)
        )

    def _sets(self, lines_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Collect the distinct ``shingles`` per key. The input is already partitioned by key, so there is no shuffle."""
        # Build the arrays before aggregating. Inside the aggregate they would be interpreted and every hash boxed.
        hashes_df = compute_shingle_hashes(lines_df, key_cols, self._chars).select(
            *key_cols, F.array(*HASH_COLUMNS).alias("hashes")
        )
        return hashes_df.groupBy(*key_cols).agg(
            F.expr("array_distinct(flatten(collect_list(hashes))) AS shingles")
        )


def _join_pair_endpoints(
    pairs_df: DataFrame, lookup_df: DataFrame, payload_bytes: str
) -> DataFrame:
    """Join the lookup rows for lines ``a`` and ``b`` onto each pair as the structs ``one`` and ``other``."""
    value_cols = [name for name in lookup_df.columns if name != "line_id"]
    for join_key, salt_col, struct_name in (("a", "b", "one"), ("b", "a", "other")):
        joined_df = join_lookup_table(
            pairs_df,
            lookup_df.withColumnRenamed("line_id", join_key),
            join_key,
            salt_col,
            payload_bytes,
        )
        pairs_df = joined_df.select(
            *pairs_df.columns, F.struct(*value_cols).alias(struct_name)
        )
    return pairs_df


def _find_unresolved_buckets(members_df: DataFrame) -> DataFrame:
    """Return each multi-component bucket with its ``largest`` component and its ``height`` and ``width`` in tiles."""
    grid_exprs = (
        f"ceil((n - inside) / {_TILE_SIZE}) AS height",
        f"ceil(n / {_TILE_SIZE}) AS width",
    )
    return materialize(
        members_df.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.max("count").alias("inside"),
            F.sum("count").alias("n"),
        )
        .filter("n > inside")
        .selectExpr("bucket", "largest", *grid_exprs)
    )


def _estimate_num_partitions(materialized_df: DataFrame) -> int:
    """Estimate the partition count from the row count, as lines cost far more to process than their size suggests."""
    return max(
        materialized_df.sparkSession.sparkContext.defaultParallelism,
        materialized_df.count() // _LINES_PER_TASK,
    )
