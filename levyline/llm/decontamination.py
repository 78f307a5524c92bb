"""Detect benchmark passages in training documents with spaced seeds, using only DataFrame operations.

A spaced seed hashes only the tokens at a mask's 1 positions, so it tolerates substitutions at the 0 positions.
The masks form a lossless family: for any arrangement of the allowed substitutions within a window, at least one
mask placement avoids them all (Kucherov, Noé and Roytberg, "Multiseed lossless filtration", 2005). A seed shared
by a document and a benchmark item gives a candidate alignment, which is then verified token by token.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.llm.joins import (
    attach,
    broadcast_if_small,
    document_key,
    fits_broadcast,
    join_lookup_table,
)
from levyline.operators.skew import salted_lookup_join
from levyline.sources.scratch import materialize, saved_alone

# Scripts written without spaces between words: Thai and Lao, Burmese, Khmer, kana, and Chinese characters.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_WORD_CHARACTER = r"\p{L}\p{M}\p{N}"
_TOKEN_PATTERN = (
    f"[a-z[{_WORD_CHARACTER}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[{_WORD_CHARACTER}]"
)
# Bloom filter size in 64-bit words. The false positive rate is about 1% with five million benchmark seeds.
_BLOOM_FILTER_WORDS = 1 << 20
_BLOOM_BITS_PER_KEY = 4


@dataclass(frozen=True)
class SpacedSeeds:
    """Matching settings: an overlap is ``window`` consecutive item tokens with at most ``substitutions`` mismatches.

    Shorter items must match over their full length with fewer substitutions, and items shorter than every mask
    must match exactly. Raise ``min_tokens`` to skip short phrases that are too common to indicate contamination.
    """

    masks: tuple[str, ...] = ("111111", "11010111", "1010011011")
    window: int = 16
    substitutions: int = 3
    min_tokens: int = 1

    def __post_init__(self) -> None:
        if not self.is_lossless(self.window, self.substitutions):
            raise ValueError(
                f"The masks can miss {self.substitutions} substitutions in {self.window} tokens"
            )

    def is_lossless(self, length: int, substitutions: int) -> bool:
        """Return whether at least one seed still matches when any ``substitutions`` of ``length`` tokens differ."""
        placements = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(length - len(mask) + 1)
        ]
        error_masks = (
            sum(1 << pos for pos in positions)
            for positions in combinations(range(length), substitutions)
        )
        return all(
            any(not placement & error_mask for placement in placements)
            for error_mask in error_masks
        )

    def matches_needed(self, length: int) -> int:
        """Return the number of tokens that must match within one window for an item of this length."""
        length = min(length, self.window)
        substitution_counts = range(length * self.substitutions // self.window + 1)
        return length - max(
            (count for count in substitution_counts if self.is_lossless(length, count)),
            default=0,
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return every verified alignment between a document and a benchmark item ``(item_id, text)``.

    Tokens are lowercased runs of letters and digits, or single characters in scripts written without spaces.
    Each row has ``doc_id``, ``item_id``, the overlap's ``start`` and ``end`` token offsets in the document
    (zero-based, end-exclusive) and ``matched_tokens``. Null or empty texts and empty tables produce no overlaps,
    and duplicate documents or items are reported once.
    """
    return _compute_overlaps(docs, benchmark, seeds).select(
        "document.doc_id", "item_id", "start", "end", "matched_tokens"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, number of matching items and longest overlap.

    Null and empty texts are never flagged. Duplicate rows and rows with a null ID each get their own output row,
    and empty input produces no rows.
    """
    return attach(
        docs, _summarize_overlaps(docs, benchmark, seeds), column="doc_id"
    ).selectExpr(
        "row.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(longest_overlap, 0) AS longest_overlap",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop rows that overlap the benchmark, preserving all columns. An empty benchmark drops nothing."""
    return (
        attach(docs, _summarize_overlaps(docs, benchmark, seeds))
        .filter("n_items IS NULL")
        .select("row.*")
    )


@saved_alone
def _summarize_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    per_item_df = (
        _compute_overlaps(docs, benchmark, seeds)
        .groupBy("document", "item_id")
        .agg(F.expr("max(end - start) AS span"))
    )
    return per_item_df.groupBy("document").agg(
        F.count("*").alias("n_items"), F.max("span").alias("longest_overlap")
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    items_df = benchmark.select("item_id", _tokenize()).filter(
        F.size("tokens") >= max(seeds.min_tokens, 1)
    )
    items_df = items_df.withColumn("passage", F.xxhash64("tokens"))
    passages_df = materialize(items_df.select("passage", "tokens").distinct())
    alignments_df = materialize(_find_candidate_alignments(docs, passages_df, seeds))

    # Re-tokenize only the documents with a seed hit, and pass only the tokens near a hit downstream.
    candidate_docs_df = docs.select(document_key(), "text").join(
        broadcast_if_small(alignments_df.select("document")), "document", "left_semi"
    )
    excerpts_df = (
        candidate_docs_df.select("document", _tokenize())
        .join(alignments_df, "document")
        .withColumn("low", F.expr(f"greatest(first_hit - {seeds.window}, -shift, 0)"))
        .withColumn(
            "excerpt",
            F.expr(f"slice(tokens, shift + low + 1, last_hit + {seeds.window} - low)"),
        )
        .drop("tokens")
    )
    pairs_df = join_lookup_table(
        excerpts_df,
        passages_df,
        "passage",
        "document",
        "16 * size(tokens) + length(array_join(tokens, ''))",
    )
    item_ids_df = materialize(items_df.select("passage", "item_id").distinct())
    return join_lookup_table(
        materialize(_verify_alignments(pairs_df, seeds)),
        item_ids_df,
        "passage",
        "document",
    )


def _find_candidate_alignments(
    docs: DataFrame, passages_df: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Find each passage's candidate start offsets in a document (``shift``), with the first and last hit for each."""
    # A passage shorter than every mask is its own seed, so documents also need a contiguous mask of each such length.
    is_short = F.size("tokens") < min(map(len, seeds.masks))
    short_lengths = sorted(
        passages_df.filter(is_short).agg(F.collect_set(F.size("tokens"))).first()[0]
    )
    passage_seeds_df = _compute_seed_hashes(passages_df, "passage", seeds.masks)
    for length in short_lengths:
        passage_seeds_df = passage_seeds_df.union(
            _compute_seed_hashes(
                passages_df.filter(F.size("tokens") == length),
                "passage",
                ["1" * length],
            )
        )
    passage_seeds_df = materialize(passage_seeds_df.withColumnRenamed("place", "hit"))

    masks = [*seeds.masks, *("1" * length for length in short_lengths)]
    doc_seeds_df = _compute_seed_hashes(
        docs.select(document_key(), _tokenize()), "document", masks
    )
    if fits_broadcast(passage_seeds_df):
        hits_df = doc_seeds_df.join(F.broadcast(passage_seeds_df), "seed")
    else:
        filtered_df = materialize(_apply_bloom_filter(doc_seeds_df, passage_seeds_df))
        hits_df = salted_lookup_join(
            filtered_df, passage_seeds_df, ["seed"], ["document", "place"]
        ).filter("passage IS NOT NULL")
    grouped_hits = hits_df.groupBy(
        "document", "passage", F.expr("place - hit AS shift")
    )
    return grouped_hits.agg(
        F.min("hit").alias("first_hit"), F.max("hit").alias("last_hit")
    )


def _apply_bloom_filter(probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
    """Keep rows whose ``seed`` is in ``build_df``, plus false positives, using a fixed-size broadcast Bloom filter."""
    word_index = F.expr(f"seed & {_BLOOM_FILTER_WORDS - 1} AS word")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {32 + 6 * n}) & 63))"
        for n in range(_BLOOM_BITS_PER_KEY)
    )
    bloom_df = build_df.groupBy(word_index).agg(
        F.expr(f"bit_or({bitmask}) AS set_bits")
    )
    filtered_df = (
        probe_df.select("*", word_index)
        .join(F.broadcast(bloom_df), "word")
        .filter(f"(({bitmask}) & ~set_bits) = 0")
    )
    return filtered_df.select(*probe_df.columns)


def _verify_alignments(pairs_df: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep the alignments that have enough matching tokens within one window."""
    min_matches = F.lit(
        [seeds.matches_needed(length) for length in range(seeds.window + 1)]
    )
    match_positions = "filter(transform(excerpt, (token, i) -> if(token = get(tokens, low + i), i, -1)), i -> i >= 0)"
    is_window_start = f"get(agreeing, i + needed - 1) - place < {seeds.window}"
    return (
        pairs_df.withColumn(
            "needed", min_matches[F.least(F.size("tokens"), F.lit(seeds.window))]
        )
        .withColumn("agreeing", F.expr(match_positions))
        .withColumn(
            "openers",
            F.expr(
                f"transform(agreeing, (place, i) -> if({is_window_start}, i, NULL))"
            ),
        )
        .withColumn(
            "span",
            F.expr(
                "(array_min(openers) AS head, array_max(openers) + needed - 1 AS tail)"
            ),
        )
        .selectExpr("*", "inline(filter(array(span), found -> found.head IS NOT NULL))")
        .selectExpr(
            "document",
            "passage",
            "shift + low + agreeing[head] AS start",
            "shift + low + agreeing[tail] + 1 AS end",
            "tail - head + 1 AS matched_tokens",
        )
    )


def _compute_seed_hashes(
    df: DataFrame, key_col: str, masks: Sequence[str]
) -> DataFrame:
    """Compute one ``seed`` hash per mask at every offset (``place``) in ``tokens`` where the mask fits."""
    hash_exprs = []
    for mask in masks:
        selected_tokens = ", ".join(
            f"get(tokens, place + {offset})"
            for offset, bit in enumerate(mask)
            if bit == "1"
        )
        hash_exprs.append(
            f"if(place + {len(mask)} <= size(tokens), xxhash64({int(mask, 2)}, {selected_tokens}), NULL)"
        )
    return (
        df.selectExpr(key_col, "tokens", "explode(sequence(0, size(tokens))) AS place")
        .selectExpr(
            key_col, "place", f"explode(array({', '.join(hash_exprs)})) AS seed"
        )
        .filter("seed IS NOT NULL")
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(_TOKEN_PATTERN), 0
    ).alias("tokens")
