"""Remove exact and near-duplicate lines from a corpus with MinHash LSH, using only DataFrame operations.

1. Deduplicate identical lines to their first occurrence, aggregating before and after a single shuffle.
2. Compute a MinHash signature over each distinct line's character shingles and split it into bands.
3. Compare the lines in each LSH bucket with its most central line by exact Jaccard similarity, and merge
   the matches with union-find. This resolves a cluster of copies of any size.
4. In buckets that still span several components, also verify every cross-component pair that could match.
   The resulting components are the same as those from an all-pairs comparison within every bucket.
5. Keep the first line of each connected component.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.llm.joins import (
    attach,
    broadcast_if_small,
    document_key,
    join_lookup_table,
)
from levyline.llm.signatures import compute_minhashes
from levyline.llm.similar_lines import CandidateLines
from levyline.llm.union_find import resolve_roots, union_find
from levyline.operators.skew import find_duplicates_by_key
from levyline.sources.scratch import materialize, saved_alone

# The comparison short-circuits the trim for nearly every line.
_IS_BLANK = r"line < '!' AND trim(LEADING ' \t\u000B\u000C\r' FROM line) = ''"


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters. Lines match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Shingles are ``shingle_chars`` characters long. With the default banding, over 99% of pairs at the threshold
    share a bucket, and recall is higher above it.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 12
    rows_per_band: int = 4


def drop_duplicate_lines(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one line of ``text`` per connected component across the corpus, preserving all rows and columns.

    Lines are split on ``\\n``, and characters are code points. The retained line is the first by ``doc_id`` (nulls
    last) and position in the text. Blank lines are always kept, and lines shorter than a shingle match only exact
    duplicates. Null text stays null, and empty input produces no rows. Rows with the same id and text count as one
    document and get the same result. Adds the counts ``n_lines`` and ``n_removed``, replacing any existing columns
    with those names.
    """
    blank_indices_expr = f"array_compact(transform(lines, (line, line_no) -> if({_IS_BLANK}, line_no, NULL)))"
    updated_row = (
        F.col("row")
        .withField(
            "text",
            F.expr(
                "if(lines IS NULL, NULL, array_join(transform(staying, i -> lines[i]), '\\n'))"
            ),
        )
        .withField("n_lines", F.expr("coalesce(array_size(lines), 0)"))
        .withField(
            "n_removed", F.expr("coalesce(array_size(lines) - array_size(staying), 0)")
        )
    )
    return (
        attach(docs, _select_lines_to_keep(docs, minhash), "4 * size(kept)")
        .withColumn("lines", F.split("row.text", "\n"))
        .withColumn(
            "staying",
            F.expr(f"sort_array(coalesce(kept, array()) || {blank_indices_expr})"),
        )
        .select(updated_row.alias("row"))
        .select("row.*")
    )


@saved_alone
def _select_lines_to_keep(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each ``document`` with the line numbers of its retained non-blank lines as ``kept``."""
    lines = materialize(
        _with_lsh_buckets(_get_distinct_lines(docs), minhash), compress=False
    )
    roots = _find_connected_components(docs, lines, minhash)
    retained_lines = lines.join(
        broadcast_if_small(_find_duplicate_line_ids(lines, roots)),
        "line_id",
        "left_anti",
    )
    return _collect_by_document(retained_lines, "line_no", "kept")


def _get_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return the first occurrence of each non-blank line, partitioned by the two halves of a 128-bit hash."""
    # Compute the key in its own projection; alongside the explode, it would rehash the full text for every line.
    return (
        docs.select(document_key(), "text")
        .select(
            "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .filter(f"NOT ({_IS_BLANK})")
        .groupBy(
            F.expr("xxhash64(0, line) AS high"), F.expr("xxhash64(1, line) AS low")
        )
        .agg(
            F.expr("min((document, line_no)) AS first"),
            F.any_value("line").alias("line"),
        )
        .select("high", "low", "first.document.*", "first.line_no", "line")
    )


def _with_lsh_buckets(lines: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each line's position, a new ``line_id`` and one column per band: ``bucket_0``, ``bucket_1``, etc."""
    num_hashes = minhash.bands * minhash.rows_per_band
    key_columns = lines.drop("line").columns
    bands = [
        [f"min_{index}" for index in range(band, num_hashes, minhash.bands)]
        for band in range(minhash.bands)
    ]
    return compute_minhashes(
        lines, key_columns, minhash.shingle_chars, num_hashes
    ).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.struct("unnamed", "doc_id", "text_hash").alias("document"),
        "line_no",
        *(
            F.xxhash64(F.lit(index), *band).alias(f"bucket_{index}")
            for index, band in enumerate(bands)
        ),
    )


def _find_connected_components(
    docs: DataFrame, lines: DataFrame, minhash: MinHash
) -> DataFrame:
    """Run ``union_find`` over the verified similarity edges between line ids."""
    direct_pairs, members = _find_bucket_collisions(lines)
    pairs = materialize(
        direct_pairs.unionByName(_pair_with_bucket_centres(members)).distinct()
    )
    candidates = CandidateLines(
        _texts(docs, lines, pairs), minhash.shingle_chars, minhash.threshold
    )
    roots = union_find(candidates.similar(pairs))
    member_components = materialize(
        resolve_roots(
            members.withColumn("component", F.col("line_id")),
            "component",
            roots,
            "bucket",
        )
    )
    return union_find(
        candidates.similar_across_components(member_components).union(roots)
    )


def _find_bucket_collisions(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(a, b)`` pairs for buckets of exactly two lines, and ``(bucket, line_id)`` rows for larger buckets."""
    bucket_columns = [name for name in lines.columns if name.startswith("bucket_")]
    exploded = lines.select(
        F.explode(F.array(*bucket_columns)).alias("bucket"), "line_id"
    )
    members = materialize(
        find_duplicates_by_key(
            exploded, ["bucket"], ["line_id"], len(bucket_columns) * lines.count()
        )
    )
    endpoints = F.min("line_id").alias("a"), F.max("line_id").alias("b")
    bucket_stats = materialize(
        members.groupBy("bucket").agg(*endpoints, F.count("*").alias("crowd"))
    )
    members_with_size = join_lookup_table(
        members,
        bucket_stats.filter("crowd > 2").select("bucket", "crowd"),
        "bucket",
        "line_id",
    )
    return bucket_stats.filter("crowd = 2").select("a", "b"), materialize(
        members_with_size.filter("crowd IS NOT NULL")
    )


def _pair_with_bucket_centres(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's centre: the line with the largest total bucket size, likely the original."""
    centrality = members.groupBy("line_id").agg(
        F.sum("crowd").alias("company"), F.collect_list("bucket").alias("buckets")
    )
    centres = (
        centrality.selectExpr("explode(buckets) AS bucket", "company", "line_id")
        .groupBy("bucket")
        .agg(F.max_by("line_id", "company").alias("centre"))
    )
    pairs = join_lookup_table(
        members, materialize(centres), "bucket", "line_id"
    ).filter("line_id != centre")
    return pairs.selectExpr(
        "least(line_id, centre) AS a", "greatest(line_id, centre) AS b"
    )


def _texts(docs: DataFrame, lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Materialize ``line_id`` and ``line`` for both lines of each pair. The text of other lines is never stored."""
    line_ids = materialize(
        pairs.selectExpr("explode(array(a, b)) AS line_id").distinct()
    )
    positions = materialize(
        _collect_by_document(
            lines.join(broadcast_if_small(line_ids), "line_id"),
            "(line_id, line_no)",
            "places",
        )
    )
    return materialize(
        docs.select(document_key(), "text")
        .join(broadcast_if_small(positions, "32 * size(places)"), "document")
        .select(F.split("text", "\n").alias("lines"), "places")
        .selectExpr("lines", "inline(places)")
        .selectExpr("line_id", "lines[line_no] AS line")
        .distinct()
    )


def _collect_by_document(
    lines: DataFrame, value_expr: str, output_column: str
) -> DataFrame:
    """Collect the SQL ``value_expr`` over the distinct lines of each ``document`` into the array ``output_column``.

    A document's lines are scattered across partitions, so map-side aggregation would combine almost nothing.
    Among duplicate documents only the first has distinct lines, so the keys are not skewed.
    """
    repartitioned = lines.selectExpr(
        "document.text_hash", "document", f"{value_expr} AS value"
    ).repartition("text_hash")
    # The aggregation sorts by the grouping key, and a leading numeric column resolves nearly every comparison.
    grouped = repartitioned.groupBy("text_hash", "document").agg(
        F.collect_list("value").alias(output_column)
    )
    return grouped.select("document", output_column)


def _find_duplicate_line_ids(lines: DataFrame, roots: DataFrame) -> DataFrame:
    """Materialize the ``line_id`` of every matched line except the first in each connected component."""
    components = roots.toDF("line_id", "root").union(
        roots.selectExpr("root AS line_id", "root").distinct()
    )
    positions = lines.selectExpr("line_id", "(document, line_no) AS place")
    component_lines = materialize(
        positions.join(broadcast_if_small(components), "line_id")
    )
    first_lines = component_lines.groupBy("root").agg(
        F.min_by("line_id", "place").alias("line_id")
    )
    return materialize(
        component_lines.select("line_id").join(first_lines, "line_id", "left_anti")
    )
