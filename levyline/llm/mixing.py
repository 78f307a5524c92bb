"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Each source's documents get consecutive intervals whose lengths are their expected copy counts. The intervals are
shifted by one random offset, and a document is emitted once for every integer in its interval. Each copy count is
therefore its expected value rounded up or down. Because documents are ordered by size, the sampled word count
differs from the target by at most about one document.

The running sum is computed at three levels (block, size class, source), so no task sorts an entire source.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from levyline.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Copy counts use fixed-point arithmetic so that their sums do not depend on the order of addition.
_FIXED_POINT_SCALE = 1 << 24
_CLASSES_PER_DOUBLING = 16
_BLOCKS_PER_CLASS = 1 << 12
_BLOCK_KEYS = ["source", "size_class", "salt"]
# Encode the source name as a non-null join key.
_SOURCE_KEY = "nvl(concat('+', source), '') AS source"


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, as a bigint. Returns 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def compute_source_targets(
    sources: DataFrame, fraction: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Add a ``target`` column to ``sources``, which has one row per source with ``source_size`` and ``weight``.

    A budget of ``fraction`` times the total size is allocated by weight. Each target is capped at ``max_repeats``
    times its source size, and the excess is redistributed by weight. Sources without a positive weight get 0.
    The sources are sorted in a single task, which scales to a few million of them.
    """
    capped = sources.withColumns(
        {
            "_weight": F.expr("if(weight > 0, double(weight), 0)"),
            "_cap": F.expr(f"if(weight > 0, {max_repeats} * source_size, 0)"),
        }
    )
    # Water-filling: for each row, compute the allocation per unit of weight if only the preceding sources were
    # capped. No candidate level exceeds the true level and one equals it, so take the maximum.
    saturation_window = Window.orderBy(F.try_divide("_cap", "_weight"), "source")
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = fraction * F.sum("source_size").over(
        full_window
    ) - _exclusive_running_sum("_cap", saturation_window)
    level = F.try_divide(
        remaining_budget,
        F.sum("_weight").over(full_window)
        - _exclusive_running_sum("_weight", saturation_window),
    )
    target = F.least("_cap", F.col("_weight") * F.max("_level").over(full_window))
    return capped.withColumn("_level", level).select(
        *sources.columns, target.alias("target")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``size``, its source's ``source_size`` and ``target``, and its ``copies``.

    ``weights`` has a ``weight`` per ``source``. Duplicate entries are summed, and missing sources are not
    sampled. Null is treated as a regular source, and null text has size 0. A source with no words yields
    no copies. Duplicate rows are sampled separately. The result depends only on the input rows and the
    ``seed``, and empty input produces no rows.
    """
    return _systematic_sample(
        docs, F.col("doc_id"), weights, fraction, max_repeats, seed
    ).withColumnRenamed("carried", "doc_id")


def mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Emit each document, with all columns, as many times as ``plan_mix`` specifies. Documents are shuffled once."""
    plan = _systematic_sample(docs, F.struct("*"), weights, fraction, max_repeats, seed)
    return plan.select("carried", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "carried.*"
    )


def _systematic_sample(
    docs: DataFrame,
    payload: Column,
    weights: DataFrame,
    fraction: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    keyed_docs = docs.select(
        payload.alias("carried"),
        F.expr(_SOURCE_KEY),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot"),
    ).selectExpr(
        "*",
        f"nvl(int(log2(size + 1) * {_CLASSES_PER_DOUBLING}), 0) AS size_class",
        f"lot & {_BLOCKS_PER_CLASS - 1} AS salt",
    )
    blocks = materialize(
        keyed_docs.groupBy(*_BLOCK_KEYS).agg(
            F.count("*").alias("members"), F.sum("size").alias("words")
        )
    )
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("size", "lot")
    return (
        keyed_docs.join(
            _compute_block_offsets(blocks, weights, fraction, max_repeats, seed),
            _BLOCK_KEYS,
        )
        .withColumn(
            "before",
            F.col("block_start") + _exclusive_running_sum("expected", block_window),
        )
        .withColumn(
            "copies",
            F.expr(
                f"int((before + expected) DIV {_FIXED_POINT_SCALE} - before DIV {_FIXED_POINT_SCALE})"
            ),
        )
        .select("carried", "size", "source_size", "target", "copies")
    )


def _compute_block_offsets(
    blocks: DataFrame, weights: DataFrame, fraction: float, max_repeats: int, seed: int
) -> DataFrame:
    """Compute each block's start offset within its source and the ``expected`` copy count per document."""
    size_classes = blocks.groupBy("source", "size_class").agg(
        *(F.sum(name).alias(name) for name in ("members", "words"))
    )
    weighted_sources = (
        size_classes.groupBy("source")
        .agg(F.sum("words").alias("source_size"))
        .join(
            weights.groupBy(F.expr(_SOURCE_KEY)).agg(F.sum("weight").alias("weight")),
            "source",
            "left",
        )
    )
    sources = compute_source_targets(
        weighted_sources, fraction, max_repeats
    ).selectExpr(
        "*",
        f"coalesce(bigint(round(try_divide(target, source_size) * {_FIXED_POINT_SCALE})), 0) AS expected",
        f"pmod(xxhash64({seed}, source), {_FIXED_POINT_SCALE}) AS random_offset",
    )
    source_window = Window.partitionBy("source").orderBy("size_class")
    class_window = Window.partitionBy("source", "size_class").orderBy("salt")
    class_offsets = size_classes.select(
        "source",
        "size_class",
        _exclusive_running_sum("members", source_window).alias("in_earlier_classes"),
    )
    preceding_count = F.col("in_earlier_classes") + _exclusive_running_sum(
        "members", class_window
    )
    return (
        blocks.join(
            materialize(class_offsets.join(sources, "source")), ["source", "size_class"]
        )
        .withColumn(
            "block_start", F.col("random_offset") + preceding_count * F.col("expected")
        )
        .select(*_BLOCK_KEYS, "block_start", "expected", "source_size", "target")
    )


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
