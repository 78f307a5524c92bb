"""MinHash signatures from one hash per shingle, using only DataFrame operations.

Implements one-permutation hashing with optimal densification (Shrivastava, 2017). A hash's leading bits assign it
to one of 64 bins. Each permutation probes the bins in its own random order and takes the smallest hash in the
first non-empty bin. Every order starts at a different bin, so a long line gets each MinHash value from a different
shingle, while a short line resamples its few shingles independently. LSH banding relies on this: with correlated
orders, one differing shingle in a small set can be a minimum in every band, leaving the pair with no shared bucket.

Each row's hashes are sorted once for all bins. The index of a bin's smallest hash equals the number of hashes in
earlier bins, and these prefix counts are computed for all 64 bins in parallel, using one bit per bin.
"""

import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.llm.similar_lines import HASH_COLUMNS, compute_shingle_hashes

BIN_BITS = 6
BINS = 1 << BIN_BITS
_RANKS = range(1, len(HASH_COLUMNS) + 1)
_COUNT_BIT_POSITIONS = range(len(HASH_COLUMNS).bit_length())
_BYTES_PER_WORD = 8
_BYTE_LSB_MASK = 0x0101010101010101
_LINEAR_PROBE_BINS = 3


def compute_minhashes(
    lines: DataFrame, key_cols: Sequence[str], shingle_chars: int, num_perms: int
) -> DataFrame:
    """Compute ``num_perms`` 32-bit MinHash values (``min_0``, ``min_1``, ...) for each key's ``line``.

    Each group of 64 values uses a separate sketch of bins. Sketches after the first rehash the shingle hashes.
    """
    sketches = range(math.ceil(num_perms / BINS))
    return (
        compute_shingle_hashes(lines, key_cols, shingle_chars, "hash")
        .selectExpr(*key_cols, *map(_sorted_hashes_sql, sketches))
        .selectExpr(
            "*",
            *(_bin_index_sql(sketch, rank) for sketch in sketches for rank in _RANKS),
        )
        .selectExpr(
            "*",
            *(
                _count_bit_plane_sql(sketch, bit)
                for sketch in sketches
                for bit in _COUNT_BIT_POSITIONS
            ),
        )
        .selectExpr(
            "*",
            *(
                _packed_counts_sql(sketch, offset)
                for sketch in sketches
                for offset in range(_BYTES_PER_WORD)
            ),
        )
        .groupBy(*key_cols)
        .agg(
            *(aggregate for sketch in sketches for aggregate in _bin_aggregates(sketch))
        )
        .selectExpr(
            *key_cols,
            *(
                f"{_minhash_sql(perm_index)} AS min_{perm_index}"
                for perm_index in range(num_perms)
            ),
        )
    )


def bin_order(perm_index: int) -> list[int]:
    """Return the bin probe order for the given permutation. Bin 0 holds the most negative hashes."""
    other_bins = [bin_id for bin_id in range(BINS) if bin_id != perm_index % BINS]
    return [
        perm_index % BINS,
        *random.Random(perm_index).sample(other_bins, len(other_bins)),
    ]


def _sorted_hashes_sql(sketch: int) -> str:
    """Build SQL that sorts a row's hashes.

    The single-row ``explode`` lets Spark split the generated code into two methods, each small enough to compile.
    """
    hashes = (f"hash({sketch}, {name})" if sketch else name for name in HASH_COLUMNS)
    return f"explode(array(sort_array(array({', '.join(hashes)})))) AS sorted_{sketch}"


def _bin_index_sql(sketch: int, rank: int) -> str:
    leading_bits = (
        f"shiftrightunsigned(nvl(get(sorted_{sketch}, {rank - 1}), 0), {32 - BIN_BITS})"
    )
    return f"{leading_bits} ^ {BINS // 2} AS bin_{sketch}_{rank}"


def _count_bit_plane_sql(sketch: int, bit: int) -> str:
    """Build SQL for one bit plane of the bins' prefix counts. The bit flips on every ``2 ** bit``-th hash."""
    later_bin_masks = (
        f"shiftleft(-2L, bin_{sketch}_{rank})" for rank in _RANKS if rank % 2**bit == 0
    )
    return f"{' ^ '.join(later_bin_masks)} AS digit_{sketch}_{bit}"


def _packed_counts_sql(sketch: int, offset: int) -> str:
    """Build SQL that packs the prefix counts of every eighth bin, starting at ``offset``, into one byte each."""
    planes = (
        f"shiftleft(shiftright(digit_{sketch}_{bit}, {offset}) & {_BYTE_LSB_MASK}, {bit})"
        for bit in _COUNT_BIT_POSITIONS
    )
    return f"{' | '.join(planes)} AS counts_{sketch}_{offset}"


def _bin_aggregates(sketch: int) -> tuple[Column, Column]:
    """Return aggregates for the non-empty bin mask (``filled``) and the minimum hash in or after each bin (``smallest``)."""
    bin_masks = (f"shiftleft(1L, bin_{sketch}_{rank})" for rank in _RANKS)
    counts = (
        f"shiftright(counts_{sketch}_{i % _BYTES_PER_WORD}, {i - i % _BYTES_PER_WORD}) & 255"
        for i in range(BINS)
    )
    minima = (
        f"min(get(sorted_{sketch}, int({prefix_count})))" for prefix_count in counts
    )
    return (
        F.expr(f"bit_or({' | '.join(bin_masks)}) AS filled_{sketch}"),
        F.expr(f"array({', '.join(minima)}) AS smallest_{sketch}"),
    )


def _minhash_sql(perm_index: int) -> str:
    """Build SQL for the smallest hash in the permutation's first non-empty bin.

    Checks the first few bins directly, then falls back to a binary search over the probe order.
    """
    sketch = perm_index // BINS
    order = bin_order(perm_index)
    probes = (
        f"WHEN filled_{sketch} & {_bitmask_sql([bin_id])} != 0 THEN {bin_id}"
        for bin_id in order[:_LINEAR_PROBE_BINS]
    )
    halves = (
        [bin_id for pos, bin_id in enumerate(order) if not pos >> bit & 1]
        for bit in reversed(range(BIN_BITS))
    )
    bisect_step = "(bins, half) -> if(bins & half = 0, bins, bins & half)"
    first_bin_mask = f"aggregate(array({', '.join(map(_bitmask_sql, halves))}), filled_{sketch}, {bisect_step})"
    return f"get(smallest_{sketch}, CASE {' '.join(probes)} ELSE length(bin({first_bin_mask})) - 1 END)"


def _bitmask_sql(bins: Sequence[int]) -> str:
    """Return a bigint literal with the bit for each of ``bins`` set."""
    mask = sum(1 << bin_id for bin_id in bins)
    return f"{int.from_bytes(mask.to_bytes(_BYTES_PER_WORD), signed=True)}L"
