"""PCA whitening of embeddings, with eigenvalues computed from an exact characteristic polynomial.

1. Two scans sum the integer vectors and then their centred products, without any rounding. Each task
   emits one small matrix, and the result does not depend on how the rows are partitioned.
2. Tasks compute the scatter matrix's characteristic polynomial modulo many primes, and the residues are
   combined using the Chinese remainder theorem.
3. The largest roots are isolated to 128 bits. Their multiplicities, and therefore the rank, are exact.
4. Tasks compute each root's eigenvectors by inverse iteration, and a final scan projects the rows.

The eigendecomposition in steps 2 to 4 does not depend on the row count. It costs O(d^4) for d dimensions,
which is practical for up to a few hundred dimensions.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import islice, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levyline.llm import characteristic_polynomial, vectors
from levyline.llm.inverse_iteration import compute_eigenvectors

_ROOT_BITS = 128
# Roots that agree to this many bits are one eigenvalue in double precision, and share an eigenspace.
_DISTINCT_BITS = 64
# These limits keep sums of digit products exact: in doubles within a batch, and in bigints across batches.
_DIGIT_BITS = 16
_BATCH_ROWS = 2**14
_BATCHES_PER_SUM = 2**12
_EXACT_DECIMAL_TYPE = "decimal(38,0)"


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` vectors with per-dimension ``sums``.

    The rows of ``components`` are unit eigenvectors of the covariance matrix, and ``variances`` holds their
    eigenvalues in descending order. ``explained`` is each component's explained variance ratio.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, vector: Column) -> Column:
        """Return a struct of an integer vector's ``whitened`` coordinates and its ``deviation``.

        The deviation is the squared distance from the mean times ``count`` squared, which is an integer.
        It is exact, or null beyond 38 digits. A vector must not be longer than the longest one seen in fitting.
        """
        centre, remainder = _rounded_mean(self.count, self.sums)
        fractional_mean = (remainder / max(self.count, 1)).astype(np.float64)
        projection = self.components.T / np.sqrt(self.variances)

        @F.arrow_udf(f"whitened array<double>, deviation {_EXACT_DECIMAL_TYPE}")
        def whiten(batch: pa.Array) -> pa.Array:
            centred = vectors.to_matrix(batch, len(centre)) - centre
            whitened = vectors.to_list_array((centred - fractional_mean) @ projection)
            deviations = _compute_squared_deviations(centred, self.count, remainder)
            return pa.StructArray.from_arrays(
                [whitened, deviations], ["whitened", "deviation"]
            )

        return whiten(vector)


def prepare_integer_vectors(
    embeddings: DataFrame, scale: int = 64, offset: int = 0
) -> DataFrame:
    """Quantize embeddings as ``floor(scale * x) + offset``, returning only ``vec_id`` and ``vector``.

    Rows whose embedding is null or has a null or non-finite component are dropped. All other rows are
    kept, including duplicates and rows with a null id.
    """
    return embeddings.filter(vectors.is_finite()).select(
        "vec_id", vectors.quantize_embedding(scale, offset)
    )


def fit(df: DataFrame, max_components: int = 32) -> WhiteningModel:
    """Fit a whitening model on the integer ``vector`` column, zero-padding shorter vectors.

    A direction with zero variance cannot be whitened, so the number of components is capped at the rank of
    the covariance matrix: zero for an empty table or identical vectors. Repeated eigenvalues get an arbitrary
    but deterministic orthonormal basis of their eigenspace.
    """
    spark = df.sparkSession
    count, sums, scatter = compute_exact_scatter(df)
    primes = characteristic_polynomial.select_crt_primes(scatter)
    residues = _distributed_map(
        spark, scatter, primes, characteristic_polynomial.modulo, "array<bigint>"
    )
    polynomial = characteristic_polynomial.reconstruct_from_residues(
        dict(zip(primes, residues, strict=True))
    )
    roots = list(
        islice(
            characteristic_polynomial.find_positive_roots(polynomial, _ROOT_BITS),
            max_components,
        )
    )

    def compute_eigenspace(
        matrix: np.ndarray, equal_roots: list[Fraction]
    ) -> list[float]:
        return (
            compute_eigenvectors(matrix, equal_roots[0], len(equal_roots))
            .ravel()
            .tolist()
        )

    eigenspaces = _distributed_map(
        spark, scatter, _group_equal_roots(roots), compute_eigenspace, "array<double>"
    )
    return WhiteningModel(
        count,
        sums,
        components=np.concatenate([[], *eigenspaces]).reshape(len(roots), len(sums)),
        variances=np.array([float(root / count**2) for root in roots]),
        explained=np.array([float(root / np.trace(scatter)) for root in roots]),
    )


def compute_exact_scatter(df: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count n, the sums of ``vector``, and n squared times its covariance, as Python integers."""

    def compute_count_and_sums(matrix: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        for shift, digit in _split_into_digits(np.insert(matrix, 0, 1, axis=1)):
            yield shift, digit.sum(axis=0)

    totals = _exact_sum(df, compute_count_and_sums)
    if not len(totals):
        return 0, np.zeros(1, object), np.zeros((1, 1), object)
    count, sums = totals[0], totals[1:]
    centre, remainder = _rounded_mean(count, sums)

    def compute_centred_products(
        matrix: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        centred = np.pad(matrix, ((0, 0), (0, len(centre) - matrix.shape[1]))) - centre
        for (left_shift, left), (right_shift, right) in product(
            _split_into_digits(centred), repeat=2
        ):
            yield left_shift + right_shift, (left.T @ right).ravel()

    products = _exact_sum(df, compute_centred_products).reshape(len(sums), len(sums))
    return count, sums, count * products - np.outer(remainder, remainder)


def identity_error(df: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity; 0 if empty."""

    def sum_over_batches(term_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            terms = (
                term_fn(vectors.to_matrix(batch["whitened"], 0)) for batch in batches
            )
            yield pa.record_batch(
                [vectors.to_list_array(np.atleast_2d(sum(terms, 0.0)))], ["part"]
            )

        partials = (
            df.select("whitened")
            .mapInArrow(sum_partition, "part array<double>")
            .selectExpr("posexplode(part)")
        )
        return (
            partials.groupBy("pos")
            .agg(F.sum("col").alias("sum"))
            .toArrow()
            .sort_by("pos")["sum"]
            .to_numpy()
        )

    count, *sums = sum_over_batches(
        lambda matrix: np.append(len(matrix), matrix.sum(axis=0))
    ).tolist() or [0]
    if not sums:
        return 0.0
    mean = np.array(sums) / count
    covariance = (
        sum_over_batches(lambda matrix: ((matrix - mean).T @ (matrix - mean)).ravel())
        / count
    )
    return float(np.abs(covariance - np.identity(len(mean)).ravel()).max())


def _exact_sum(
    df: DataFrame, terms_fn: Callable[[np.ndarray], Iterable[tuple[int, np.ndarray]]]
) -> np.ndarray:
    """Sum ``values << shift`` over the terms ``terms_fn`` yields for each batch, zero-padding shorter terms."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _BATCH_ROWS)
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
        )
        while True:
            partials = defaultdict(int)
            for chunk in islice(chunks, _BATCHES_PER_SUM):
                for shift, values in terms_fn(vectors.to_matrix(chunk["vector"])):
                    partials[shift, len(values)] += values.astype(np.int64)
            if not partials:
                return
            yield pa.record_batch(
                {
                    "shift": [shift for shift, _ in partials],
                    "part": list(partials.values()),
                }
            )

    # Safe to collect: one row per result entry and digit position, regardless of the input row count.
    sums = (
        df.select("vector")
        .mapInArrow(sum_partition, "shift bigint, part array<bigint>")
        .selectExpr("shift", "posexplode(part)")
        .groupBy("pos", "shift")
        .agg(F.expr(f"sum(CAST(col AS {_EXACT_DECIMAL_TYPE}))"))
        .collect()
    )
    totals = np.zeros(max((row.pos + 1 for row in sums), default=0), object)
    for position, shift, value in sums:
        totals[position] += int(value) << shift
    return totals


def _split_into_digits(matrix: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(shift, digits)`` pairs of signed digits as doubles, whose left-shifted values sum to ``matrix``."""
    signs = np.sign(matrix)
    magnitudes = np.abs(matrix)
    for shift in range(0, max(int(magnitudes.max()).bit_length(), 1), _DIGIT_BITS):
        yield shift, (signs * (magnitudes >> shift & (1 << _DIGIT_BITS) - 1)).astype(
            np.float64
        )


def _rounded_mean(count: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean rounded to the nearest integers, and the remainder ``sums - count * centre``."""
    centre = (sums + count // 2) // max(count, 1)
    return centre.astype(np.int64), sums - count * centre


def _compute_squared_deviations(
    centred: np.ndarray, count: int, remainder: np.ndarray
) -> pa.Array:
    decimal_type = pa.decimal128(38, 0)
    upper_bound = count * (int(np.abs(centred).max(initial=0)) + 1)
    if len(remainder) * upper_bound**2 < 2**63:
        return pa.array(
            np.square(count * centred - remainder.astype(np.int64)).sum(axis=1)
        ).cast(decimal_type)
    squares = np.square(count * centred.astype(object) - remainder).sum(axis=1)
    return pa.array(
        [value if value < 10**decimal_type.precision else None for value in squares],
        decimal_type,
    )


def _group_equal_roots(descending_roots: Sequence[Fraction]) -> list[list[Fraction]]:
    groups: list[list[Fraction]] = []
    for root in descending_roots:
        if not groups or (groups[-1][-1] - root) * 2**_DISTINCT_BITS > root:
            groups.append([])
        groups[-1].append(root)
    return groups


def _distributed_map(
    spark: SparkSession,
    matrix: np.ndarray,
    items: Sequence,
    fn: Callable,
    result_type: str,
) -> list:
    """Run ``fn(matrix, item)`` for each item across the cluster. ``result_type`` is the SQL type of a result."""
    broadcast_matrix = spark.sparkContext.broadcast(matrix)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            yield pa.record_batch(
                {"id": [index], "result": [fn(broadcast_matrix.value, items[index])]}
            )

    try:
        results = (
            spark.range(len(items))
            .mapInArrow(map_partition, f"id bigint, result {result_type}")
            .collect()
        )
    finally:
        broadcast_matrix.destroy()
    return [result for _, result in sorted(results)]
