"""Test whitening against exact integer arithmetic and NumPy's eigensolver."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from levyline.llm import characteristic_polynomial as exact
from levyline.llm import jobs, whitening
from levyline.llm.inverse_iteration import compute_eigenvectors
from tests.compare import get_data_dir, collect_dicts, table, collect_sorted_tuples
from tests.llm.corpus import read_generated_table, create_edge_case_embeddings


def compute_characteristic_polynomial(matrix):
    return exact.reconstruct_from_residues(
        {
            prime: exact.modulo(matrix, prime)
            for prime in exact.select_crt_primes(matrix)
        }
    )


def compute_reference_polynomial(matrix):
    """Compute the characteristic polynomial using the Faddeev-LeVerrier recurrence."""
    descending_coeffs = [1]
    product = np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        product = matrix @ (
            product + descending_coeffs[-1] * np.identity(len(matrix), object)
        )
        descending_coeffs.append(-np.trace(product) // step)
    return descending_coeffs[::-1]


def make_matrix_with_eigenvalues(values):
    """Return a dense 4x4 integer matrix whose eigenvalues are four times `values`, along with its eigenvectors."""
    hadamard = np.array(
        [[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object
    )
    return hadamard.T * np.array(values, object) @ hadamard, hadamard.astype(float) / 2


def create_integer_vectors(spark, matrix):
    return table(
        spark,
        "vec_id bigint, vector array<bigint>",
        enumerate(np.asarray(matrix).tolist()),
    )


def whiten(spark, matrix):
    vectors_df = create_integer_vectors(spark, matrix)
    model = whitening.fit(vectors_df)
    return model, vectors_df.select(model.apply(F.col("vector")).alias("new")).select(
        "new.*"
    )


@settings(max_examples=40, deadline=None)
@given(
    st.integers(1, 7),
    st.lists(
        st.sampled_from([0, 0, 0, 1, -2, 2**31 - 1, -(10**20)]),
        min_size=49,
        max_size=49,
    ),
)
def test_polynomial_is_exact_for_sparse_singular_and_large_valued_matrices(
    size, entries
):
    factor = np.array(entries, object).reshape(7, 7)[:, :size]
    assert compute_characteristic_polynomial(
        factor.T @ factor
    ) == compute_reference_polynomial(factor.T @ factor)


@pytest.mark.parametrize(
    "values",
    [
        (9, 4, 2, 1),
        (5, 5, 5, 5),
        (8, 8, 0, 0),
        (10**30, 10**30 - 1, 2, 1),
        (7, 0, 0, 0),
        (0, 0, 0, 0),
    ],
)
def test_roots_are_returned_in_descending_order_with_multiplicity(values):
    roots = list(
        exact.find_positive_roots(
            compute_characteristic_polynomial(make_matrix_with_eigenvalues(values)[0]),
            bits=120,
        )
    )
    expected_roots = [4 * value for value in values if value]
    assert all(
        abs(root / expected - 1) < Fraction(1, 2**120)
        for root, expected in zip(roots, expected_roots, strict=True)
    )


def test_irrational_roots_are_isolated_to_requested_precision():
    large, small = exact.find_positive_roots([2, -4, 1], bits=200)
    assert (
        all(abs((root - 2) ** 2 - 2) < Fraction(1, 2**195) for root in (large, small))
        and large > 2 > small
    )


def test_resolves_eigenvectors_when_eigenvalue_gaps_are_below_double_precision():
    matrix, eigenvectors = make_matrix_with_eigenvalues((10**24 + 1, 10**24, 2, 1))
    for root, expected in zip(
        exact.find_positive_roots(compute_characteristic_polynomial(matrix), bits=128),
        eigenvectors,
        strict=True,
    ):
        (actual,) = compute_eigenvectors(matrix, root, 1)
        assert (
            min(np.abs(actual - expected).max(), np.abs(actual + expected).max())
            < 1e-15
        )


def test_scatter_matrix_is_exact_beyond_64_bits_regardless_of_partitioning(spark):
    matrix = np.random.default_rng(1).integers(-(2**61), 2**61, (50, 3))
    scaled = 50 * matrix.astype(object) - matrix.astype(object).sum(axis=0)
    for num_partitions in (1, 7):
        count, sums, scatter = whitening.compute_exact_scatter(
            create_integer_vectors(spark, matrix).repartition(num_partitions)
        )
        assert (count, sums.tolist()) == (
            50,
            matrix.astype(object).sum(axis=0).tolist(),
        )
        assert (50 * scatter).tolist() == (scaled.T @ scaled).tolist()


def test_job_matches_numpy_eigendecomposition(spark):
    embeddings = sorted(
        read_generated_table("embeddings"), key=lambda row: row["vec_id"]
    )
    x = (
        np.floor(64 * np.array([row["embedding"] for row in embeddings])).astype(
            np.int64
        )
        + 1_000_000
    )
    scaled = len(x) * x - x.sum(axis=0)
    variances, components = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(scaled.T / len(x), bias=True))
    )
    expected = (scaled / len(x) @ components / np.sqrt(variances))[:, :32]

    result = jobs.whitened_embeddings(spark, get_data_dir("sf0.001"))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    actual = result.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: actual[name].to_numpy().reshape(len(x), 32)
        for name in actual.column_names
    }
    assert (
        np.abs(
            actual["whitened"] - expected * np.sign(actual["whitened"][0] * expected[0])
        ).max()
        < 1e-10
    )
    assert (
        np.abs(actual["explained"] / (variances[:32] / variances.sum()) - 1).max()
        < 1e-12
    )
    assert (actual["deviation"].T == np.square(scaled).sum(axis=1)).all()
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(x)
    ).all()
    assert actual["identity_error"].max() < 1e-12


def test_component_count_equals_rank_with_repeated_and_zero_eigenvalues(spark):
    axes = np.vstack([np.identity(3, int), -np.identity(3, int)])
    model, whitened_df = whiten(spark, np.hstack([axes, axes, np.full((6, 1), 9)]))
    assert model.explained == pytest.approx([1 / 3] * 3)
    assert model.components @ model.components.T == pytest.approx(np.identity(3))
    assert whitening.identity_error(whitened_df) < 1e-14


def test_dominant_component_does_not_degrade_precision_of_others(spark):
    rng = np.random.default_rng(2)
    matrix = rng.integers(-5, 6, (200, 6)) + rng.integers(-(10**9), 10**9, (200, 1))
    model, whitened_df = whiten(spark, matrix)
    assert len(model.variances) == 6 and whitening.identity_error(whitened_df) < 1e-6
    deviations = np.square((200 * matrix - matrix.sum(axis=0)).astype(object)).sum(
        axis=1
    )
    assert (
        collect_sorted_tuples(whitened_df, "deviation") == sorted(zip(deviations))
        and max(deviations) > 2**63
    )


def test_identity_error_uses_empirical_covariance(spark):
    values = np.random.default_rng(3).normal(1e6, 2, (40, 3))
    df = table(spark, "whitened array<double>", zip(values.tolist())).repartition(50)
    assert whitening.identity_error(df) == pytest.approx(
        np.abs(np.cov(values.T, bias=True) - np.identity(3)).max()
    )


def test_drops_invalid_embeddings_and_keeps_duplicates_and_null_ids(spark, tmp_path):
    valid_rows = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (None, [0.0, 0.0], None),
        (2, [0.0, 0.0], None),
    ]
    create_edge_case_embeddings(spark, valid_rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = collect_sorted_tuples(jobs.whitened_embeddings(spark, str(tmp_path)))
    assert actual == [
        (vec_id, 1, 4, 128**2, whitened, 1, 0)
        for vec_id, whitened in [(None, -1), (1, 1), (1, 1), (2, -1)]
    ]


def test_shorter_integer_vectors_are_zero_padded(spark):
    ragged_df = table(
        spark, "vector array<bigint>", [([],), ([4],), ([1, 2, 3],)]
    ).repartition(3)
    model, padded_df = whiten(spark, [[0, 0, 0], [4, 0, 0], [1, 2, 3]])
    assert np.array_equal(whitening.fit(ragged_df).components, model.components)
    assert collect_sorted_tuples(
        ragged_df.select(model.apply(F.col("vector"))["deviation"])
    ) == collect_sorted_tuples(padded_df, "deviation")


@pytest.mark.parametrize("copies", [0, 1, 3])
def test_zero_variance_input_yields_no_components(spark, tmp_path, copies):
    create_edge_case_embeddings(spark, [(1, [math.pi, 2.0], 0)] * copies).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert collect_dicts(jobs.whitened_embeddings(spark, str(tmp_path))) == []


def test_integer_overflow_raises_instead_of_dropping_the_row(spark):
    with pytest.raises(Exception, match="too large for an integer vector"):
        whitening.fit(
            whitening.prepare_integer_vectors(
                create_edge_case_embeddings(spark, [(1, [1e30], 0)])
            )
        )
