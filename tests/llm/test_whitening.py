"""Tests comparing whitening with NumPy's eigendecomposition of the covariance matrix."""

import math
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelscope.llm import queries, whitening
from reelscope.llm.spectrum import Spectrum, rank_one_update
from tests.build import bag
from tests.llm import corpus

SPECTRA = {
    "spread out": lambda rng, size: rng.random(size),
    "tied and zero": lambda rng, size: rng.integers(0, 3, size).astype(float),
    "graded": lambda rng, size: 10.0 ** rng.uniform(-18, 2, size),
    "a few last digits apart": lambda rng, size: 1 + rng.integers(0, 50, size) * 2e-16,
    "clustered": lambda rng, size: 1 + 10.0 ** rng.uniform(-16, -8, size),
}


@pytest.mark.parametrize("kind", SPECTRA)
def test_rank_one_update_returns_orthogonal_eigenvectors_of_updated_matrix(kind):
    rng = np.random.default_rng(0)
    for size in rng.integers(1, 30, 150):
        eigenvalues = np.sort(SPECTRA[kind](rng, size))
        eigenvectors = np.linalg.qr(rng.normal(size=(size, size))).Q
        update_vector = eigenvectors @ (
            rng.normal(size=size) * 10.0 ** rng.uniform(-12, 2, size if size % 2 else 1)
        )
        matrix = eigenvectors * eigenvalues @ eigenvectors.T + np.outer(
            update_vector, update_vector
        )
        eigenvalues, eigenvectors = rank_one_update(
            eigenvalues, eigenvectors, update_vector
        )
        assert eigenvalues.min() >= 0 and (np.diff(eigenvalues) >= 0).all()
        assert (
            np.abs(eigenvectors * eigenvalues @ eigenvectors.T - matrix).max()
            <= 1e-13 * np.abs(matrix).max()
        )
        assert np.abs(eigenvectors.T @ eigenvectors - np.eye(size)).max() <= 1e-13


@pytest.mark.parametrize("blocks", [1, 7, 60])
def test_merged_spectrum_is_independent_of_block_size(blocks):
    points = np.random.default_rng(1).normal(size=(120, 9)) * np.arange(9) + 1e6
    halves = (np.array_split(half, blocks) for half in np.split(points, 2))
    first, second = (
        reduce(Spectrum.with_points, half, Spectrum.empty(9)) for half in halves
    )
    spectrum = first.with_spectrum(second)
    centred = points - points.mean(axis=0)
    assert spectrum.count == 120 and np.allclose(
        spectrum.mean, points.mean(axis=0), rtol=1e-14
    )
    assert np.allclose(
        spectrum.vectors * spectrum.values @ spectrum.vectors.T,
        centred.T @ centred,
        rtol=0,
        atol=1e-6,
    )


def create_vectors_df(spark, vectors: list, partitions: int = 3):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.table([range(len(vectors)), vectors], schema=schema)
    conflicting_columns = dict.fromkeys(
        ("point", "part", "count", "whitened"), lit("x")
    )
    return corpus.with_conflicting_columns(
        spark.createDataFrame(table).repartition(partitions)
    ).withColumns(conflicting_columns)


def reference_whitening(
    training_points: np.ndarray, points: np.ndarray, components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return whitened `points` and explained variance ratios. Subtract one row first to keep the mean precise."""
    training_points, points = (
        training_points - training_points[0],
        points - training_points[0],
    )
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(training_points.T, bias=True))
    top_indices = np.argsort(-eigenvalues)[:components]
    coordinates = (
        (points - training_points.mean(axis=0))
        @ eigenvectors[:, top_indices]
        / np.sqrt(eigenvalues[top_indices])
    )
    return coordinates, eigenvalues[top_indices] / eigenvalues.sum()


def assert_close_up_to_sign(actual: np.ndarray, expected: np.ndarray) -> None:
    assert np.allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, rtol=0, atol=1e-7
    )


def test_deep_tree_aggregation_matches_reference_and_skips_invalid_vectors(spark):
    points = np.random.default_rng(2).normal(size=(90, 12)) * np.arange(1, 13) + 1e7
    points = np.vstack([points, points[[0] * 45]])
    invalid_vectors = [
        None,
        [],
        [1.0],
        *(
            [value] + [1.0] * 11
            for value in (None, math.nan, math.inf, -math.inf, 1e300)
        ),
    ]
    vectors_df = create_vectors_df(
        spark, points.tolist() + invalid_vectors, partitions=9
    )
    model = whitening.fit_whitening(vectors_df, 3, block_rows=4, fan_in=2)
    result_df = whitening.with_whitened_vectors(vectors_df, model)
    whitened = [coordinates for _, coordinates in bag(result_df, "vec_id", "whitened")]
    expected, variance_ratios = reference_whitening(points, points, 3)
    assert result_df.columns == vectors_df.columns and whitened[len(points) :] == [
        None
    ] * len(invalid_vectors)
    assert_close_up_to_sign(np.array(whitened[: len(points)]), expected)
    assert model.count == len(points) and np.allclose(
        model.explained, variance_ratios, rtol=1e-12
    )
    assert whitening.identity_error(vectors_df, model) < 1e-12
    assert whitening.identity_error(vectors_df.filter("vec_id < 90"), model) > 0.1


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        pytest.param([], 0, id="no rows"),
        pytest.param([None, []], 0, id="no vectors"),
        pytest.param([[0.1, 0.7]] * 7, 0, id="one vector"),
        pytest.param([[1, 1, 5], [2, 2, 5], [4, 4, 5]], 1, id="on a line"),
        pytest.param([*np.eye(4), *-np.eye(4)], 3, id="tied variances"),
    ],
)
def test_drops_zero_variance_components(spark, vectors, components):
    vectors_df = create_vectors_df(spark, vectors)
    model = whitening.fit_whitening(vectors_df, 3)
    sizes = [
        size
        for (size,) in bag(
            whitening.with_whitened_vectors(vectors_df, model).select(
                F.size("whitened")
            )
        )
    ]
    assert sizes == [components if model.count else None] * len(vectors)
    assert (
        len(model.explained) == components
        and whitening.identity_error(vectors_df, model) < 1e-12
    )


def test_refinement_raises_on_incorrect_eigenvectors(spark, monkeypatch):
    vectors_df = create_vectors_df(
        spark, np.random.default_rng(3).normal(size=(50, 12)).tolist()
    )
    original_spectrum_fn = whitening._spectrum
    monkeypatch.setattr(
        whitening,
        "_spectrum",
        lambda *args: replace(original_spectrum_fn(*args), vectors=np.eye(12)),
    )
    with pytest.raises(ArithmeticError, match="miss the eigenvectors"):
        whitening.fit_whitening(vectors_df, 2)


def test_whitened_embeddings_query_matches_reference(spark, sample_dir, tmp_path):
    sample = pq.read_table(
        f"{sample_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    vectors = sample["embedding"].to_pylist()
    vectors += [vectors[0]] * 200
    invalid_vectors = [
        None,
        *([value] + vectors[1][1:] for value in (None, math.nan, -math.inf, 3e38)),
    ]
    ids = range(len(vectors) + len(invalid_vectors))
    pq.write_table(
        pa.table([ids, vectors + invalid_vectors], schema=sample.schema),
        tmp_path / "embeddings.parquet",
    )
    result_df = queries.whitened_embeddings(spark, str(tmp_path))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    table = result_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: table[name].to_numpy().reshape(len(vectors), 16)
        for name in table.column_names
    }

    quantized = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    distinct = np.unique(quantized, axis=0)
    expected, variance_ratios = reference_whitening(distinct, quantized, 16)
    assert (actual["component"] == np.arange(1, 17)).all() and (
        actual["n"] == len(distinct)
    ).all()
    assert (
        actual["deviation"].T
        == ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert_close_up_to_sign(actual["whitened"], expected)
    assert (
        np.allclose(actual["explained"], variance_ratios, rtol=1e-12)
        and actual["identity_error"].max() < 1e-12
    )


def test_whitened_embeddings_query_returns_no_rows_for_empty_input(spark, tmp_path):
    create_vectors_df(spark, []).select("vec_id", "embedding").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert queries.whitened_embeddings(spark, str(tmp_path)).isEmpty()
