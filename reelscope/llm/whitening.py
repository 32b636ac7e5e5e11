"""PCA whitening of embeddings: project onto the leading principal components and scale each to unit variance.

Each partition builds a `Spectrum` of its vectors with rank-one updates, and a tree reduction merges the spectra
the same way. A final pass over all vectors refines the leading components within their subspace (Rayleigh-Ritz).
Each task holds one block of vectors and a few square matrices in memory; the driver collects one such matrix.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    forall,
    lit,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
)

from reelscope.llm.arrays import iter_bounded_slices
from reelscope.llm.spectrum import Spectrum
from reelscope.llm.workers import ship_library, with_computed_columns
from reelscope.sources.scratch import materialize, scratch_scope

BLOCK_ROWS = 8192
FAN_IN = 8

_MAX_BLOCK_ELEMENTS = 2**22
# Refine a few extra components to resolve nearly equal eigenvalues at the cutoff.
_OVERSAMPLING_COMPONENTS = 4
# Tolerances relative to the largest variance: the rounding noise floor and the maximum eigenvector residual.
_NO_VARIANCE, _MAX_RESIDUAL = 1e-11, 1e-7
# These bounds keep integers exactly representable as doubles and prevent sums of squares from overflowing.
_LARGEST_CODE, _LARGEST_ENTRY = 2.0**52, 1e100
_SPECTRUM_SCHEMA = (
    "count long, mean array<double>, values array<double>, vectors array<double>"
)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Whitening:
    """A model fitted on `count` vectors: unit-norm `components` (columns) by descending population `variances`.

    The mean is `centre + drift`, stored in two parts to preserve precision for vectors far from the origin.
    """

    count: int
    centre: np.ndarray
    drift: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, points: np.ndarray) -> np.ndarray:
        return (
            (points - self.centre - self.drift)
            @ self.components
            / np.sqrt(self.variances)
        )


def _is_within_bound(vector: Column, bound: float) -> Column:
    """Check that all entries are within `bound` in magnitude. NaN fails, as Spark orders it above every number."""
    return forall(
        vector, lambda entry: F.abs(entry.cast("double")) <= bound
    ).eqNullSafe(True)


def quantise_vector(vector: Column, scale: float, zero_point: int) -> Column:
    """Quantise each entry to the integer `floor(scale * entry) + zero_point`, so near-duplicate vectors become equal.

    Returns null if any entry is null, non-finite, or more than 2^52 quantisation steps from zero.
    """
    codes = transform(
        vector, lambda entry: floor(entry.cast("double") * scale) + zero_point
    )
    return when(_is_within_bound(vector, _LARGEST_CODE / scale), codes)


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check that a vector is non-empty and has `dimensions` finite, non-null entries of magnitude at most 1e100."""
    return (
        _is_within_bound(vector, _LARGEST_ENTRY)
        & (size(vector) == dimensions)
        & lit(dimensions > 0)
    )


def _most_common_dimensions(rows: DataFrame, column: str) -> int:
    sizes = (
        rows.filter(_is_within_bound(col(column), _LARGEST_ENTRY))
        .groupBy(size(column).alias("size"))
        .count()
    )
    return (
        sizes.filter("size > 0").agg(F.max(struct("count", "size"))["size"]).first()[0]
        or 0
    )


def _select_valid_vectors(rows: DataFrame, column: str, dimensions: int) -> DataFrame:
    ship_library(rows.sparkSession)
    return rows.filter(is_valid_vector(col(column), dimensions)).select(
        col(column).cast("array<double>").alias("point")
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _iter_blocks(
    batches: Batches, block_rows: int = BLOCK_ROWS
) -> Iterator[np.ndarray]:
    for points in (batch["point"] for batch in batches):
        yield from (
            _to_matrix(points[chunk])
            for chunk in iter_bounded_slices(points, _MAX_BLOCK_ELEMENTS, block_rows)
        )


def _spectrum_to_row(spectrum: Spectrum) -> dict[str, list]:
    arrays = {
        name: [getattr(spectrum, name).ravel()]
        for name in ("mean", "values", "vectors")
    }
    return {"count": [spectrum.count], **arrays}


def _iter_spectra(table: pa.Table) -> Iterator[Spectrum]:
    means, values, vectors = (
        _to_matrix(table[name].combine_chunks())
        for name in ("mean", "values", "vectors")
    )
    for row, count in enumerate(table["count"].to_pylist()):
        yield Spectrum(
            count, means[row], values[row], vectors[row].reshape(means.shape[1], -1)
        )


def _compute_partition_spectrum(
    dimensions: int, block_rows: int, batches: Batches
) -> Batches:
    spectrum = reduce(
        Spectrum.with_points,
        _iter_blocks(batches, block_rows),
        Spectrum.empty(dimensions),
    )
    if spectrum.count:
        yield pa.record_batch(_spectrum_to_row(spectrum))


def _merge_spectra(key: tuple[pa.Scalar, ...], spectra: pa.Table) -> pa.Table:
    merged = reduce(Spectrum.with_spectrum, _iter_spectra(spectra.sort_by("part")))
    return pa.table({**_spectrum_to_row(merged), "part": [key[0]]})


def _spectrum(
    points: DataFrame, dimensions: int, block_rows: int, fan_in: int
) -> Spectrum:
    """Compute the spectrum of all points by tree reduction, merging at most `fan_in` spectra at a time."""
    spectra = points.mapInArrow(
        partial(_compute_partition_spectrum, dimensions, block_rows), _SPECTRUM_SCHEMA
    )
    spectra = materialize(spectra.withColumn("part", spark_partition_id().cast("long")))
    max_part_id = spectra.agg(F.max("part")).first()[0]
    while max_part_id > 0:
        max_part_id //= fan_in
        # The rows are few but expensive to merge, so fix the partition count to stop AQE from coalescing them.
        repartitioned = spectra.withColumn(
            "parent", expr(f"part div {fan_in}")
        ).repartition(max_part_id + 1, "parent")
        spectra = repartitioned.groupBy("parent").applyInArrow(
            _merge_spectra, f"{_SPECTRUM_SCHEMA}, part long"
        )
    (spectrum,) = _iter_spectra(spectra.toArrow())
    return spectrum


def _sum_over_blocks(
    points: DataFrame, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `block_fn` to each block and sum its fixed-shape matrices elementwise, within and then across partitions."""
    broadcast_fn = points.sparkSession.sparkContext.broadcast(block_fn)

    def sum_partition(batches: Batches) -> Batches:
        total = sum(map(broadcast_fn.value, _iter_blocks(batches)))
        if np.ndim(total):
            rows, columns = np.indices(total.shape).reshape(2, -1)
            yield pa.record_batch(
                {"row": rows, "column": columns, "value": total.ravel()}
            )

    partial_sums = points.mapInArrow(
        sum_partition, "row long, column long, value double"
    )
    sums = (
        partial_sums.groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    rows, columns, values = (column.to_numpy() for column in sums.columns)
    return values[np.lexsort((columns, rows))].reshape(
        rows.max(initial=-1) + 1, columns.max(initial=-1) + 1
    )


def _ritz_sums(centre: np.ndarray, basis: np.ndarray, points: np.ndarray) -> np.ndarray:
    centred = points - centre
    return np.vstack(
        [
            centred.sum(axis=0),
            np.square(centred).sum(axis=0),
            (centred @ basis).T @ centred,
        ]
    )


def _refine_components(
    points: DataFrame, spectrum: Spectrum, num_components: int
) -> Whitening:
    """Refine the components by Rayleigh-Ritz projection of the covariance onto the spectrum's leading eigenvectors."""
    basis = np.linalg.qr(
        spectrum.vectors[:, ::-1][:, : num_components + _OVERSAMPLING_COMPONENTS]
    ).Q
    drift, mean_squares, *cov_basis = (
        _sum_over_blocks(points, partial(_ritz_sums, spectrum.mean, basis))
        / spectrum.count
    )
    cov_basis = np.transpose(cov_basis) - np.outer(drift, drift @ basis)
    variances, rotation = np.linalg.eigh(basis.T @ cov_basis)
    top_indices = np.flatnonzero(
        variances > _NO_VARIANCE * max(variances[-1], drift @ drift)
    )[::-1][:num_components]
    variances = variances[top_indices]
    components = basis @ rotation[:, top_indices]
    residual = np.abs(
        cov_basis @ rotation[:, top_indices] - components * variances
    ).max(initial=0)
    if residual > _MAX_RESIDUAL * variances.max(initial=0):
        raise ArithmeticError(f"The components miss the eigenvectors by {residual:.3g}")
    pivots = components[np.abs(components).argmax(axis=0), np.arange(len(top_indices))]
    total_variance = float(mean_squares.sum() - drift @ drift)
    return Whitening(
        spectrum.count,
        spectrum.mean,
        drift,
        components * np.sign(pivots),
        variances,
        total_variance,
    )


@scratch_scope()
def fit_whitening(
    rows: DataFrame,
    components: int,
    column: str = "embedding",
    block_rows: int = BLOCK_ROWS,
    fan_in: int = FAN_IN,
) -> Whitening:
    """Fit up to `components` principal components on the valid vectors in materialized `rows`, using three scans.

    Valid vectors have the most common length (the larger on a tie) and pass `is_valid_vector`, which rejects null
    and empty ones. Duplicates are kept, and other columns are ignored. Zero-variance directions are dropped, so
    empty input or a single distinct vector yields no components. Tied variances get an arbitrary orthonormal
    basis. Each component's sign is chosen so that its largest-magnitude entry is positive.
    """
    dimensions = _most_common_dimensions(rows, column)
    if dimensions == 0:
        return Whitening(
            0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0
        )
    points = _select_valid_vectors(rows, column, dimensions)
    return _refine_components(
        points, _spectrum(points, dimensions, block_rows, fan_in), components
    )


def _whiten(model: Whitening, vectors: pa.Array) -> list[pa.Array]:
    is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
    points = vectors.flatten().to_numpy().reshape(is_valid.sum(), len(model.centre))
    offsets = np.append(0, is_valid.cumsum()) * len(model.variances)
    return [
        pa.ListArray.from_arrays(
            offsets.astype(np.int32),
            model.apply(points).ravel(),
            mask=vectors.is_null(),
        )
    ]


def with_whitened_vectors(
    rows: DataFrame, model: Whitening, column: str = "embedding", name: str = "whitened"
) -> DataFrame:
    """Add the whitened vectors as the array column `name`, with null for invalid vectors.

    Requires no shuffle. Keeps all rows, including duplicates, and all columns except an existing `name` column.
    """
    vector = when(
        is_valid_vector(col(column), len(model.centre)),
        col(column).cast("array<double>"),
    )
    return with_computed_columns(
        rows, vector, partial(_whiten, model), pa.schema({name: pa.list_(pa.float64())})
    )


def _whitened_moments(model: Whitening, points: np.ndarray) -> np.ndarray:
    augmented = np.column_stack([np.ones(len(points)), model.apply(points)])
    return augmented.T @ augmented


def identity_error(
    rows: DataFrame, model: Whitening, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened valid vectors' covariance and the identity matrix.

    This measures rounding error on the training data and distribution drift on other data. Returns 0 if there are
    no components or no valid vectors.
    """
    moments = _sum_over_blocks(
        _select_valid_vectors(rows, column, len(model.centre)),
        partial(_whitened_moments, model),
    )
    if moments.size == 0:
        return 0.0
    moments = moments / moments[0, 0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
