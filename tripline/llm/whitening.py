"""Embeddings whitened along their leading principal components.

Vectors are rounded down to steps of 1/256, so that their sums are exact. The
covariance of the distinct vectors is summed up in the tasks; it has one row
and one column per dimension, whatever the number of vectors, and its leading
eigenvectors are found on the driver by spectrum slicing: the signs in an LDL'
factorisation of the covariance less a shift tell how many eigenvalues lie above the shift.
Halving isolates each eigenvalue, Rayleigh quotient iteration finishes it,
and a last count on both sides proves that it has the number it is given.

Left out are rows whose vector is null or empty, has null or non-finite entries, or is
shorter than the longest one. Repeated rows are results of their own but count once
in the covariance. Components along which the vectors do not vary are left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.session import new_work_dir

STEPS = 256
LARGEST = 2.0**62
#: Least share of an entry's size in a pivot for which one row is eliminated alone.
ALONE = (1 + 17**0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed `shift`: the positive ones of D in L D L' = matrix - shift.

    D has blocks of one row, or of two where no diagonal entry is large enough; such a block has one eigenvalue
    of each sign."""
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        diagonal = np.abs(np.diagonal(rest))
        beside = np.abs(rest - np.diag(np.diagonal(rest)))
        row, column = np.unravel_index(np.argmax(beside), rest.shape)
        if diagonal.max() >= ALONE * beside[row, column]:
            pivot = [int(np.argmax(diagonal))]
            above += rest[pivot[0], pivot[0]] > 0
            if diagonal.max() == 0:
                return int(above)
        else:
            pivot = [row, column]
            above += 1
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
        rest = (rest + rest.T) / 2
    return int(above)


def _refined(matrix: np.ndarray, found: np.ndarray, low: float, high: float, least: float) -> tuple[float, np.ndarray] | None:
    """The eigenpair in (low, high] by Rayleigh quotient iteration, orthogonal to the rows of `found`; None if it ends elsewhere."""
    size = len(matrix)
    vector = np.random.default_rng(0).standard_normal(size)
    shift, near = (low + high) / 2, False
    for step in range(60):
        shifted = matrix - shift * np.eye(size)
        try:
            vector = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(shifted + least * np.eye(size), vector)
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
            vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if near:
            return (value, vector) if low - least / 2 <= value <= high + least / 2 else None
        near = np.linalg.norm(matrix @ vector - value * vector) <= least  # one more step gives all digits
        if near or step >= 3:
            shift = value
    return None


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of a covariance, falling, and their unit eigenvectors as rows.

    Fewer if it has fewer that differ from 0 by more than rounding does. Of each vector the largest entry is positive."""
    size, trace = len(matrix), float(np.trace(matrix))
    least = 8 * size * np.finfo(float).eps * trace
    values, vectors = [], np.zeros((0, size))
    positive = eigenvalues_above(matrix, least)
    for number in range(1, min(count, positive) + 1):
        low, above_low, high, above_high = least, positive, trace + least, 0
        pair = None
        while pair is None:
            if above_low - above_high == 1 or high - low <= 4 * least:
                pair = _refined(matrix, vectors, low, high, least)
            if pair is None:
                if high - low <= least / 4:
                    raise ArithmeticError(f"eigenvalue {number} of the covariance was not found")
                middle = (low + high) / 2
                above = eigenvalues_above(matrix, middle)
                if above >= number:
                    low, above_low = middle, above
                else:
                    high, above_high = middle, above
        value, vector = pair
        if not eigenvalues_above(matrix, value + 4 * least) < number <= eigenvalues_above(matrix, value - 4 * least):
            raise ArithmeticError(f"{value} is not eigenvalue {number} of the covariance")
        values.append(value)
        vectors = np.vstack([vectors, vector * np.sign(vector[np.argmax(np.abs(vector))])])
    return np.array(values), vectors


def _steps(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The whole steps of the usable vectors of `width` entries, one row each, and which rows of the column they are."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == width)
    entries = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)
    usable = np.isfinite(entries).all(axis=1)
    steps = np.clip(np.floor(entries[usable] * STEPS), -LARGEST, LARGEST)
    return steps.astype(np.int64), rows[usable]


def _with_steps(embeddings: DataFrame, id_column: str, vector: str) -> DataFrame:
    """The usable rows: `id`, and `steps`, the vector's whole steps packed as 64-bit integers."""
    width = embeddings.agg(F.max(F.size(vector))).first()[0] or 0

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if width > 0:
                steps, rows = _steps(batch.column("vector"), width)
                packed = pa.array([row.tobytes() for row in steps], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), packed], ["id", "steps"])

    named = embeddings.select(F.col(id_column).alias("id"), F.col(vector).alias("vector"))
    return named.mapInArrow(run, f"id {dict(named.dtypes)['id']}, steps binary")


def _unpacked(column: Iterable[bytes]) -> np.ndarray:
    column = list(column)
    return np.frombuffer(b"".join(column), np.int64).reshape(len(column), -1)


def _scatter(distinct: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum of the outer products of the vectors less their mean; each task adds up its own, row by row."""

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(mean), len(mean)))
        for frame in frames:
            if len(frame):
                centred = _unpacked(frame["steps"]) - mean
                total += centred.T @ centred
        yield pd.DataFrame({"row": range(len(mean)), "sums": list(total)})

    summed = F.transform(F.sequence(F.lit(0), F.lit(len(mean) - 1)), lambda i: F.col("sums")[i])
    parts = distinct.mapInPandas(run, "row int, sums array<double>").select("row", F.posexplode(summed).alias("column", "part"))
    cells = parts.groupBy("row", "column").agg(F.sum("part").alias("sum"))
    out = np.zeros((len(mean), len(mean)))
    for row, column, value in cells.collect():
        out[row, column] = value
    return (out + out.T) / 2


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector of whole steps: its size grows with the number of dimensions only."""

    count: int  # distinct vectors
    sums: np.ndarray  # their sum, exact
    values: np.ndarray  # leading eigenvalues of their covariance
    vectors: np.ndarray  # unit eigenvectors, one a row
    trace: float

    def apply(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.sums / self.count) @ self.vectors.T / np.sqrt(self.values)

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """For each vector the sum over its dimensions of (count * step - sum) squared; None where 64 bits do not hold it."""
        rough = ((self.count * steps.astype(float) - self.sums) ** 2).sum(axis=1)
        exact = ((self.count * steps - self.sums) ** 2).sum(axis=1)
        return [int(x) if r < LARGEST else None for x, r in zip(exact, rough)]


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """The whitening of distinct vectors (`steps`); None if there are none."""

    def sums(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                steps = _unpacked(frame["steps"])
                yield pd.DataFrame({"dimension": range(steps.shape[1]), "n": len(steps), "total": steps.sum(axis=0)})

    found = distinct.mapInPandas(sums, "dimension int, n bigint, total bigint").groupBy("dimension")
    rows = found.agg(F.sum("n"), F.sum("total")).orderBy("dimension").collect()
    if not rows:
        return None
    count, total = rows[0][1], np.array([r[2] for r in rows], np.int64)
    covariance = _scatter(distinct, total / count) / count
    values, vectors = leading_eigenpairs(covariance, components)
    return Whitening(count, total, values, vectors, float(np.trace(covariance)))


def _identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened distinct vectors' covariance less the identity."""
    size = len(model.values)

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield pd.DataFrame(model.apply(_unpacked(frame["steps"])), columns=[f"c{i}" for i in range(size)])

    white = distinct.mapInPandas(run, ", ".join(f"c{i} double" for i in range(size)))
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    row = white.agg(*[F.covar_pop(f"c{i}", f"c{j}") for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(row, pairs))


def whiten(embeddings: DataFrame, components: int = 4, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every usable row's coordinates along the leading components, scaled to unit variance.

    One row per input row and component: the id, `component` (from 1, by falling variance), `n` (distinct
    vectors), `deviation` (see `Whitening.deviations`), `whitened`, `explained` (the component's share of the whole
    variance) and `identity_error` (how far the whitened vectors' covariance is from the identity)."""
    work = new_work_dir(embeddings.sparkSession, "whitening")
    rows = _with_steps(embeddings, id_column, vector)
    rows.select("steps").distinct().write.parquet(f"{work}/distinct")
    distinct = embeddings.sparkSession.read.parquet(f"{work}/distinct")
    model = fit_whitening(distinct, components)
    size = 0 if model is None else len(model.values)
    error = _identity_error(distinct, model) if size else None

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame) and size:
                steps = _unpacked(frame["steps"])
                yield pd.DataFrame({
                    "id": frame["id"].repeat(size).to_numpy(),
                    "component": np.tile(np.arange(1, size + 1), len(frame)),
                    "n": model.count,
                    "deviation": pd.Series(model.deviations(steps), dtype="Int64").repeat(size).to_numpy(),
                    "whitened": model.apply(steps).ravel(),
                    "explained": np.tile(model.values / model.trace, len(frame)),
                    "identity_error": error,
                })

    kind = dict(rows.dtypes)["id"]
    made = rows.mapInPandas(
        run, f"id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    )
    return made.withColumnRenamed("id", id_column)
