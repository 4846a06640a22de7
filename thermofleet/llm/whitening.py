"""Whitening of embeddings along their main directions, by Golub-Kahan-Lanczos bidiagonalisation.

Entries are first rounded down to steps of 1 / ``steps``, so that equal vectors, counts and sums
are exact. The centred distinct vectors are the rows of a matrix X that stays on the cluster in
blocks. Each step multiplies X by a right vector v and X' by the left vector u that results,
both made orthogonal to all earlier ones. A left vector has an entry per row, so none is stored:
each is X times a short vector, and that is kept. The driver only sees sums over all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, functions as F

from thermofleet.session import scratch_path

#: Entries of a matrix block, and of the blocks that one task multiplies.
BLOCK_ENTRIES, PART_ENTRIES = 1 << 19, 1 << 23
#: Lengths below this share of the largest are rounding errors.
NOTHING = 1e-12
#: Steps for which the leading directions must stand after a new start.
CONFIRMING = 10


class Whitening(NamedTuple):
    """What a fit found: ``directions`` are columns, ``deviations`` the spread along them."""

    n: int
    sums: np.ndarray
    squares: int
    directions: np.ndarray
    deviations: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each direction's share of the whole variance."""
        trace = (self.n * self.squares - sum(int(s) ** 2 for s in self.sums)) / self.n**2
        return self.deviations**2 / trace

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / self.deviations


def rounded(df: DataFrame, vector: str, steps: int = 256) -> tuple[DataFrame, int]:
    """``df`` with ``vector`` as bytes of 64-bit whole numbers floor(steps * entry), and their count.

    Rows whose vector is null or has a null or non-finite entry are left out. Vectors shorter
    than the longest one are filled up with zeros.
    """
    width = df.agg(F.max(F.size(vector))).first()[0]
    width = max(width or 0, 0)
    at = df.columns.index(vector)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(at).is_valid())
            lists = batch.column(at)
            sizes = np.diff(lists.offsets.to_numpy())
            row = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            entries = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            good = np.ones(len(sizes), bool)
            good[row[~np.isfinite(entries)]] = False
            x = np.zeros((len(sizes), width))
            x[row, place] = entries
            x = np.floor(steps * x[good]).astype(np.int64)
            columns = batch.filter(pa.array(good)).columns
            columns[at] = pa.array([v.tobytes() for v in x], pa.binary())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    schema = ", ".join(f"`{f.name}` {'binary' if f.name == vector else f.dataType.simpleString()}" for f in df.schema)
    return df.mapInArrow(rows, schema), width


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, width)


def _blocks(vectors: DataFrame, width: int) -> RDD:
    """Matrices of distinct vectors. They are stored, so that every step reads the same rows."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(BLOCK_ENTRIES // width, 1)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                yield pa.RecordBatch.from_arrays([pa.array([b"".join(batch.column(0).slice(at, rows).to_pylist())], pa.binary())], ["block"])

    path = scratch_path(vectors.sparkSession, "vectors")
    vectors.distinct().mapInArrow(join, "block binary").write.option("compression", "zstd").parquet(path)
    stored = vectors.sparkSession.read.schema("block binary").parquet(path)
    return stored.rdd.map(lambda row: np.frombuffer(row[0], np.int64).reshape(-1, width))


def _total(blocks: RDD, measure: Callable[[np.ndarray], np.ndarray], length: int) -> np.ndarray:
    """The sum of ``measure``, an array of ``length``, over all blocks, added up in a tree of tasks."""
    return blocks.map(measure).treeAggregate(np.zeros(length, np.int64), np.add, np.add)


def _orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector


def fit(vectors: DataFrame, width: int, components: int, tolerance: float = 1e-13) -> tuple[Whitening, RDD | None]:
    """The ``components`` main directions of the distinct ``vectors``, and those vectors in blocks.

    Directions without any spread are left out. Stops once the leading directions are exact to
    ``tolerance`` of the largest deviation, or when no direction is left.
    """
    nothing = Whitening(0, np.zeros(width, np.int64), 0, np.zeros((width, 0)), np.zeros(0))
    if not width:
        return nothing, None
    blocks = _blocks(vectors, width)
    n, squares, *sums = _total(blocks, lambda x: np.concatenate([[len(x), (x * x).sum()], x.sum(0)]), width + 2).tolist()
    if not n:
        return nothing, blocks
    found = nothing._replace(n=n, squares=squares, sums=np.array(sums, np.int64))
    parts = -(-n * width // PART_ENTRIES)
    centred = blocks.map(found.centred).coalesce(parts).persist(StorageLevel.MEMORY_AND_DISK)

    def products(rows: np.ndarray, ahead: np.ndarray) -> np.ndarray:
        new = rows @ ahead
        return np.append(new @ rows, new @ new)

    rng = np.random.default_rng(0)
    right = np.zeros((width, 0))  # v, as columns
    left = np.zeros((width, 0))  # u = X @ left, as columns
    back = np.zeros((width, 0))  # X' u
    small = np.zeros((0, 0))  # u' X v: two diagonals, but for rounding
    step, settled, since_start, largest = None, False, 0, 0.0
    while right.shape[1] < width:
        if step is None:  # the first vector, or the last start has reached all it can
            step, since_start = _orthogonal(rng.standard_normal(width), right), 0
        v = step / np.linalg.norm(step)
        known = back.T @ v
        pulled = _total(centred, partial(products, ahead=v - left @ known), width + 1)
        missed = left.T @ pulled[:-1]  # what rounding left of the earlier u in the new one
        length = np.sqrt(max(pulled[-1] - missed @ missed, 0))
        right, small = np.column_stack([right, v]), np.column_stack([small, known + missed])
        step, since_start, largest = None, since_start + 1, max(largest, length)
        if length > NOTHING * largest:
            left = np.column_stack([left, (v - left @ (known + missed)) / length])
            back = np.column_stack([back, (pulled[:-1] - back @ missed) / length])
            small = np.vstack([small, np.append(np.zeros(small.shape[1] - 1), length)])
            step = _orthogonal(back[:, -1], right)
            if np.linalg.norm(step) <= NOTHING * largest:
                step = None
        if min(small.shape) < components:
            continue
        p, deviations, q = np.linalg.svd(small, full_matrices=False)
        errors = np.linalg.norm(back @ p[:, :components] - right @ q[:components].T * deviations[:components], axis=0)
        if errors.max() <= tolerance * deviations[0]:
            if settled and since_start >= CONFIRMING:
                break
            if not settled:  # a deviation that several directions share shows once per start
                settled, step = True, None
    centred.unpersist()
    _, deviations, q = np.linalg.svd(small, full_matrices=False)
    real = int((deviations[:components] > NOTHING * largest).sum())
    return found._replace(directions=right @ q[:real].T, deviations=deviations[:real] / np.sqrt(n)), blocks


def whiten(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4, steps: int = 256) -> DataFrame:
    """Every usable row's place along the main directions, in units of the deviation along each.

    One row per row of ``df`` and component: ``key``, component (from 1), n (distinct vectors),
    deviation (exact squared distance from the mean, times n squared), whitened, explained (the
    component's share of the variance) and identity_error (how far the whitened distinct
    vectors' covariance is from the identity). Equal rows and null keys stay. Vectors that are
    null or have null or non-finite entries are left out, shorter ones are filled with zeros. A
    table whose vectors don't differ has no components, so no rows.
    """
    rows, width = rounded(df.select(key, vector), vector, steps)
    found, blocks = fit(rows.select(vector), width, components)
    k = len(found.deviations)

    def spread(x: np.ndarray) -> np.ndarray:
        white = found.apply(x)
        return np.concatenate([white.sum(0), (white.T @ white).ravel()])

    error = 0.0
    if k:
        sums = _total(blocks, spread, k + k * k) / found.n
        error = float(np.abs(sums[k:].reshape(k, k) - np.outer(sums[:k], sums[:k]) - np.eye(k)).max())

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width) if k else np.zeros((0, width), np.int64)
            white = found.apply(x)
            again = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(again)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array((x * x).sum(1)[again]), pa.array((x @ found.sums)[again]), pa.array(white.ravel()),
                 pa.array(np.tile(found.explained if k else np.zeros(0), len(x)))],
                ["key", "component", "squares", "product", "whitened", "explained"])

    placed = rows.mapInArrow(places, f"key {df.schema[key].dataType.simpleString()}, component int, squares long, product long, whitened double, explained double")
    whole = lambda value: F.lit(str(value)).cast("decimal(38,0)")
    middle = sum(int(s) ** 2 for s in found.sums)
    deviation = F.expr("cast(squares as decimal(38,0))") * whole(found.n**2) - F.expr("cast(product as decimal(38,0))") * whole(2 * found.n) + whole(middle)
    return placed.select(F.col("key").alias(key), "component", F.lit(found.n).cast("long").alias("n"), deviation.cast("decimal(38,0)").alias("deviation"),
                         "whitened", "explained", F.lit(error).alias("identity_error"))
