"""Whitening of embeddings: leading principal components by Chebyshev-filtered subspace iteration.

The covariance matrix is never formed. Each step multiplies it with a thin block of vectors in one pass
over the embeddings; partitions return only their share of the product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.common import read_table, written
from ridelens.llm.vectors import matrix

#: Entries beyond this size count as missing: their squares would leave the range of whole numbers.
LARGEST = 1e9
#: Vectors in the block beyond the components wanted; they take up the nearest unwanted directions.
SPARE = 16
#: Length of what is left of ``covariance @ component - eigenvalue * component``, against the largest eigenvalue.
TOLERANCE = 1e-13
SUMS = 8


@dataclass
class Components:
    """``vectors`` has a component per column, by falling eigenvalue; ``sums`` are the columns' exact sums."""

    rows: int
    sums: np.ndarray
    vectors: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    @property
    def centre(self) -> np.ndarray:
        return self.sums.astype(float) / self.rows


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """vec_id and x, the embedding's entries as whole numbers floor(64 * entry) + 1000000.

    Leaves out vectors that are null, empty or hold a null, non-finite or oversized entry, and vectors of
    another length than most.
    """
    entries = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("long") + 1_000_000)
    fit = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < LARGEST)) & (F.size("embedding") > 0)
    kept = written(vectors.where(fit).select("vec_id", entries.alias("x")), "whole_vectors")
    lengths = kept.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(2).collect()
    return kept.where(F.size("x") == lengths[0].length) if len(lengths) > 1 else kept


def summed(rows: DataFrame, product: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum over all batches of ``product`` of their vectors. At most SUMS arrays reach the driver."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if len(batch):
                total += product(matrix(batch["x"]))
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for part in batch["total"]:
                total += np.frombuffer(part.as_py()).reshape(shape)
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    parts = rows.select("x").mapInArrow(multiply, "total binary").repartition(SUMS).mapInArrow(add, "total binary")
    return sum((np.frombuffer(row.total).reshape(shape) for row in parts.collect()), np.zeros(shape))


def lower_bound(times: Callable[[np.ndarray], np.ndarray], size: int, random: np.random.Generator, steps: int = 8) -> float:
    """A number just below the smallest eigenvalue, from a few steps of the Lanczos recurrence."""
    found, diagonal, beside = [random.normal(size=size)], [], []
    found[0] /= np.linalg.norm(found[0])
    for _ in range(min(steps, size)):
        image = times(found[-1][:, None])[:, 0]
        diagonal.append(found[-1] @ image)
        for _ in range(2):
            for v in found:
                image = image - (v @ image) * v
        beside.append(np.linalg.norm(image))
        if beside[-1] <= 1e-12 * abs(diagonal[0]):
            break
        found.append(image / beside[-1])
    small = np.diag(diagonal) + np.diag(beside[: len(diagonal) - 1], 1) + np.diag(beside[: len(diagonal) - 1], -1)
    values, vectors = np.linalg.eigh(small)
    return max(0.0, values[0] - beside[-1] * abs(vectors[-1, 0]))


def filtered(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, image: np.ndarray, low: float, high: float, largest: float, degree: int) -> np.ndarray:
    """The block under a Chebyshev polynomial of the covariance that stays small between ``low`` and ``high``.

    ``image`` is the covariance times the block. Terms are scaled by their size at ``largest``.
    """
    middle, half = (high + low) / 2, (high - low) / 2
    scale = first = half / (largest - middle)
    before, now = block, (image - middle * block) * (scale / half)
    for _ in range(degree - 1):
        next_scale = 1 / (2 / first - scale)
        before, now = now, 2 * next_scale / half * (times(now) - middle * now) - scale * next_scale * before
        scale = next_scale
    return now


def principal_components(rows: DataFrame, most: int = 32, degree: int = 8, seed: int = 11) -> Components | None:
    """The up to ``most`` leading components of the vectors x, or None for an empty table.

    Rounds of filter, QR and Rayleigh-Ritz go on until every wanted component satisfies its equation to
    TOLERANCE, or to the precision of the sums if that is coarser. Directions without variance are left out.
    """
    size = rows.select(F.size("x").alias("length")).first()
    if size is None:
        return None
    size = size.length
    totals = rows.agg(F.count("*").alias("n"), *[F.sum(F.col("x")[k]).alias(f"s{k}") for k in range(size)]).first()
    n, sums = totals.n, np.array([totals[f"s{k}"] for k in range(size)], np.int64)
    centre = sums.astype(float) / n

    def times(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            x = x - centre
            return x.T @ (x @ block)

        return summed(rows, product, block.shape) / n

    trace = float(summed(rows, lambda x: np.array([((x - centre) ** 2).sum()]), (1,))[0]) / n
    random = np.random.default_rng(seed)
    width = min(size, most + SPARE)
    block = np.linalg.qr(random.normal(size=(size, width)))[0]
    low = lower_bound(times, size, random) if width < size and trace else 0.0
    last = np.inf
    while True:
        image = times(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        wanted = min(most, width)
        missing = np.linalg.norm(image[:, :wanted] - block[:, :wanted] * values[:wanted], axis=0).max()
        exact = max(values[0], 0.0)
        if width == size or missing <= TOLERANCE * exact or (missing <= 1e-9 * exact and missing > last / 2):
            break
        last = missing
        high = max(values[-1], low + 1e-6 * exact)
        if high >= values[0]:
            low, high = 0.0, values[0] * (1 - 1e-6)
        block = np.linalg.qr(filtered(times, block, image, low, high, values[0], degree))[0]
    real = values[:wanted] > 1e-12 * max(trace, 1e-300)
    return Components(n, sums, block[:, :wanted][:, real], values[:wanted][real], trace)


def whitened(vectors: DataFrame, most: int = 32) -> DataFrame:
    """Every usable vector's share in each leading component, in units of the component's deviation.

    ``vectors`` has vec_id and embedding, a list of numbers; other columns are ignored. Returns a row per
    vector and component: vec_id, component (from 1), n (vectors that the fit covers, all that are usable),
    deviation (the vector's squared distance from the mean, times n squared; null where a long can't hold
    it), whitened, explained (the component's share of all variance) and identity_error (the largest
    difference between the covariance of ``whitened`` and the identity). ``whole_numbers`` says which
    vectors are left out. Repeated rows count each time. Without variance, or without rows, the result is empty.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = whole_numbers(vectors)
    found = principal_components(rows, most)
    if found is None or not len(found.eigenvalues):
        return vectors.sparkSession.createDataFrame([], schema)
    count = len(found.eigenvalues)
    turn = found.vectors / np.sqrt(found.eigenvalues)
    n, sums, centre = found.rows, found.sums, found.centre
    squares = summed(rows, lambda x: ((x - centre) @ turn).T @ ((x - centre) @ turn), (count, count)) / n
    means = summed(rows, lambda x: ((x - centre) @ turn).sum(axis=0), (count,)) / n
    error = float(np.abs(squares - np.outer(means, means) - np.eye(count)).max())
    explained = found.eigenvalues / found.trace

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            whole = batch["x"].flatten().to_numpy().reshape(len(batch), -1)
            away = n * whole - sums
            too_large = (away.astype(float) ** 2).sum(axis=1) >= 9.2e18
            deviation = pa.array((away * away).sum(axis=1), mask=too_large)
            each = pa.array(np.repeat(np.arange(len(batch)), count))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(each),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                    pa.array(np.full(len(each), n)),
                    deviation.take(each),
                    pa.array(((whole - centre) @ turn).ravel()),
                    pa.array(np.tile(explained, len(batch))),
                    pa.array(np.full(len(each), error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their 32 leading components."""
    return whitened(read_table(spark, data_dir, "embeddings"))
