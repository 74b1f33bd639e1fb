"""Nearest neighbours through binary codes cut into indexed substrings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.common import read_table, written
from ridelens.llm.vectors import matrix, sampled, usable

FOUND = "query_id long, vec_id long, score double"
BYTES = np.arange(256, dtype=np.uint8)


def learn_rotation(centred: np.ndarray, rng: np.random.Generator, steps: int = 20) -> np.ndarray:
    """A rotation after which the vectors lie close to the corners of a cube, so signs keep their angles."""
    rotation, _ = np.linalg.qr(rng.standard_normal((centred.shape[1],) * 2))
    for _ in range(steps):
        left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ rotation))
        rotation = left @ right
    return rotation


class BinaryCodes:
    """Codes of several learned rotations, and the Hamming radius that holds true neighbours.

    Fitted on a bounded sample: the radius covers all but ``missed`` of the sample's own ``k``
    nearest neighbours, which are farther apart than those in the whole table.
    """

    def __init__(self, sample: np.ndarray, k: int, rotations: int = 4, missed: float = 0.001, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.mean = sample.mean(axis=0)
        self.axes = np.hstack([learn_rotation(sample - self.mean, rng) for _ in range(rotations)])
        codes, squares, hamming = self.encode(sample), (sample**2).sum(axis=1), []
        near = min(k, len(sample) - 1)
        for row in range(len(sample) if near else 0):
            distance = squares - 2 * (sample @ sample[row])
            distance[row] = np.inf
            closest = np.argpartition(distance, near - 1)[:near]
            hamming.append(np.bitwise_count(codes[closest] ^ codes[row]).sum(axis=1))
        self.radius = int(np.quantile(np.concatenate(hamming), 1 - missed, method="higher")) if hamming else 0

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.mean) @ self.axes > 0, axis=1)


class SubstringIndex:
    """Rows by the value of each byte of their code."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = []
        for column in codes.T:
            bounds = np.cumsum(np.bincount(column, minlength=256))[:-1]
            self.rows.append(np.split(np.argsort(column, kind="stable"), bounds))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits.

        Such a row differs little in one byte at least: by radius // bytes bits in one of the first
        radius % bytes + 1 bytes, or by one bit less in another. Only those values are looked up.
        """
        if radius >= 8 * len(code):
            return np.arange(len(self.codes))
        share, more = divmod(radius, len(code))
        hit = np.zeros(len(self.codes), dtype=bool)
        for k, value in enumerate(code):
            probes = np.flatnonzero(np.bitwise_count(BYTES ^ value) <= (share if k <= more else share - 1))
            if len(probes):
                hit[np.concatenate([self.rows[k][p] for p in probes])] = True
        rows = np.flatnonzero(hit)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 10, sample: int = 4096, block_rows: int = 4096, block_queries: int = 4096
) -> DataFrame:
    """The ``k`` nearest ``vectors`` (vec_id, embedding) of each of ``queries``, by Euclidean distance.

    Codes are learned on at most ``sample`` vectors; every vector is indexed. Vectors and queries
    meet in blocks of about ``block_rows`` and ``block_queries``: a block's index retrieves every
    code within the learned radius, and the original vectors rank what it finds. Queries that find
    fewer than ``k`` there, such as outliers, are compared with every vector.

    Returns query_id, rank from 1, vec_id and score, ties going to the smaller vec_id. A query is
    not its own neighbour, nor are rows that repeat its id. Vectors that are null, zero or hold a
    null or non-finite component take no part; an empty table gives no rows; other columns are
    ignored. Vectors must be equally long.
    """
    vectors, queries = usable(vectors), usable(queries)
    learned = sampled(vectors, sample)
    if not len(learned):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = BinaryCodes(learned, k)
    blocks = -(-vectors.count() // block_rows)

    def dealt(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
        return rows.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def search(held: pa.Table, asked: pa.Table, radius: int) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(held) and len(asked):
            rows, ids = matrix(held["embedding"]), held["vec_id"].to_numpy()
            index = SubstringIndex(codes.encode(rows))
            points = matrix(asked["embedding"])
            for query, point, code in zip(asked["vec_id"].to_numpy(), points, codes.encode(points), strict=True):
                near = index.within(code, radius)
                near = near[ids[near] != query]
                score = np.sqrt(((rows[near] - point) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], score))[:k]
                found["query_id"].append(np.full(len(best), query))
                found["vec_id"].append(ids[near][best])
                found["score"].append(score[best])
        types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({name: pa.array(np.concatenate(x) if x else [], types[name]) for name, x in found.items()})

    def ranked(queries: DataFrame, radius: int) -> DataFrame:
        turns = max(1, -(-queries.count() // block_queries))
        held = dealt(vectors, "_block", blocks, "_turn", turns).groupBy("_block", "_turn")
        asked = dealt(queries, "_turn", turns, "_block", blocks).groupBy("_block", "_turn")
        found = held.cogroup(asked).applyInArrow(lambda rows, points: search(rows, points, radius), FOUND)
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    near = written(ranked(queries, codes.radius), "neighbours")
    complete = near.where(F.col("rank") == k).select("query_id")
    short = written(queries.join(complete, F.col("vec_id") == F.col("query_id"), "left_anti"), "neighbours")
    if short.isEmpty():
        return near
    return near.join(complete, "query_id", "left_semi").union(ranked(short, 8 * codes.encode(learned[:1]).shape[1]))


def hundredth_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
