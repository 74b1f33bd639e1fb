"""Near-duplicate embeddings through ordered lists of nearest pivots."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.common import components, read_table, written
from ridelens.llm.vectors import matrix, sampled, usable

MOST_PIVOTS = 16_384
LINKED = "vec_id long, links long, root long"


def lowest_reachable(links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over a symmetric link matrix."""
    root = ids.copy()
    while True:
        near = np.minimum(root, np.where(links, root, np.iinfo(np.int64).max).min(axis=1))
        if np.array_equal(near, root):
            return root
        root = near


def link_vectors(vectors: DataFrame, least: float = 0.95, nearest: int = 16, shared: int = 2, block_rows: int = 1024) -> DataFrame:
    """Links between ``vectors`` (vec_id, embedding) whose cosine is at least ``least``.

    About 4 * sqrt(rows) of the vectors, MOST_PIVOTS at most, serve as pivots. A vector is
    described by its ``nearest`` pivots in order and stands in the list of each. Two vectors that
    share ``shared`` pivots are compared in double precision, once, in the list of the first pivot
    they share. Equal vectors are compared as one; long lists are split into blocks that meet pair
    by pair, and links are counted there, never listed.

    Returns one row per row of ``vectors``: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable) and kept (whether that is its own). Vectors that are
    null, zero or hold a null or non-finite component link with nothing. An empty table gives no
    rows and other columns are ignored. Vectors must be equally long.
    """
    spark = vectors.sparkSession
    alike = usable(vectors).groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    alike = written(alike.select(F.col("first").alias("vec_id"), "copies", "embedding"), "vector-classes")
    rows = alike.count()
    everything = vectors.select("vec_id", "embedding")
    if not rows:
        return everything.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    pivots = sampled(alike, min(MOST_PIVOTS, 4 * math.isqrt(rows) + 1))
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    near = min(nearest, len(pivots))
    shares = min(shared, near)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                likeness = matrix(batch["embedding"]) @ pivots.T
                order = np.argpartition(-likeness, near - 1, axis=1)[:, :near]
                order = np.take_along_axis(order, np.argsort(-np.take_along_axis(likeness, order, axis=1), axis=1), axis=1)
                lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * near, order.ravel().astype(np.int32))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "pivots"])

    kind = alike.schema["embedding"].dataType.simpleString()
    described = alike.mapInArrow(describe, f"vec_id long, copies long, embedding {kind}, pivots array<int>")
    listed = written(described, "vector-pivots").withColumn("pivot", F.explode("pivots"))
    lengths = listed.groupBy("pivot").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("_blocks"))
    block = F.pmod(F.xxhash64("vec_id"), F.col("_blocks")).cast("int")
    meeting = (
        listed.join(lengths, "pivot")
        .withColumn("block", block)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("low", F.least("block", "_other"))
        .withColumn("high", F.greatest("block", "_other"))
        .drop("_blocks", "_other")
    )

    def compare(table: pa.Table) -> pa.Table:
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        pivot, block = table["pivot"][0].as_py(), table["block"].to_numpy()
        known, place = np.unique(matrix(table["pivots"]).astype(np.int64), return_inverse=True)
        member = np.zeros((len(ids), len(known)), dtype=np.float32)
        np.put_along_axis(member, place.reshape(len(ids), -1), 1, axis=1)
        earlier = member[:, known < pivot]
        links = (member @ member.T >= shares) & (earlier @ earlier.T == 0)
        if table["low"][0].as_py() != table["high"][0].as_py():
            links &= block[:, None] != block[None, :]
        np.fill_diagonal(links, False)
        rows = matrix(table["embedding"])
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        links &= rows @ rows.T >= least
        linked = links.any(axis=1)
        root = lowest_reachable(links[np.ix_(linked, linked)], ids[linked]) if linked.any() else ids[linked]
        return pa.table({"vec_id": ids[linked], "links": (links @ copies)[linked], "root": root})

    found = written(meeting.groupBy("pivot", "low", "high").applyInArrow(compare, LINKED), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")), "vector-components")
    classes = alike.join(counts, "vec_id", "left").join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    classes = classes.select(
        F.col("embedding").alias("_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    joined = everything.join(classes, F.col("embedding") == F.col("_embedding"), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, with the number of links of each."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
