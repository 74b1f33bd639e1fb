"""Shuffle documents uniformly into shards of exact sizes."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.common import partitions, permuted, read_table, set_aside


def hypergeometric(left: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``n`` rows go to each shard if all places ``left`` are equally likely.

    Every place is first taken with the same probability. That gives a uniform choice of about n
    places, from which the few too many are taken back, or to which the missing ones are added, at
    random. This is exact for counts of any size.
    """
    taken = rng.binomial(left, n / max(1, int(left.sum())))
    over = int(taken.sum()) - n
    pool = taken if over > 0 else left - taken
    places = rng.choice(int(pool.sum()), abs(over), replace=False, shuffle=False) if over else np.zeros(0, np.int64)
    moved = np.bincount(np.searchsorted(np.cumsum(pool), places, side="right"), minlength=len(left))
    return taken - np.sign(over) * moved


def communication_matrix(rows: list[int], shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many rows each partition sends to each shard, and the shards' sizes.

    Shard sizes differ by one at most. Each partition's line is a multivariate hypergeometric draw
    from the places left, as if all rows had been shuffled at once.
    """
    size, more = divmod(sum(rows), shards)
    sizes = np.full(shards, size, dtype=np.int64)
    sizes[:more] += 1
    left, rng = sizes.copy(), np.random.default_rng(seed)
    sent = np.zeros((len(rows), shards), dtype=np.int64)
    for k, n in enumerate(rows):
        sent[k] = hypergeometric(left, n, rng)
        left -= sent[k]
    return sent, sizes


def shuffle_into_shards(docs: DataFrame, shards: int = 24, seed: int = 0, file_rows: int = 20_000) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``shard`` and ``slot``, a uniform shuffle of all rows.

    Rows are dealt by doc_id into about sqrt(rows) partitions and permuted there; the
    communication matrix then says which of them go to which shard, and a second permutation
    orders each shard. Shard sizes differ by one at most and slots run from 0 without gaps. Only
    the partitions' row counts reach the driver. The result is partitioned by shard and runs of
    about ``file_rows`` slots. The same rows and seed give the same shards.

    Null and empty texts are rows like others; rows with equal ids are shuffled one by one; an empty
    table stays empty. Other columns are kept; columns named shard and slot are replaced.
    """
    spark = docs.sparkSession
    docs, columns = set_aside(docs.drop("shard", "slot"), "doc_id", "text")
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(max(1, math.isqrt(docs.count()))))
    counted = sorted(docs.groupBy(bucket.alias("bucket")).count().collect())
    sent, sizes = communication_matrix([n for _, n in counted], shards, seed)
    until = np.cumsum(sent, axis=1)
    offsets = np.cumsum(sent, axis=0) - sent - (until - sent)
    lines = spark.createDataFrame(
        [(int(b), u.tolist(), o.tolist()) for (b, _), u, o in zip(counted, until, offsets, strict=True)],
        "_bucket long, _until array<long>, _offsets array<long>",
    )
    local = Window.partitionBy("_bucket").orderBy(F.xxhash64("doc_id", "text", F.lit(seed + 1)), "doc_id")
    placed = (
        docs.withColumn("_bucket", bucket)
        .withColumn("_rank", F.row_number().over(local) - 1)
        .join(lines, "_bucket")
        .withColumn("shard", F.size(F.filter("_until", lambda u: u <= F.col("_rank"))))
        .withColumn("_size", F.element_at(F.array(*map(F.lit, sizes.tolist())), F.col("shard") + 1))
        .withColumn("_place", F.col("_rank") + F.element_at("_offsets", F.col("shard") + 1))
    )
    slot = permuted(F.col("_place"), F.col("_size"), [F.col("shard"), F.lit(seed)])
    placed = placed.withColumn("slot", slot).select(*columns, "shard", "slot")
    return placed.repartition(partitions(spark), "shard", F.floor(F.col("slot") / file_rows))


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the uniform shuffle puts each document, with the size and checksum of what is there."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(read_table(spark, data_dir, "documents"), file_rows=256).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
