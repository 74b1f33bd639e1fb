"""Helpers that the corpus operators share: tables, running totals, permutations, components."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.session import new_output_folder

#: A word: a longest run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """The same rows, written to the shared folder and read back.

    Later steps then reread files instead of repeating the work, also after an executor is lost.
    """
    folder = new_output_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def perhaps_among(df: DataFrame, ids: DataFrame) -> DataFrame:
    """``df`` (doc_id, ...) with ``_perhaps``: false only for rows whose id isn't in ``ids`` (doc_id).

    The ids set bits in a map of 8 million, whose 131,072 words at most are broadcast. Rows that are
    surely not among few ids thus need no shuffle; the others still have to be joined.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 23))
    words = (
        ids.select(F.shiftright(bit, 6).alias("_word"), bit.alias("_bit"))
        .groupBy("_word")
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(_bit % 64 as int))")).alias("_bits"))
    )
    found = df.withColumn("_bit", bit).withColumn("_word", F.shiftright("_bit", 6)).join(F.broadcast(words), "_word", "left")
    perhaps = F.expr("coalesce(shiftrightunsigned(_bits, cast(_bit % 64 as int)) & 1, 0) = 1")
    return found.withColumn("_perhaps", perhaps).drop("_word", "_bit", "_bits")


def set_aside(df: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``df`` with its columns but ``used`` under names that no helper column has, and how to select all back."""
    names = [c if c in used else f"other column {k}" for k, c in enumerate(df.columns)]
    return df.toDF(*names), [F.col(name).alias(c) for name, c in zip(names, df.columns, strict=True)]


def running_total(df: DataFrame, value: str, group: Sequence[str], order: Sequence[str], rows: int, into: str) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the rows of the same group that come before this one.

    The order within a group is pseudorandom but repeatable. Rows are dealt into about sqrt(rows)
    buckets by a hash of ``order``; totals run within a bucket and over the buckets' sums, so no
    task needs more than about sqrt(rows) rows of a group at once, however large the group is.
    ``group`` columns must not be null. ``df`` is read twice.
    """
    buckets = max(1, math.isqrt(rows))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    keys = [*group, "_bucket"]
    before = (Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    offsets = offsets.select(
        *keys,
        F.coalesce(F.sum("_sum").over(Window.partitionBy(*group).orderBy("_bucket").rowsBetween(*before)), F.lit(0)).alias("_offset"),
    )
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(*before)
    return (
        dealt.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(offsets, keys)
        .withColumn(into, F.col("_offset") + F.col("_inside"))
        .drop("_bucket", "_inside", "_offset")
    )


def permuted(index: Column, size: Column, keys: Sequence[Column], rounds: int = 12) -> Column:
    """The image of ``index`` in 0..size-1 under a pseudorandom permutation of 0..size-1.

    The swap-or-not shuffle: each round pairs every index with another one and swaps the pair or
    leaves it by a hash of its larger member. Every round is one-to-one for any size, so the whole
    is, without a sort or a table of the permutation. ``keys`` choose the permutation.
    """
    size = size.cast("long")

    def one_round(place: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(step, *keys), size) - place, size)
        swap = F.xxhash64(F.greatest(place, partner), step, *keys) % 2 == 0
        return F.when(swap, partner).otherwise(place)

    return F.coalesce(F.reduce(F.sequence(F.lit(1), F.lit(rounds)), index.cast("long"), one_round), F.lit(0).cast("long"))


def components(links: DataFrame, job: str) -> DataFrame:
    """Connected components: one row (node, component) per node of ``links`` (a, b).

    A component is named by its smallest node. Alternates the large-star and small-star steps,
    which reattach each node's neighbours to the smallest one known, until nothing changes.
    Rounds grow with the logarithm of a component's size; each round's links are written to the
    shared folder. Neighbourhoods are only ever reduced to their minimum, never gathered.
    """
    stars = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), job
    )
    state = None
    while True:
        after = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == state:
            break
        state = after
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        stars = written(small.union(lowest.select("a", F.col("low").alias("b"))).distinct(), job)
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The rows of each run of equal ``key``, also where a run spans several batches."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(batch)]
        for begin, end in zip(cuts, cuts[1:], strict=False):
            if waiting and waiting[0][key][0].as_py() != keys[begin]:
                yield pa.concat_batches(waiting)
                waiting = []
            waiting.append(batch.slice(begin, end - begin))
    if waiting:
        yield pa.concat_batches(waiting)
