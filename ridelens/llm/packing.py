"""Pack token pieces into sequences of a fixed length with little padding."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.common import read_table, running_total, set_aside, written
from ridelens.llm.tokens import token_pieces

SEQUENCE = 4096


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of items that fits the capacity: a knapsack by dynamic programming."""
    best = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, side="right")
        if fits:
            worth = best[room - sizes[:fits]] + values[:fits]
            top = int(np.argmax(worth))
            if worth[top] > 0:
                best[room], last[room] = worth[top], top
    pattern, room = np.zeros(len(sizes)), capacity
    while last[room] >= 0:
        pattern[last[room]] += 1
        room -= sizes[last[room]]
    return best[capacity], pattern


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often each is used, which together hold ``demand`` items of each size.

    Column generation: a linear program over the patterns found so far prices each size, and the
    knapsack looks for a pattern worth more than the one sequence it costs. It stops when the
    program is within half a sequence or a ten-thousandth of its optimum. Uses are rounded down;
    what remains, less than a pattern for each size, is placed first fit by falling size.
    ``sizes`` ascend.
    """
    each = capacity // sizes
    patterns, inverse = np.diag(each.astype(float)), np.diag(1.0 / each)
    uses = demand / each
    for _ in range(50 * len(sizes)):
        worth, pattern = best_pattern(inverse.sum(axis=0), sizes, capacity)
        if uses.sum() * (1 - 1 / max(worth, 1.0)) <= max(0.5, 1e-4 * uses.sum()):
            break
        change = inverse @ pattern
        steps = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(steps))
        uses = np.maximum(uses - steps[out] * change, 0)
        uses[out] = steps[out]
        patterns[:, out] = pattern
        inverse[out] /= change[out]
        others = np.arange(len(sizes)) != out
        inverse[others] -= np.outer(change[others], inverse[out])
    plan, left = [], demand.astype(np.int64)
    for k in np.argsort(-uses):
        pattern = patterns[:, k].astype(np.int64)
        held = pattern > 0
        times = min(int(uses[k] + 1e-6), int((left[held] // pattern[held]).min()))
        if times:
            plan.append((pattern, times))
            left -= times * pattern
    room, rest = np.zeros(0, dtype=np.int64), []
    for k in range(len(sizes) - 1, -1, -1):
        for _ in range(left[k]):
            free = np.flatnonzero(room >= sizes[k])
            if not len(free):
                room = np.append(room, capacity)
                rest.append(np.zeros(len(sizes), dtype=np.int64))
                free = [len(room) - 1]
            room[free[0]] -= sizes[k]
            rest[free[0]][k] += 1
    return plan + [(pattern, 1) for pattern in rest]


def pack(pieces: DataFrame, capacity: int = SEQUENCE, grid: int = 16) -> DataFrame:
    """``pieces`` (doc_id, start, length, ...) with the ``sequence_id`` and ``offset`` they get.

    Lengths count in steps of ``grid``, rounded up, so at most capacity / grid counts reach the
    driver, where they become cutting patterns. The pieces of each length class are ranked, and a
    pattern takes the next ranks of its classes. Pieces of a sequence lie side by side from
    offset 0. Every length must be from 1 to ``capacity``; other columns are kept, but for
    those named sequence_id and offset, repeated rows are packed one by one, and no pieces give no
    sequences.
    """
    spark = pieces.sparkSession
    pieces, columns = set_aside(pieces.drop("sequence_id", "offset"), "doc_id", "start", "length")
    classed = pieces.withColumn("_class", F.ceil(F.col("length") / grid).cast("int"))
    counts = sorted(classed.groupBy("_class").count().collect())
    runs, sequence = [], 0
    if counts:
        sizes, demand = (np.array(x, dtype=np.int64) for x in zip(*counts, strict=True))
        begun = np.zeros(len(sizes), dtype=np.int64)
        for pattern, times in cutting_patterns(sizes, demand, capacity // grid):
            for k in np.flatnonzero(pattern):
                end = begun[k] + times * pattern[k]
                runs.append((int(sizes[k]), int(begun[k]), int(end), int(pattern[k]), sequence))
                begun[k] = end
            sequence += times
    table = spark.createDataFrame(runs, "_class int, _from long, _to long, _each long, _first long")
    ranked = running_total(classed.withColumn("_one", F.lit(1)), "_one", ["_class"], ["doc_id", "start"], sum(n for _, n in counts), "_rank")
    placed = ranked.join(F.broadcast(table), "_class").where("_rank >= _from and _rank < _to")
    placed = placed.withColumn("sequence_id", F.col("_first") + F.floor((F.col("_rank") - F.col("_from")) / F.col("_each")))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("_class"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")
    return placed.select(*columns, "sequence_id", offset)


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Which sequence each piece of each document goes to, with a checksum of its token ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer, SEQUENCE)
    checked = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(written(checked, "token-pieces"))
