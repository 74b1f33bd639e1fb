"""Documents whose sets of word n-grams are alike, joined fragment by fragment."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.common import components, partitions, perhaps_among, read_table, runs, written
from ridelens.llm.near_vectors import lowest_reachable
from ridelens.llm.shingles import HASHED_BYTES, mixed, shingle_sets
from ridelens.llm.tokens import slices

U = np.uint64
#: Sets with fewer possible differences are found by their first n-grams.
FEW = 6
#: Differences per fragment between sets that only just are alike.
TOUCHED = 2.2
#: Equal fragments to expect between such sets; all are missed once in e ** EQUAL times.
EQUAL = 16
SETS = "doc_id long, n_shingles long, digest long"


def cells(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets have one in common if they are at least ``percent`` alike.

    Sizes fall into classes that double; a set also joins the next class if an alike set may be
    there. The n-grams, ordered by hash, are cut into fragments so wide that about one in nine is
    equal in two sets which only just are alike, and a fragment's content is its key. Every set has
    as many keys as make ``EQUAL`` equal ones likely, from several orders if it is small. Thus two
    texts that only share a passage have no key in common, since none of their fragments lies
    within it. Sets with few possible differences instead use their first n-grams in hash order,
    so many that alike sets share one.
    """
    size = len(grams)
    own = size.bit_length() - 1
    keys = []
    for kind in (own, own + 1):
        if kind > own and 100 * size < percent << kind:
            continue
        salt = mixed(np.array([kind], U))
        differences = (4 << kind) * (100 - percent) / (100 + percent)
        if differences < FEW:
            keys.append(mixed(grams[: size - (size * percent + 99) // 100 + 1] + salt))
            continue
        fragments = round(differences / TOUCHED)
        needed = math.ceil(EQUAL * math.exp(differences / fragments))
        orders = np.arange(-(-needed // fragments), dtype=U)
        hashes = np.sort(mixed(grams ^ mixed(orders + salt)[:, None]), axis=1)
        part = (((hashes >> U(32)) * U(fragments)) >> U(32)) + orders[:, None] * U(fragments)
        hashes, part = hashes[part < needed], part[part < needed].astype(np.int64)
        first = np.flatnonzero(np.diff(part, prepend=-1))
        wide = np.diff(np.append(first, len(part))) >= (1 << kind) / fragments / 2
        if len(first):
            keys.append(mixed(np.add.reduceat(hashes, first) + part[first].view(U) + salt)[wide])
    return np.concatenate([np.zeros(0, U), *keys])


def overlaps(ids: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, width: int = 2048) -> np.ndarray:
    """How many n-grams each set of ``left`` shares with each of ``right``.

    The n-gram order is cut into fragments of ``width`` n-grams; each gives the pairs' partial
    overlaps, which are summed.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(ids)), sizes)
    grams, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]
    shared = column >= 0
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        rows = slice(*np.searchsorted(column, [begin, begin + width]))
        fragment = np.zeros((len(ids), width), dtype=np.float32)
        fragment[owner[rows], column[rows] - begin] = 1
        total += fragment[left] @ fragment[right].T
    return total


def compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """For every meeting of two blocks, each linked document with the smallest one it reaches there."""
    for meeting in runs(batches, "meeting"):
        ids, home = meeting["doc_id"].to_numpy(), meeting["home"].to_numpy(zero_copy_only=False)
        flat, bounds = meeting["grams"].flatten().to_numpy().view(U), meeting["grams"].offsets.to_numpy()
        sets = np.split(flat, (bounds[1:-1] - bounds[0]))
        sizes = np.array([len(s) for s in sets])
        left = np.flatnonzero(home)
        right = np.flatnonzero(~home) if not home.all() else left
        common = overlaps(ids, sets, left, right)
        alike = 100 * common >= percent * (sizes[left][:, None] + sizes[right][None, :] - common)
        links = np.zeros((len(ids), len(ids)), dtype=bool)
        links[np.ix_(left, right)] = alike
        links |= links.T
        np.fill_diagonal(links, False)
        linked = links.any(axis=1)
        if linked.any():
            root = lowest_reachable(links[np.ix_(linked, linked)], ids[linked])
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(root)], names=["a", "b"])


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, block_rows: int = 512) -> DataFrame:
    """Groups of ``docs`` (doc_id, text) whose sets of ``words``-word n-grams are alike.

    Two documents link when their sets' intersection is at least ``percent`` hundredths of their
    union. Words are runs of characters other than ASCII white space, A-Z counting as a-z; a text
    with fewer words than an n-gram has its whole sequence as one.

    Equal sets are first reduced to one document. Documents that share a key (see ``cells``) form
    families; within a family all pairs are counted exactly, in blocks of about ``block_rows``.
    A link is lost only if two alike sets have no key in common: less than once in a million pairs
    that only just are alike, and ever less often the more alike they are.

    Returns one row per row of ``docs``: doc_id, n_shingles and component_id, the smallest doc_id
    reachable by links. Null texts and texts without words link with nothing; rows with equal ids
    share their links; one with a null id belongs to the documents with the same set, if any, and has
    a null component_id otherwise; an empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")

    def digest_of(grams: np.ndarray) -> int:
        return int(mixed(np.add.reduce(mixed(grams), keepdims=True) + U(len(grams)))[0].astype(np.int64))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices(b, "text", HASHED_BYTES) for b in batches):
            found = [(len(grams), digest_of(grams)) for grams in shingle_sets(batch["text"], words)]
            counts, digests = (pa.array(x, pa.int64()) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], counts, digests], names=["doc_id", "n_shingles", "digest"])

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in chain.from_iterable(slices(b, "text", HASHED_BYTES) for b in batches):
            docs, keys = [], [np.zeros(0, U)]
            for doc, grams in zip(batch["doc_id"].to_pylist(), shingle_sets(batch["text"], words), strict=True):
                digest = digest_of(grams)
                if len(grams) and digest not in seen:
                    seen.add(digest)
                    docs.append(doc)
                    keys.append(cells(grams, percent))
            doc = np.repeat(np.array(docs, np.int64), [len(k) for k in keys[1:]])
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(np.concatenate(keys).view(np.int64))], names=["doc_id", "cell"])

    described = written(docs.mapInArrow(describe, SETS), "shingle-digests")
    some = described.where("n_shingles > 0")
    firsts = some.groupBy("digest").agg(F.min("doc_id").alias("first"))
    named = written(described.select("doc_id", "n_shingles", "digest").join(firsts, "digest", "left").drop("digest"), "shingle-classes")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not len(batch):
                continue
            key, doc = batch["cell"].to_numpy(), batch["doc_id"].to_numpy()
            new = np.flatnonzero(np.diff(key, prepend=key[0] - 1))
            head = np.repeat(doc[new], np.diff(np.append(new, len(key))))
            if last is not None and last[0] == key[0]:
                head[: new[1] if len(new) > 1 else len(key)] = last[1]
            last = key[-1], head[-1]
            pairs = np.unique(np.stack([doc, head], axis=1)[doc != head], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    keyed = docs.where("doc_id is not null").mapInArrow(key, "doc_id long, cell long")
    # With its smallest document at the head of every cell, a large group meets around few heads.
    met = keyed.repartition(partitions(spark), "cell").sortWithinPartitions("cell", "doc_id").mapInArrow(gather, "a long, b long")
    met = written(met.distinct(), "shingle-meetings")
    first_of = named.where("first is not null").select(F.col("doc_id").alias("_id"), F.col("first").alias("_first")).distinct()
    for side in ("a", "b"):
        met = met.join(first_of, F.col(side) == F.col("_id")).withColumn(side, F.col("_first")).drop("_id", "_first")
    # A document of a large group meets many heads. Tying each of them, and the document, to the lowest one
    # keeps the family together with far fewer links. A document has no more heads than keys.
    low = F.min("b").over(Window.partitionBy("a"))
    tied = F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
    met = met.withColumn("low", low).select(F.inline(tied)).where("a <> b").distinct()
    families = written(components(met, "shingle-families"), "shingle-families")

    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("_blocks"))
    placed = families.join(blocks, "component").withColumn("_block", F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int"))
    placed = placed.withColumnRenamed("node", "doc_id")
    texts = perhaps_among(docs, placed).where("_perhaps").drop("_perhaps").join(placed, "doc_id")

    def gram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices(b, "text", HASHED_BYTES) for b in batches):
            sets = [grams.view(np.int64) for grams in shingle_sets(batch["text"], words)]
            bounds = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(sets)))
            kept = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), lists], names=[*kept, "grams"])

    sets = texts.mapInArrow(gram_sets, "doc_id long, component long, _blocks int, _block int, grams array<long>")
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    meeting = sets.withColumn("_other", other).select(
        F.xxhash64("component", F.least("_block", "_other"), F.greatest("_block", "_other")).alias("meeting"),
        "doc_id",
        (F.col("_block") <= F.col("_other")).alias("home"),
        "grams",
    )
    meeting = meeting.repartition(partitions(spark), "meeting").sortWithinPartitions("meeting")
    links = meeting.mapInArrow(lambda batches: compare(batches, percent), "a long, b long")
    found = components(links, "shingle-links").withColumnRenamed("node", "first")
    return named.join(found, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word n-grams, nine tenths alike."""
    return similar_documents(read_table(spark, data_dir, "documents"), words=3, percent=90)
