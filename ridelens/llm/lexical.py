"""Ranked word search: the documents that share the most telling words with each query text.

A document's score is the inner product of its term weights with the query's. The documents of a
task lie in nested balls; a query opens the ball with the highest possible score first and leaves out
those that can't hold one of its best documents. Scores themselves are sums of whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.common import read_table, written

#: A-Z become a-z; digits, letters and all bytes of other characters stay; the rest separates terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Different terms and queries that are searched for at a time, so that no task gets an unbounded set.
BLOCK_TERMS = 4096
BLOCK_QUERIES = 1000
#: Document weights that a tree may hold.
TREE_CELLS = 1 << 22
LEAF = 64
PART = 1 << 20


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in runs of about PART bytes."""
    spaced = text.translate(TERM_BYTES)
    begin = 0
    while begin < len(spaced):
        end = spaced.find(b" ", begin + PART)
        end = len(spaced) if end < 0 else end
        yield spaced[begin:end].split()
        begin = end


def query_blocks(queries: DataFrame) -> Iterator[dict[int, set[bytes]]]:
    """The terms of each query (item_id, text), in blocks; rows with the same item_id are one query."""
    rows = queries.where("item_id is not null and text is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    block, known = {}, set()
    for item, same in groupby(rows.distinct().orderBy("item_id", "text").toLocalIterator(), lambda row: row.item_id):
        own = {term for row in same for part in terms(bytes(row.text)) for term in part}
        if block and (len(known | own) > BLOCK_TERMS or len(block) == BLOCK_QUERIES):
            yield block
            block, known = {}, set()
        if own:
            block[item] = own
            known |= own
    if block:
        yield block


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, length (all terms with repeats), and the numbers and counts of the vocabulary's terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers, counts = [], [], []
            for text in batch["text"].cast(pa.binary()):
                length, found = 0, Counter()
                for part in terms(text.as_py() or b""):
                    length += len(part)
                    found.update(map(vocabulary.get, part))
                found.pop(None, None)
                lengths.append(length)
                numbers.append(list(found))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(numbers, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                names=["doc_id", "length", "terms", "counts"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, length long, terms array<int>, counts array<long>")


class BallTree:
    """Nested balls around points. Each holds a run of ``order``, and its halves are the next two balls."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.order = np.arange(len(points))
        self.runs, self.children, centres, radii = [], [], [], []
        waiting = [(0, len(points), -1)]
        while waiting:
            begin, end, parent = waiting.pop()
            own = points[self.order[begin:end]]
            centre = own.mean(axis=0)
            away = np.sqrt(((own - centre) ** 2).sum(axis=1))
            if parent >= 0:
                self.children[parent].append(len(self.runs))
            if end - begin > leaf:
                far = own[away.argmax()]
                other = own[((own - far) ** 2).sum(axis=1).argmax()]
                half = (end - begin) // 2
                self.order[begin:end] = self.order[begin:end][np.argpartition(own @ (other - far), half)]
                waiting += [(begin, begin + half, len(self.runs)), (begin + half, end, len(self.runs))]
            self.runs.append((begin, end))
            self.children.append([])
            centres.append(centre)
            radii.append(away.max())
        self.centres, self.radii = np.array(centres), np.array(radii)

    def highest(self, queries: np.ndarray) -> np.ndarray:
        """For each ball and query, a number that no inner product of its points exceeds, rounding included."""
        bound = self.centres @ queries.T + np.outer(self.radii, np.sqrt((queries**2).sum(axis=1)))
        return bound * (1 + 1e-9) + 1


class Best:
    """The ``most`` highest scores above 0 of each query so far; equal scores go to the smaller id."""

    def __init__(self, queries: int, most: int):
        self.most = most
        self.scores = [np.zeros(0, np.int64)] * queries
        self.ids = [np.zeros(0, np.int64)] * queries
        self.least = [1] * queries

    def offer(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least[query]
        if good.any():
            scores = np.concatenate([self.scores[query], scores[good]])
            ids = np.concatenate([self.ids[query], ids[good]])
            kept = np.lexsort((ids, -scores))[: self.most]
            self.scores[query], self.ids[query] = scores[kept], ids[kept]
            if len(kept) == self.most:
                self.least[query] = int(scores[kept[-1]])


def search_tree(ids: np.ndarray, parts: np.ndarray, weights: np.ndarray, queries: list[np.ndarray], best: Best) -> None:
    """Offer ``best`` every document that may be among a query's highest.

    ``parts`` holds a document's share of each term (documents x terms, whole numbers), ``weights`` the
    terms' weights, ``queries`` each query's terms.
    """
    root = np.sqrt(weights)
    tree = BallTree(parts * root)
    asked = np.zeros((len(queries), len(weights)))
    for k, own in enumerate(queries):
        asked[k, own] = root[own]
    highest = tree.highest(asked)
    by_term, ids = np.ascontiguousarray(parts[tree.order].T), ids[tree.order]
    for k, own in enumerate(queries):
        open_balls = [(-highest[0, k], 0)]
        while open_balls:
            bound, ball = heapq.heappop(open_balls)
            if -bound < best.least[k]:
                break
            if tree.children[ball]:
                for child in tree.children[ball]:
                    heapq.heappush(open_balls, (-highest[child, k], child))
            else:
                begin, end = tree.runs[ball]
                best.offer(k, weights[own] @ by_term[own, begin:end], ids[begin:end])


def search_block(docs: DataFrame, block: dict[int, set[bytes]], most: int) -> DataFrame:
    vocabulary = {term: k for k, term in enumerate(sorted(set().union(*block.values())))}
    counted = written(term_counts(docs, vocabulary), "term_counts")
    total = counted.where("length > 0").agg(F.count("*").alias("docs"), F.coalesce(F.sum("length"), F.lit(0)).alias("terms")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row.term] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    items = list(block)
    queries = [np.array(sorted(vocabulary[term] for term in block[item])) for item in items]
    rows = max(1, min(LEAF * LEAF, TREE_CELLS // len(vocabulary)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries), most)
        for batch in batches:
            for begin in range(0, len(batch), rows):
                part = batch.slice(begin, rows)
                size = np.array([50 + 50 * n * total.docs // total.terms for n in part["length"].to_pylist()])
                row = np.repeat(np.arange(len(part)), part["terms"].value_lengths().to_numpy())
                times = part["counts"].flatten().to_numpy()
                parts = np.zeros((len(part), len(weights)), np.int64)
                parts[row, part["terms"].flatten().to_numpy()] = 1_000_000_000 * times // (1000 * times + 20 * size[row])
                search_tree(part["doc_id"].cast(pa.int64()).to_numpy(), parts, weights, queries, best)
        sizes = [len(s) for s in best.scores]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(items, sizes), pa.int64()), pa.array(np.concatenate(best.ids)), pa.array(np.concatenate(best.scores))],
            names=["item_id", "doc_id", "score"],
        )

    found = counted.where("doc_id is not null and size(terms) > 0").mapInArrow(search, "item_id long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def ranked_search(docs: DataFrame, queries: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` documents with the highest scores above 0 for each query: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``queries`` item_id and text; ids are whole numbers, other columns are
    ignored. A null or empty text has no terms. A document without an id counts in the statistics but
    can't be found, and repeated rows are documents of their own. Rows with the same item_id are one query with the terms
    of all; a query without terms finds nothing. Equal scores rank by doc_id.

    Queries are read in blocks of bounded size, and each block passes over the documents once.
    """
    found: Iterable[DataFrame] = (search_block(docs, block, most) for block in query_blocks(queries))
    none = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found, none)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents nearest in words to each benchmark item."""
    return ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


#: The same result for small tables: every document is scored for every item that shares a term with it.
BENCHMARK_MATCHES_SQL = r"""
WITH terms AS (
    SELECT row_number() OVER () AS row_id, doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
),
counts AS (SELECT row_id, doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
lengths AS (SELECT row_id, sum(tf)::BIGINT AS n FROM counts GROUP BY row_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, totals GROUP BY term
),
asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
),
scored AS (
    SELECT item_id, row_id, doc_id,
        sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // totals.terms))))::BIGINT AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (row_id), totals
    GROUP BY item_id, row_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0 AND item_id IS NOT NULL AND doc_id IS NOT NULL
QUALIFY rank <= 50
"""
