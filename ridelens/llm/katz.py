"""A Katz backoff language model learnt from some texts of a table, and all its texts scored by it.

Texts are kept as blocks of word codes. Each block asks for the counts of its different n-grams, one
request per range of n-gram hashes; a range's requests are summed in one place and answered in the order
they were asked. So an n-gram crosses the network once per block, as a few bytes, and comes back as a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.common import partitions, read_table, written
from ridelens.llm.shingles import HASHED_BYTES, mixed, word_hashes
from ridelens.llm.tokens import slices

U = np.uint64
END = mixed(np.array([1], U))
DISCOUNTED = 5
BLOCK_TOKENS = 600_000
#: N-grams per range of hashes. With 48 further bits each, two of a range agree once in 300 million lookups.
RANGE_GRAMS = 1 << 20

BLOCKS = "doc_ids array<long>, learn array<boolean>, sizes array<long>, words binary, codes binary"
REQUESTS = "level int, span long, block long, grams binary, counts binary"
ANSWERS = "level int, span long, block long, counts binary, tokens long, types long, having array<long>"
FINDINGS = {
    "kind": "string",
    "doc_id": "int64",
    "n_tokens": "int64",
    "n_known": "int64",
    "base_score": "float64",
    "score": "float64",
    "level": "int64",
    "past": "int64",
    "n": "int64",
    "p": "float64",
    "lower": "float64",
}


def finding(kind: str, size: int, **columns: np.ndarray | pa.Array) -> pa.Table:
    """``size`` rows of ``kind`` with the columns of FINDINGS, null where not given."""
    given = {"kind": pa.array([kind] * size, pa.string())} | columns
    return pa.table({c: pa.array(given[c]).cast(t) if c in given else pa.nulls(size, t) for c, t in FINDINGS.items()})


def packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers, all their first bytes first, so that small ones take little."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def token_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, learn) as blocks of about BLOCK_TOKENS tokens, whole texts each.

    Tokens are words, A-Z counting as a-z, and one end per text. ``codes`` are places in ``words``,
    the hashes of the block's different tokens, frequent ones first.
    """

    def block(parts: list[tuple]) -> pa.RecordBatch:
        ids, learn, sizes, tokens = (list(p) for p in zip(*parts, strict=True))
        words, codes, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        order = np.argsort(-counts)
        ranks = np.empty(len(order), np.uint32)
        ranks[order] = np.arange(len(order))
        lists = [pa.concat_arrays(ids), pa.concat_arrays(learn), pa.array(np.concatenate(sizes))]
        arrays = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]
        return pa.RecordBatch.from_arrays([*arrays, pa.array([words[order].tobytes()]), pa.array([packed(ranks[codes])])], names=["doc_ids", "learn", "sizes", "words", "codes"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting = [], 0
        for batch in chain.from_iterable(slices(b, "text", HASHED_BYTES) for b in batches):
            hashes, bounds = word_hashes(batch["text"].fill_null(""))
            parts.append((batch["doc_id"], batch["learn"].fill_null(False), np.diff(bounds) + 1, np.insert(hashes, bounds[1:], END[0])))
            waiting += len(parts[-1][3])
            if waiting >= BLOCK_TOKENS:
                yield block(parts)
                parts, waiting = [], 0
        if parts:
            yield block(parts)

    found = docs.select(F.col("doc_id").cast("long"), "text", "learn").mapInArrow(read, BLOCKS)
    return found.withColumn("block", F.monotonically_increasing_id())


class Block:
    """One row of ``token_blocks``, opened."""

    def __init__(self, row: dict):
        self.ids = row["doc_ids"]
        self.sizes = np.array(row["sizes"])
        words = np.frombuffer(row["words"], U)
        self.tokens = words[unpacked(row["codes"], np.uint32)]
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.learn = np.repeat(np.array(row["learn"], dtype=bool), self.sizes)

    def grams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1 to ``order``: each token's n-gram and the tokens before it; before the first word stand ends."""
        grams, edge = self.tokens, END
        yield grams, np.zeros_like(grams)
        for _ in range(order - 1):
            past = np.roll(grams, 1)
            past[self.first] = edge[0]
            grams, edge = (mixed(x * U(0x9E3779B97F4A7C15) + token) for x, token in ((past, self.tokens), (edge, END)))
            yield grams, past


def gram_bits(keys: np.ndarray, spans: int) -> np.ndarray:
    """The 48 bits of each hash that follow those which all of its range share."""
    return (keys << U(spans.bit_length() - 1)) >> U(16)


def requests(blocks: DataFrame, order: int, spans: int) -> DataFrame:
    """Each block's different n-grams in order, cut into ``spans`` ranges, with their numbers in texts to learn from."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(b.slice(k, 1).to_pylist() for b in batches for k in range(len(b))):
            block = Block(row)
            for level, (grams, _) in enumerate(block.grams(order), 1):
                keys, which = np.unique(grams, return_inverse=True)
                counts = np.bincount(which, block.learn, len(keys)).astype(np.int64)
                span = ((keys >> U(32)) * U(spans) >> U(32)).astype(np.int64)
                cuts = np.append(np.flatnonzero(np.diff(span, prepend=-1)), len(keys))
                parts, size = list(pairwise(cuts)), len(cuts) - 1
                steps = [packed(np.diff(gram_bits(keys[a:b], spans), prepend=U(0))) for a, b in parts]
                replies = [packed(counts[a:b]) for a, b in parts]
                arrays = [pa.array(np.full(size, level, np.int32)), pa.array(span[cuts[:-1]]), pa.array(np.full(size, row["block"])), pa.array(steps), pa.array(replies)]
                yield pa.RecordBatch.from_arrays(arrays, names=["level", "span", "block", "grams", "counts"])

    return blocks.mapInArrow(ask, REQUESTS)


def answered(asked: pa.Table) -> pa.Table:
    """All requests for one range: the summed count of every n-gram asked for, and one row about the range.

    That row, without a block, has the sum of counts, how many aren't 0, and how many are 1, 2 and so on.
    """
    grams = [np.cumsum(unpacked(g, U), dtype=U) for g in asked["grams"].to_pylist()]
    sizes = [len(g) for g in grams]
    _, which = np.unique(np.concatenate(grams), return_inverse=True)
    counts = np.bincount(which, np.concatenate([unpacked(c, np.int64) for c in asked["counts"].to_pylist()])).astype(np.int64)
    having = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2]
    level, span, nothing = asked["level"][0].as_py(), asked["span"][0].as_py(), [None] * len(sizes)
    schema = pa.schema([("level", pa.int32()), ("span", pa.int64()), ("block", pa.int64()), ("counts", pa.binary()), ("tokens", pa.int64()), ("types", pa.int64()), ("having", pa.list_(pa.int64()))])
    replies = [packed(c) for c in np.split(counts[which], np.cumsum(sizes)[:-1])]
    return pa.table(
        {
            "level": [level] * (len(sizes) + 1),
            "span": [span] * (len(sizes) + 1),
            "block": [*asked["block"].to_pylist(), None],
            "counts": [*replies, None],
            "tokens": [*nothing, int(counts.sum())],
            "types": [*nothing, int((counts > 0).sum())],
            "having": [*nothing, having.tolist()],
        },
        schema=schema,
    )


def discounts(having: list[int]) -> np.ndarray:
    """Good-Turing factors by count, from how many n-grams have the counts 1 to DISCOUNTED + 1.

    Counts beyond DISCOUNTED keep all. Where the counts of counts give no factor between 0 and 1,
    the count loses a half.
    """
    n = [0, *having]
    rest = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    factors = np.ones(DISCOUNTED + 2)
    for r in range(1, DISCOUNTED + 1):
        turing = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
        factor = (turing - rest) / (1 - rest) if rest < 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
    return factors


def evaluated(blocks: DataFrame, answers: DataFrame, order: int) -> DataFrame:
    """What the counts say about each block, in three kinds of rows.

    ``text``: a text's score but for backoff weights. ``backoff``: how often (``n``) the text needs the
    weight of ``past``. ``past``: the block's share in the probability that n-grams seen after ``past``
    take, by their own order (``p``) and by the next lower one (``lower``).
    """
    about = answers.where("block is null").groupBy("level").agg(
        F.sum("tokens"), F.sum("types"), *(F.sum(F.col("having")[r]) for r in range(DISCOUNTED + 1))
    )
    totals = {level: numbers for level, *numbers in about.collect()}
    tokens, types = totals.get(1, (0, 0))[:2]
    factors = {level: discounts(numbers[2:]) for level, numbers in totals.items()}

    def judge(rows: pa.Table, replies: pa.Table) -> pa.Table:
        block = Block(rows.to_pylist()[0])
        replies = replies.sort_by([("level", "ascending"), ("span", "ascending")])
        levels = replies["level"].to_numpy()
        found, texts, before = [], len(block.sizes), None
        ids = pa.array(block.ids, pa.int64())
        for level, (grams, past) in enumerate(block.grams(order), 1):
            known = [unpacked(r, np.int64) for r in replies["counts"].filter(pa.array(levels == level)).to_pylist()]
            count = np.concatenate(known)[np.unique(grams, return_inverse=True)[1]]
            if level == 1:
                p = (count + 0.5) / (tokens + 0.5 * (types + 1))
                base, n_known, ends = np.log10(p), count > 0, count[block.first[0] + block.sizes[0] - 1]
            else:
                seen = np.roll(before, 1)
                seen[block.first] = ends
                each = factors[level][np.minimum(count, DISCOUNTED + 1)] / (seen + 1)
                learnt = np.flatnonzero(block.learn)
                pasts, which = np.unique(past[learnt], return_inverse=True)
                shares = [np.bincount(which, x[learnt], len(pasts)) for x in (each, p / np.maximum(count, 1))]
                found.append(finding("past", len(pasts), level=np.full(len(pasts), level), past=pasts.view(np.int64), p=shares[0], lower=shares[1]))
                short = np.flatnonzero((count == 0) & (seen > 0))
                short = short[np.lexsort((past[short], block.doc[short]))]
                new = np.flatnonzero((np.diff(block.doc[short], prepend=-1) != 0) | (np.diff(past[short], prepend=U(0)) != 0))
                at, n = short[new], np.diff(np.append(new, len(short)))
                found.append(finding("backoff", len(at), doc_id=ids.take(pa.array(block.doc[at])), level=np.full(len(at), level), past=past[at].view(np.int64), n=n))
                p = np.where(count > 0, each * count, p)
            before = count
        sums = [np.bincount(block.doc, x, texts) for x in (n_known, base, np.log10(p))]
        found.append(finding("text", texts, doc_id=ids, n_tokens=block.sizes, n_known=sums[0], base_score=sums[1], score=sums[2]))
        return pa.concat_tables(found)

    replies = answers.where("block is not null").select("block", "level", "span", "counts")
    findings = ", ".join(f"{c} {dict(int64='long', float64='double').get(t, t)}" for c, t in FINDINGS.items())
    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(judge, findings)


def score_texts(docs: DataFrame, order: int = 2) -> DataFrame:
    """Score all ``docs`` (doc_id, text, learn) by a model of those where ``learn`` is true.

    Returns per doc_id: n_tokens, n_known (tokens that the model learnt from), base_score (by smoothed
    unigrams alone), score, and train_tokens, all tokens learnt from. Scores are log10 probabilities of
    the whole text. An n-gram that was seen has its discounted share among those with the same past, of
    which one place in count + 1 stays free; another has the next lower order's probability times the
    past's weight, with which the probabilities of all tokens after a past sum to one.

    A null text is an empty one, which has the end alone; a null ``learn`` is false. Rows with equal ids
    are scored as one text after the other; an empty table gives no rows and other columns are ignored.
    """
    blocks = written(token_blocks(docs), "katz-blocks")
    size = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    spans = max(partitions(docs.sparkSession), -(-size // RANGE_GRAMS))
    answers = written(requests(blocks, order, spans).groupBy("level", "span").applyInArrow(answered, ANSWERS), "katz-counts")
    findings = written(evaluated(blocks, answers, order), "katz-findings")
    weight = F.log10((1 - F.sum("p")) / (1 - F.sum("lower")))
    weights = findings.where("kind = 'past'").groupBy("level", "past").agg(weight.alias("weight"))
    short = findings.where("kind = 'backoff'").select("doc_id", "level", "past", "n").join(weights, ["level", "past"])
    nothing = F.lit(0).cast("long")
    parts = findings.where("kind = 'text'").select("doc_id", "n_tokens", "n_known", "base_score", "score")
    parts = parts.union(short.select("doc_id", nothing, nothing, F.lit(0.0), F.col("n") * F.col("weight")))
    learnt = answers.where("level = 1").agg(F.coalesce(F.sum("tokens"), nothing)).first()[0]
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    return parts.groupBy("doc_id").agg(*sums).withColumn("train_tokens", F.lit(learnt).cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a bigram model learnt from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("learn"))
    return score_texts(docs).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
