"""Quality of texts by a small convolutional network over their bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.common import read_table

#: Bytes that a filter sees at once, an even number.
WIDTH = 6
#: Bytes from one chunk's beginning to the next one's; a chunk is twice as long.
STEP = 128
#: Blocks of STEP bytes that are filtered at a time, which bounds memory for texts of any length.
SLICE = 256


def byte_pairs(text: bytes) -> np.ndarray:
    """Each byte with the one behind it as a number, for whole blocks and what filters see behind them."""
    size = max(1, -(-len(text) // STEP)) * STEP
    padded = np.zeros(size + WIDTH - 1, np.uint16)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return (padded[:-1] << 8) | padded[1:]


def chunk_maxima(peaks: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each block, the peaks of the chunk that it begins, and the chunk's other block.

    ``first`` marks each text's first block.

    A text's last block begins no chunk of its own unless it is the only one, so it repeats the chunk before.
    """
    behind = np.append(np.arange(1, len(peaks)), len(peaks) - 1)
    ends = np.append(first[1:], True)
    behind[ends] = np.flatnonzero(ends) - ~first[ends]
    return np.maximum(peaks, peaks[behind]), behind


class ByteNetwork:
    """Filters over bytes, their maxima per chunk, a hidden layer, and the worst chunk's verdict.

    Chunks overlap by half and cover the whole text. A text is as poor as its poorest chunk; ``score``
    is the probability that it is a good one. The filled share of a chunk is an input too, since short
    texts show fewer filters their pattern.
    """

    def __init__(self, filters: int = 16, hidden: int = 16, seed: int = 7):
        random = np.random.default_rng(seed)
        self.weights = {
            "filters": random.normal(0, 0.3, (WIDTH, 256, filters)).astype(np.float32),
            "shift": np.zeros(filters, np.float32),
            "inner": random.normal(0, 1 / np.sqrt(filters), (filters + 1, hidden)).astype(np.float32),
            "inner_shift": np.zeros(hidden, np.float32),
            "outer": random.normal(0, 1 / np.sqrt(hidden), hidden).astype(np.float32),
            "outer_shift": np.zeros(1, np.float32),
        }

    def __getstate__(self) -> dict:
        return {"weights": self.weights}

    def verdicts(self, peaks: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log odds that each chunk is poor, with the inputs and values of the hidden layer."""
        w = self.weights
        given = np.column_stack([np.tanh(np.maximum(peaks + w["shift"], 0)), filled]).astype(np.float32)
        inner = np.maximum(given @ w["inner"] + w["inner_shift"], 0)
        return inner @ w["outer"] + w["outer_shift"], given, inner

    def fit(self, texts: list[bytes], poor: np.ndarray, weight: np.ndarray, epochs: int = 9, batch: int = 32, seed: int = 7) -> None:
        """Learn from texts, whether each is poor (1 or 0), and how many texts each stands for.

        Texts of one kind alone teach no difference: every text then gets that kind, or 0.5 without texts.
        """
        if len(np.unique(poor)) < 2:
            self.weights["outer"][:] = 0
            self.weights["outer_shift"][:] = 10 * poor[:1].sum() - 10 * (1 - poor[:1]).sum()
            return
        random = np.random.default_rng(seed)
        pairs = [byte_pairs(t) for t in texts]
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        steps = epochs * -(-len(texts) // batch)
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(texts))
            for begin in range(0, len(order), batch):
                step += 1
                picked = order[begin : begin + batch]
                slopes = self.slopes([pairs[i] for i in picked], [len(texts[i]) for i in picked], poor[picked], weight[picked])
                rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
                for name, slope in slopes.items():
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope * slope - square)
                    self.weights[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)

    def slopes(self, pairs: list[np.ndarray], sizes: list[int], poor: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss by back-propagation through each text's poorest chunk."""
        w = self.weights
        tables = self.tables()
        counts = np.array([len(p) // STEP for p in pairs])
        starts = np.cumsum(counts) - counts
        first = np.zeros(counts.sum(), bool)
        first[starts] = True
        peaks = np.concatenate([self.peaks(p, tables) for p in pairs])
        most, behind = chunk_maxima(peaks, first)
        filled = np.concatenate([chunk_fill(n, size) for n, size in zip(counts, sizes, strict=True)])
        odds, given, inner = self.verdicts(most, filled)
        worst = np.array([s + odds[s : s + n].argmax() for s, n in zip(starts, counts, strict=True)])
        error = ((1 / (1 + np.exp(-odds[worst])) - poor) * weight / len(pairs)).astype(np.float32)
        given, inner = given[worst], inner[worst]
        back = np.outer(error, w["outer"]) * (inner > 0)
        to_peaks = (back @ w["inner"].T)[:, :-1] * (1 - given[:, :-1] ** 2) * (most[worst] + w["shift"] > 0)
        out = {
            "outer": inner.T @ error,
            "outer_shift": error.sum(keepdims=True),
            "inner": given.T @ back,
            "inner_shift": back.sum(0),
            "shift": to_peaks.sum(0),
            "filters": np.zeros_like(w["filters"]),
        }
        # Only the place where a filter peaks has a share in the result.
        source = np.where(peaks[worst] >= peaks[behind[worst]], worst[:, None], behind[worst][:, None])
        which = np.arange(source.shape[1])
        for text, own in enumerate(source):
            for row in np.unique(own):
                mine = which[own == row]
                block = pairs[text][(row - starts[text]) * STEP :][: STEP + WIDTH - 2]
                place = self.filtered(block, tables)[0].argmax(axis=0)[mine]
                for k in range(0, WIDTH, 2):
                    out["filters"][k, block[place + k] >> 8, mine] += to_peaks[text, mine]
                    out["filters"][k + 1, block[place + k] & 255, mine] += to_peaks[text, mine]
        out["filters"] += 1e-5 * w["filters"]
        return out

    def tables(self) -> list[np.ndarray]:
        """What each pair of neighbouring bytes adds to every filter, by its place in the filter."""
        single = self.weights["filters"]
        return [(single[k][:, None] + single[k + 1][None, :]).reshape(1 << 16, -1) for k in range(0, WIDTH, 2)]

    def filtered(self, pairs: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
        """Every filter's value at each byte of the blocks: blocks x STEP x filters."""
        places = len(pairs) - WIDTH + 2
        values = np.take(tables[0], pairs[:places], axis=0)
        more = np.empty_like(values)
        for k, table in enumerate(tables[1:], 1):
            values += np.take(table, pairs[2 * k : 2 * k + places], axis=0, out=more, mode="clip")
        return values.reshape(-1, STEP, values.shape[1])

    def peaks(self, pairs: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
        """Each filter's maximum per block."""
        size = SLICE * STEP
        return np.concatenate(
            [self.filtered(pairs[k : k + size + WIDTH - 2], tables).max(axis=1) for k in range(0, len(pairs) - WIDTH + 2, size)]
        )

    def score(self, text: bytes) -> float:
        """The probability that the whole text is a good one."""
        if "ready" not in self.__dict__:
            self.ready = self.tables()
        peaks = self.peaks(byte_pairs(text), self.ready)
        first = np.zeros(len(peaks), bool)
        first[0] = True
        odds, _, _ = self.verdicts(chunk_maxima(peaks, first)[0], chunk_fill(len(peaks), len(text)))
        return float(1 / (1 + np.exp(np.clip(odds.max(), -500, 500))))


def chunk_fill(count: int, size: int) -> np.ndarray:
    """The filled share of the chunks of a text of ``size`` bytes and ``count`` blocks."""
    fill = np.minimum(1, (size - np.arange(count) * STEP) / (2 * STEP))
    if count > 1:
        fill[-1] = fill[-2]
    return fill


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 1500, longest: int = 60_000) -> ByteNetwork:
    """A network fitted on at most ``most`` good and ``most`` poor documents of at most ``longest`` bytes.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 or 0; other rows are left out).
    Documents are drawn repeatably by a hash of their id, and only their texts reach the driver.
    Each drawn text stands for as many as there are with its label.
    """
    fitting = docs.where(F.octet_length("text") <= longest).select("doc_id", "text")
    known = fitting.select("doc_id").join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    drawn = [known.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label in (0, 1)]
    rows = fitting.join(F.broadcast(drawn[0].union(drawn[1]).distinct()), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "text")
    texts, poor = [], []
    for row in rows.select("quality", F.col("text").cast("binary").alias("text")).toLocalIterator():
        texts.append(bytes(row.text))
        poor.append(1.0 - row.quality)
    poor = np.array(poor)
    counts = {row.quality: row["count"] for row in known.groupBy("quality").count().collect()}
    share = counts.get(0, 0) / max(1, sum(counts.values()))
    weight = len(poor) * np.where(poor == 1, share / max(1, poor.sum()), (1 - share) / max(1, (1 - poor).sum()))
    network = ByteNetwork()
    network.fit(texts, poor, weight)
    return network


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` (text, ...) with ``score``, the probability that the whole text is a good one.

    A null text counts as an empty one, which is scored like any other. Other columns are kept, and one
    named score is replaced. An empty table stays empty.
    """
    kept = [c for c in docs.columns if c != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [network.score(text.as_py() or b"") for text in batch["text"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(scores, pa.float64())], names=[*kept, "score"])

    return docs.select(*kept).mapInArrow(score, docs.select(*kept, F.lit(0.0).cast("double").alias("score")).schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    labels = read_table(spark, data_dir, "labels").where(fold != 0).select("doc_id", "quality")
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
