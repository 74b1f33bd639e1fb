"""Toxicity of texts by how well dictionaries of toxic and ordinary text compress them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.common import read_table

STEM = 5
FACTORS = np.array([0x9E3779B97F4A7C15, 0x0001003D4D510001, 0x0000000001000003, 1], dtype=np.uint64)


def codes(text: str) -> np.ndarray:
    """Eight pseudorandom bytes for each place, drawn from the four characters that begin there.

    Compressed in this spelling, only repeats of five characters and more make a text shorter, and
    each place they cover counts eight bytes, so short windows give clear differences.
    """
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if len(chars) < 4:
        return np.zeros(0, np.uint64)
    mixed = sum(chars[k : len(chars) - 3 + k] * factor for k, factor in enumerate(FACTORS))
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)


def compressor(text: str) -> zstandard.ZstdCompressor:
    # The last bytes of a dictionary are never found, so they are no words.
    dictionary = zstandard.ZstdCompressionDict(codes(text + "\0" * 8).tobytes(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        6, strategy=zstandard.STRATEGY_LAZY2, min_match=6, write_content_size=0, write_checksum=0, write_dict_id=0
    )
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def stem_contexts(texts: list[str]) -> Counter[str]:
    """For each word stem, how many different stems it follows; copies of a text add nothing."""
    seen, counts = set(), Counter()
    for text in texts:
        words = [word[:STEM] for word in text.lower().split()]
        for pair in zip(["", *words], words):
            key = hash(pair)
            if key not in seen:
                seen.add(key)
                counts[pair[1]] += 1
    return counts


class CompressionDistance:
    """A dictionary of ordinary text, one of toxic text, and thresholds for what they show.

    The toxic dictionary holds the ordinary one and behind it the word stems that mark toxic
    texts: found there in twenty times as many contexts as elsewhere, and in more than chance explains.
    A window of a text counts when it is shorter by ``least`` bytes under the toxic dictionary.
    ``least`` and the weights that turn a text's count into a probability are fitted to the texts
    given. ``share`` is the toxic share of the texts they were drawn from, if it differs from theirs.
    """

    def __init__(self, toxic: list[str], ordinary: list[str], window: int = 8, size: int = 4000, share: float | None = None):
        self.window = window
        marked, common = stem_contexts(toxic), stem_contexts(ordinary)
        given = len(toxic) / max(1, len(toxic) + len(ordinary))
        telling = []
        for stem, times in marked.items():
            expected = (times + common[stem]) * given
            frequent = times * len(ordinary) >= 20 * (common[stem] + 0.5) * len(toxic)
            if len(stem) > 3 and frequent and times - expected >= 6 * np.sqrt(expected * (1 - given)):
                telling.append(stem)
        words, length = [], 0
        for stem, _ in sorted(common.items(), key=lambda x: (-x[1], x[0])):
            length += len(stem) + 1
            if length > size:
                break
            words.append(stem)
        self.ordinary = f" {' '.join(reversed(words))} "
        self.toxic = f"{self.ordinary}{' '.join(sorted(telling))} " if telling else self.ordinary
        self.own = np.unique(np.concatenate([codes(f" {stem}") for stem in telling] or [np.zeros(0, np.uint64)]))
        self.calibrate(toxic, ordinary, given if share is None else share)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    def gains(self, text: str) -> np.ndarray:
        """Bytes that the toxic dictionary saves, for each window that holds five characters of its stems.

        Other windows hold nothing that only the toxic dictionary has, so it can't save there.
        """
        if "compressors" not in self.__dict__:
            self.compressors = compressor(self.ordinary), compressor(self.toxic)
            self.table = np.zeros(1 << 20, dtype=bool)
            self.table[self.own >> np.uint64(44)] = True
        spaced = " " + " ".join(text.lower().split()) + "   "
        places = codes(spaced)
        found = self.table[places >> np.uint64(44)]
        hits = np.flatnonzero(found[:-1] & found[1:])
        if not len(hits):
            return np.zeros(0)
        begins = np.flatnonzero(np.frombuffer(spaced.encode("utf-32-le", "surrogatepass"), np.uint32) == 32)[:: self.window]
        saved = []
        for k in np.unique(np.searchsorted(begins, hits, side="right") - 1):
            end = begins[k + 1] + 1 if k + 1 < len(begins) else len(places)
            part = places[begins[k] : end].tobytes()
            plain, toxic = (len(c.compress(part)) for c in self.compressors)
            saved.append(plain - toxic)
        return np.array(saved)

    @staticmethod
    def features(count: np.ndarray, words: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(count)), count > 0, np.log1p(200 * count / np.maximum(words, 20))])

    def calibrate(self, toxic: list[str], ordinary: list[str], share: float) -> None:
        texts = [*toxic, *ordinary]
        label = np.repeat([1.0, 0.0], [len(toxic), len(ordinary)])
        # Each text stands for as many as its label has in truth; the weights add up to the texts given.
        times = len(texts) * np.where(label == 1, share / max(1, len(toxic)), (1 - share) / max(1, len(ordinary)))
        saved = [self.gains(text) for text in texts]
        words = np.array([len(text.split()) for text in texts])
        right = {k: times @ np.array([(g >= k).any() == y for g, y in zip(saved, label, strict=True)], float) for k in range(4, 33)}
        best = [k for k, n in right.items() if np.isclose(n, max(right.values()), rtol=1e-12)]
        self.least = best[len(best) // 2]
        x = self.features(np.array([(g >= self.least).sum() for g in saved]), words)
        self.weights = np.zeros(x.shape[1])
        for _ in range(30 if len(texts) else 0):
            p = 1 / (1 + np.exp(-x @ self.weights))
            slope = x.T @ (times * (p - label)) + 0.01 * self.weights
            self.weights -= np.linalg.solve((x.T * (times * p * (1 - p))) @ x + 0.01 * np.eye(len(slope)), slope)

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic."""
        count = np.array([(self.gains(text) >= self.least).sum() for text in texts], dtype=float)
        x = self.features(count, np.array([len(text.split()) for text in texts], dtype=float))
        return 1 / (1 + np.exp(-x @ self.weights))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 2000) -> CompressionDistance:
    """A classifier fitted on at most ``most`` toxic and ``most`` ordinary documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (1 or 0; other rows are left out).
    Labels are drawn repeatably by a hash of their id, and only the drawn texts reach the driver.
    Probabilities follow the toxic share of all labelled documents, not that of the drawn ones.
    Without toxic texts nothing is toxic.
    """
    known = docs.where("text is not null").select("doc_id").join(labels.select("doc_id", "toxic"), "doc_id")
    drawn = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label in (1, 0)]
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1]).distinct()), "doc_id").where("text is not null")
    texts = {1: [], 0: []}
    for row in rows.select("toxic", "text").toLocalIterator():
        texts[row.toxic].append(row.text)
    counts = {row.toxic: row["count"] for row in known.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    return CompressionDistance(texts[1], texts[0], share=counts.get(1, 0) / max(1, sum(counts.values())))


def score_toxicity(docs: DataFrame, model: CompressionDistance) -> DataFrame:
    """``docs`` (text, ...) with ``score``, the probability that the whole text is toxic.

    A null or empty text gets the score of a text without toxic windows. Rows are independent; other
    columns are kept and one named score is replaced. An empty table stays empty.
    """
    kept = [c for c in docs.columns if c != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score([text or "" for text in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(scores, pa.float64())], names=[*kept, "score"])

    return docs.select(*kept).mapInArrow(score, docs.select(*kept, F.lit(0.0).cast("double").alias("score")).schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    labels = read_table(spark, data_dir, "labels").where(fold != 0).select("doc_id", "toxic")
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
