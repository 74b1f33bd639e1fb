"""Token ids of texts, batch by batch, by a tokenizer file with word ends."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Words whose ids follow from the vocabulary alone: Latin letters and at most one mark behind them.
PLAIN = re.compile("([a-zA-ZÀ-ÖØ-öø-ÿ]+)([.,]?)")
SLICE_BYTES = 6_000_000
REMEMBERED = 400_000
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def byte_characters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for those from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 256 + k for k, b in enumerate(hidden)}


class WordEncoder:
    """Encodes texts as the tokenizer does, but each different word only once.

    No token spans a space or a line feed, so a text's ids are its words' ids in order. At most
    REMEMBERED words are remembered from one batch to the next, in two halves: when the newer half is
    full, it becomes the older one, and of that only words that occur again are kept.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.marks = {m: self.tokenizer.encode(m, add_special_tokens=False).ids if m else [] for m in ("", ".", ",")}
        self.characters = byte_characters()
        self.known: dict[str, list[int]] = {}
        self.older: dict[str, list[int]] = {}

    def word(self, word: str) -> list[int]:
        ids = self.known.get(word)
        if ids is None:
            ids = self.older.get(word)
            if ids is not None:
                self.known[word] = ids
        if ids is None:
            plain = PLAIN.fullmatch(word)
            if plain is None:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            elif plain[2] or not word.islower():
                ids = self.word(plain[1].lower()) + self.marks[plain[2]]
            else:
                spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.characters)
                ids = [token.id for token in self.tokenizer.model.tokenize(spelled)]
            self.known[word] = ids
        return ids

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after the other, each text closed by ``end``, and their number per text."""
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        if len(self.known) > REMEMBERED // 2:
            self.known, self.older = {}, self.known
        each = [self.word(w) for w in coded.dictionary.to_pylist()] + [[end]]
        sizes = np.fromiter(map(len, each), np.int64, len(each))
        flat = np.fromiter(chain.from_iterable(each), np.uint32, int(sizes.sum()))
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        order = np.insert(coded.indices.to_numpy(), bounds[1:], len(each) - 1)
        taken = sizes[order]
        behind = np.cumsum(taken)
        source = np.repeat((np.cumsum(sizes) - sizes)[order] - behind + taken, taken)
        source += np.arange(len(source))
        ends = behind[bounds[1:] + np.arange(len(texts))]
        return flat[source], np.diff(ends, prepend=0)


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``size`` bytes of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes.astype(np.int64)) // size)) + 1
    for begin, end in zip([0, *cuts], [*cuts, len(sizes)], strict=True):
        if end > begin:
            yield batch.slice(begin, end - begin)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end: int = 2) -> DataFrame:
    """The token ids of ``docs`` (doc_id, text), in pieces of at most ``capacity``.

    One row per piece: doc_id, start, length, doc_tokens (of the whole document, ``end`` included)
    and ids as little-endian unsigned 32-bit numbers. A null text is an empty one, which has the
    closing id alone. ``tokenizer`` is a tokenizers file that executors can open.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for batch in chain.from_iterable(slices(b, "text") for b in batches):
            ids, totals = encoder.encode(pc.fill_null(batch["text"], ""), end)
            pieces = -(-totals // capacity)
            row = np.repeat(np.arange(len(totals)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            length = np.minimum(totals[row] - start, capacity)
            offsets = np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int32)
            data = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), pa.array(start), pa.array(length), pa.array(totals[row]), data],
                names=["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(encode, PIECES)
