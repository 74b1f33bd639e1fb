"""Sets of word n-grams as sorted 64-bit hashes, computed for a batch of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
#: Bytes of text whose n-grams are hashed at a time; the arrays in between take about thirty times as much.
HASHED_BYTES = 1_000_000
RNG = np.random.default_rng(20240229)
LETTERS = RNG.integers(0, 2**64, 256, dtype=U)
LETTERS[65:91] = LETTERS[97:123]
PLACES = RNG.integers(0, 2**64, 1024, dtype=U) | U(1)
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of the texts in order, and where each text's words begin and end.

    Words are runs of characters other than ASCII white space; A-Z count as a-z.
    """
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    chars = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = ~SPACE[chars]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = bounds[:-1][bounds[:-1] < len(chars)]
    begins[starts] = inside[starts]
    first = np.flatnonzero(begins)
    if not len(first):
        return np.zeros(0, U), np.zeros(len(texts) + 1, np.int64)
    place = np.arange(len(chars)) - first[np.maximum(np.cumsum(begins) - 1, 0)]
    parts = LETTERS[chars] * PLACES[place & 1023] * (U(1) + U(2) * (place >> 10).astype(U))
    parts[~inside] = 0
    return mixed(np.add.reduceat(parts, first)), np.searchsorted(first, bounds)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams of ``words`` words, sorted.

    A text with fewer words has its whole sequence as one; a text without words, or a null one, has none.
    """
    hashes, bounds = word_hashes(texts.fill_null(""))
    grams = np.zeros(max(0, len(hashes) - words + 1), U)
    for k in range(words):
        grams = mixed(grams + hashes[k : k + len(grams)])
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - begin >= words:
            yield np.unique(grams[begin : end - words + 1])
        elif end > begin:
            whole = np.full(1, end - begin, U)
            for k in range(begin, end):
                whole = mixed(whole + hashes[k])
            yield whole
        else:
            yield np.zeros(0, U)
