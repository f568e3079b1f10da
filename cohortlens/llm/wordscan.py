"""Finds and hashes the words of whole Arrow text columns with array operations.

A batch of texts is one run of UTF-8 bytes with an offset for each text. Words are found
and hashed over that run at once, so no Python code runs per word or per document. Texts
are taken in slices of about a megabyte, which bounds the memory of a task whatever the
length and number of its documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: Texts of a slice; their number must fit the bits that ``distinct_per_text`` spends on it.
SLICE_TEXTS = 4096

_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes that belong to a word: all but ASCII white space.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Bytes that belong to a word: ASCII letters and digits, and every non-ASCII character.
ALPHANUMERIC = (
    ((_BYTES >= 48) & (_BYTES <= 57)) | ((LOWER >= 97) & (LOWER <= 122)) | (_BYTES >= 128)
)

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit integers over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(32)
    return x


_BYTE_VALUES = mix(LOWER.astype(np.uint64) + np.uint64(1))
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, modulo 2^64, for n bytes at least."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        for base in (_MULTIPLIER, _INVERSE):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            np.multiply.accumulate(table, out=table)
            if base == _MULTIPLIER:
                _powers = table
            else:
                _inverses = table
    return _powers, _inverses


@dataclass
class Texts:
    """Some rows of a batch, the bytes of their texts, and where each text begins and ends."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Byte ranges of the words; ``first[i]:first[i + 1]`` are the words of text i."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def texts_of_rows(batches: Iterable[pa.RecordBatch], place: int) -> Iterator[pa.RecordBatch]:
    """Batches of a struct ``row`` with its field at ``place`` as ``text``, so that a task is handed each text once."""
    for batch in batches:
        row = batch.column("row")
        yield pa.RecordBatch.from_arrays([row, row.field(place)], names=["row", "text"])


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The rows of the batches in order, in slices of bounded size. A null text is empty."""
    for batch in batches:
        text = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        _, ends, data = text.buffers()
        offsets = np.frombuffer(ends, np.int64, len(text) + 1, text.offset * 8)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        at = 0
        while at < len(text):
            to = int(np.searchsorted(offsets, offsets[at] + slice_bytes, "right")) - 1
            to = min(max(to, at + 1), at + SLICE_TEXTS, len(text))
            yield Texts(
                batch.slice(at, to - at), data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
            )
            at = to


def find_words(texts: Texts, inside: np.ndarray) -> Words:
    """The maximal runs of bytes that ``inside`` marks; no word spans two texts."""
    mask = inside[texts.data]
    begins, ends = mask.copy(), mask.copy()
    begins[1:] &= ~mask[:-1]
    ends[:-1] &= ~mask[1:]
    filled = np.diff(texts.offsets) > 0
    for marks, edge in ((begins, texts.offsets[:-1][filled]), (ends, texts.offsets[1:][filled] - 1)):
        marks[edge] = mask[edge]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, texts.offsets))


def word_hashes(texts: Texts, words: Words) -> np.ndarray:
    """A 64-bit hash of each word, the same for upper and lower case A-Z."""
    powers, inverses = _power_tables(len(texts.data) + 1)
    sums = np.zeros(len(texts.data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[texts.data] * powers[:len(texts.data)], out=sums[1:])
    return mix((sums[words.end] - sums[words.start]) * inverses[words.start])


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and the text of each run.

    A text of fewer words, but not none, has its whole sequence as its only run.
    """
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + first[:-1][text]
    end = first[1:][text]
    out = np.zeros(len(text), np.uint64)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for k in range(width):
        word = np.where(at + k < end, padded[at + k], np.uint64(0))
        out = (out + word) * np.uint64(_MULTIPLIER)
        out ^= out >> np.uint64(31)
    return mix(out), text


def distinct_per_text(hashes: np.ndarray, text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 52-bit hashes of each text, and where those of each text begin."""
    keys = np.sort((text.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    first = np.searchsorted(keys, np.arange(n_texts + 1, dtype=np.uint64) << np.uint64(52))
    if n_texts == SLICE_TEXTS:
        first[-1] = len(keys)  # 4096 << 52 wraps to 0
    return keys & np.uint64((1 << 52) - 1), first
