"""Words of an Arrow text column as arrays of 64-bit hashes, computed without a Python loop per word.

Texts are scanned as UTF-8 bytes. Every byte of a character outside ASCII
belongs to a word, so a set of ASCII separators is all that defines words.
Two different words get the same hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_LONG = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the splitmix64 finaliser)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of an ordered pair of hashes."""
    return mix(first * np.uint64(0x9FB21C651E98DF25) + second)


_PLACE = mix(np.arange(_LONG, dtype=np.uint64)) | np.uint64(1)


class Alphabet:
    """Which bytes belong to words, and the value each one adds to a word's hash."""

    def __init__(self, separators: bytes, fold: bool = True):
        self.inside = np.ones(256, dtype=bool)
        self.inside[list(separators)] = False
        folded = np.arange(256, dtype=np.uint64)
        folded[65:91] += np.uint64(32 * fold)
        self.value = np.where(self.inside, mix(folded + np.uint64(1 << 32)), np.uint64(0))


#: Words between blanks: [^\x20\x09-\x0D]+ with A-Z lower-cased.
SPACED = Alphabet(bytes([0x20, *range(0x09, 0x0E)]))
#: The same with upper and lower case apart.
CASED = Alphabet(bytes([0x20, *range(0x09, 0x0E)]), fold=False)
#: Letters, digits and all characters outside ASCII: [^\x00-\x2F\x3A-\x60\x7B-\x7F]+ after lower-casing A-Z.
LETTERS = Alphabet(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass
class Words:
    """Words in text order: hash, text they belong to, and byte range within ``raw``."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    raw: np.ndarray
    offsets: np.ndarray

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Number of words of each text, or the sum of a value over them."""
        return np.bincount(self.rows, weights=weights, minlength=len(self.offsets) - 1)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each run of ``size`` words inside one text, and the place of its first word."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        hashes = self.hashes[:n].copy()
        for k in range(1, size):
            hashes = combine(hashes, self.hashes[k : k + n])
        first = np.flatnonzero(self.rows[:n] == self.rows[size - 1 :])
        return hashes[first], first


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text begins and ends; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    raw = np.frombuffer(buffers[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return raw, offsets - offsets[0]


def split_words(texts: pa.Array, alphabet: Alphabet = SPACED) -> Words:
    """All words of a text column."""
    raw, offsets = text_bytes(texts)
    none = np.zeros(0, np.int64)
    if not len(raw):
        return Words(np.zeros(0, np.uint64), none, none, none, raw, offsets)
    inside = alphabet.inside[raw]
    opened = inside.copy()
    opened[1:] &= ~inside[:-1]
    closed = inside.copy()
    closed[:-1] &= ~inside[1:]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]  # a word never spans two texts
    opened[heads] = inside[heads]
    tails = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    closed[tails] = inside[tails]
    starts, ends = np.flatnonzero(opened), np.flatnonzero(closed) + 1
    rows = np.searchsorted(offsets, starts, side="right") - 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # in blocks of bytes, so that memory stays small next to the text
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + (1 << 20))))
        low, high = starts[at], ends[to - 1]
        begins = starts[at:to] - low
        place = np.arange(high - low) - np.repeat(begins, np.diff(np.append(begins, high - low)))
        value = alphabet.value[raw[low:high]] * _PLACE[place & (_LONG - 1)]
        hashes[at:to] = np.add.reduceat(value, begins)
        at = to
    return Words(mix(hashes), rows, starts, ends, raw, offsets)


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, and at least one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def signed(hashes: np.ndarray) -> np.ndarray:
    """Hashes as the signed longs that Spark stores."""
    return hashes.view(np.int64)


def lists(values: np.ndarray, rows: np.ndarray, count: int, kind: pa.DataType | None = None) -> pa.Array:
    """One list per row from values given in row order."""
    offsets = np.zeros(count + 1, np.int32)
    np.cumsum(np.bincount(rows, minlength=count), out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
