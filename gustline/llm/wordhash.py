"""Words of whole texts as 64-bit hashes, computed on Arrow string batches with numpy.

A word is a maximal run of bytes other than the six ASCII white-space
characters. Equal words have equal hashes in every process and on every
machine. Texts are handled in slices of bounded size, so memory does not grow
with the batch or with the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a run of texts: hashes, byte spans in ``data``, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def of(self, i: int) -> np.ndarray:
        """Hashes of the words of text ``i``."""
        return self.hashes[self.first[i]:self.first[i + 1]]


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``size`` bytes of text; one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split every text into words and hash them; null texts have none. ``lower`` folds A-Z first."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    n = len(texts)
    _, offsets, values = texts.buffers()
    cuts = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(values, dtype=np.uint8)[cuts[0]:cuts[-1]] if values else np.zeros(0, np.uint8)
    cuts = cuts - cuts[0]
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = cuts[:-1][np.diff(cuts) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | begins[1:]
    ends = np.flatnonzero(last) + 1
    folded = np.zeros(len(data) + 8, dtype=np.uint8)
    folded[:-8] = _LOWER[data] if lower else data
    return Words(_hash_spans(folded, starts, ends - starts), starts, ends, np.searchsorted(starts, cuts), data)


def _hash_spans(padded: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash byte spans eight bytes at a time; ``padded`` has eight bytes to spare at its end."""
    eights = np.ndarray((len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,))
    hashes = sizes.astype(np.uint64)
    live, at, left = np.arange(len(starts)), starts, sizes
    while len(live):
        chunk = eights[at]
        short = left < 8
        chunk[short] &= (np.uint64(1) << (left[short] * 8).astype(np.uint64)) - np.uint64(1)
        h = (hashes[live] ^ chunk) * _STEP
        hashes[live] = h ^ (h >> np.uint64(32))
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return mix(hashes)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words of one text, in order."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _STEP
        out += hashes[k:k + n]
    return mix(out)
