"""Vectorised hashing of the words in text columns, shared by the operators that read whole texts.

A batch of texts is read as one byte buffer, so hashing costs a few numpy passes instead of
one Python object per word. A-Z are lower-cased. By default words are the maximal runs of
anything but ASCII white space.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Bytes of text hashed at once; bounds the temporary arrays to a few dozen MB.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

#: Every ASCII character that is no letter; bytes of other characters count as letters.
NO_LETTER = np.arange(256) < 128
NO_LETTER[65:91] = NO_LETTER[97:123] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalising steps of the splitmix64 generator)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    """A 64-bit code for each byte, equal for a letter and its capital."""
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    return mix((folded + np.uint64(1)) * np.uint64(_BASE))


_CODES = _byte_codes()


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            steps = np.full(size, _BASE, dtype=np.uint64)
            back = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
            steps[0] = back[0] = 1
            self.up, self.down = np.cumprod(steps), np.cumprod(back)
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Words:
    """Words of a column: where they start and end, hashes, and where each text's words begin.

    Text i holds the words bounds[i] to bounds[i + 1]; prefixes has one row of hashes for
    each prefix length that was asked for.
    """

    starts: np.ndarray
    hashes: np.ndarray
    prefixes: np.ndarray
    bounds: np.ndarray
    raw: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts (null: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, dtype=np.uint8)
    return raw[offsets[0]: offsets[-1]], offsets - offsets[0]


def _cuts(raw: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pieces of about CHUNK_BYTES that end at a text's end or before a separator."""
    at, end = 0, len(raw)
    while at < end:
        to = min(at + CHUNK_BYTES, end)
        text_end = int(offsets[np.searchsorted(offsets, to, side="right") - 1])
        if to < end and text_end > at:
            to = text_end
        elif to < end:
            stop = int(offsets[np.searchsorted(offsets, to, side="right")])
            while to < stop and not breaks[raw[to]]:
                to += 1
        yield at, to
        at = to


def word_hashes(column: pa.Array, breaks: np.ndarray = WHITE, prefixes: tuple[int, ...] = ()) -> Words:
    """Hash every word of a string column; breaks: for each byte, whether it separates words.

    Hashes have 64 bits. A prefix is the first so many bytes of a word, or the whole word.
    """
    raw, offsets = text_bytes(column)
    starts, stops, hashes = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)], [np.empty((1 + len(prefixes), 0), dtype=np.uint64)]
    for a, b in _cuts(raw, offsets, breaks):
        part = raw[a:b]
        gap = breaks[part]
        inner = offsets[np.searchsorted(offsets, a): np.searchsorted(offsets, b)] - a
        edge = np.ones(len(part) + 1, dtype=bool)
        edge[1:-1] = gap[1:] | gap[:-1]
        edge[inner] = True
        edges = np.flatnonzero(edge)
        word = ~gap[edges[:-1]]
        begin, end = edges[:-1][word], edges[1:][word]
        up, down = _POWERS.upto(len(part))
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_CODES[part] * up[: len(part)], out=total[1:])
        base, shift = total[begin], down[begin]
        ends = [end, *(np.minimum(begin + n, end) for n in prefixes)]
        hashes.append(np.stack([mix((total[e] - base) * shift) for e in ends]))
        starts.append(begin + a)
        stops.append(end + a)
    at, found = np.concatenate(starts), np.concatenate(hashes, axis=1)
    return Words(at, found[0], found[1:], np.searchsorted(at, offsets), raw, offsets, np.concatenate(stops))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of `size` words; fewer words make one run of all, none make none."""
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(min(size, len(words))):
        total = total * np.uint64(_BASE) + words[k: k + n]
    return mix(total + np.uint64(min(size, len(words))))


def bound_batches(spark: SparkSession, limit: int = 4 * CHUNK_BYTES) -> None:
    """Have Spark hand texts to Python in batches of about `limit` bytes, whatever their number.

    Otherwise 10,000 long texts would be held at once, by the executor and by Python.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(limit))


@lru_cache(maxsize=1)
def return_large_blocks() -> None:
    """Have this process give memory back to the system when arrays are freed.

    Python workers live on between tasks. After large arrays the C library would keep ever more
    memory for later ones, and a few idle workers then hold more than those at work. Setting
    the limit for large arrays stops that; others than glibc have no such setting.
    """
    library = ctypes.CDLL(None)
    if hasattr(library, "mallopt"):
        trim_threshold, mmap_threshold = -1, -3
        library.mallopt(mmap_threshold, 16 * CHUNK_BYTES)
        library.mallopt(trim_threshold, 32 * CHUNK_BYTES)


def slices(column: pa.Array, limit: int = 2 * CHUNK_BYTES) -> Iterator[pa.Array]:
    """Cut a string column so that each part holds about `limit` bytes, or one long text."""
    return_large_blocks()
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(column):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield column.slice(at, to - at)
        at = to
    pa.default_memory_pool().release_unused()
