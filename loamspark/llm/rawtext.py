"""Words and rolling hashes of whole Arrow text columns, without a Python step per word.

Arrow hands a column of texts over as one run of UTF-8 bytes plus offsets.
Everything here works on that run with NumPy: a text is never cut short and a
word never crosses from one text into the next.  Hashes are 64 bits wide, so
two different words share one with a probability near 1e-19.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once: keeps the temporary arrays within a few dozen MB.
CHUNK_BYTES = 1 << 21
#: The same for steps that hold several numbers for every byte.
SHORT_CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15


class _Cache(dict):
    """Tables that each process makes for itself: sent to another one, it arrives empty."""

    def __reduce__(self):
        return _Cache, ()


_POWERS = _Cache()


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_POWERS.get("up", ())) < n:
        size = n + n // 8  # runs differ a little in length
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            powers = np.full(size, base, np.uint64)
            powers[0] = 1
            _POWERS[name] = np.multiply.accumulate(powers)
    return _POWERS["up"], _POWERS["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(separators: bytes = b"", lower: bool = False) -> np.ndarray:
    """A random 64-bit code per byte value; 0 for separators, one code for both cases with ``lower``."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    if lower:
        codes[65:91] = codes[97:123]
    codes[np.frombuffer(separators, np.uint8)] = 0
    return codes


#: Words between white space: anything but space, tab, line feed, vertical tab, form feed, carriage return.
SPACED_WORDS = byte_codes(b"\x20\x09\x0a\x0b\x0c\x0d", lower=True)

#: Terms of letters and all non-ASCII characters.
LETTER_TERMS = byte_codes(bytes([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)

#: Words of digits, letters and all non-ASCII characters.
LETTER_WORDS = byte_codes(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)


def bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and where each text begins and ends; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: index of the first text, bytes, offsets."""
    raw, offsets = bytes_and_offsets(column)
    at, n = 0, len(offsets) - 1
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, raw[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


@dataclass
class Words:
    """Words of a run of texts, in order."""

    hash: np.ndarray  #: 64-bit hash of the word
    doc: np.ndarray  #: index of its text in the run
    count: np.ndarray  #: number of words of each text
    stem: np.ndarray | None = None  #: 64-bit hash of the word's first bytes, where asked for
    start: np.ndarray | None = None  #: where the word begins in the run of bytes
    end: np.ndarray | None = None  #: where it ends, exclusive


def words(raw: np.ndarray, offsets: np.ndarray, codes: np.ndarray = SPACED_WORDS, stem: int = 0) -> Words:
    """Splits texts into words at the bytes whose code is 0 and hashes each word (and its first ``stem`` bytes)."""
    n, texts = len(raw), len(offsets) - 1
    if not n:
        nothing = np.zeros(0, np.uint64)
        none = np.zeros(0, np.int64)
        return Words(nothing, none, np.zeros(texts, np.int64), nothing if stem else None, none, none)
    up, down = _powers(n + 1)
    value = codes[raw]
    inside = value != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cut = offsets[(offsets > 0) & (offsets < n)]
    first[cut], last[cut - 1] = inside[cut], inside[cut - 1]
    value *= up[:n]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(value, out=sums[1:])
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashed = mix((sums[end] - sums[start]) * down[start])
    count = np.diff(np.searchsorted(start, offsets))
    short = None
    if stem:
        short = mix((sums[np.minimum(end, start + stem)] - sums[start]) * down[start] + np.uint64(1))
    return Words(hashed, np.repeat(np.arange(texts), count), count, short, start, end)


def slices(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The stretches of bytes from ``start`` to ``end`` (exclusive) as an Arrow column of texts, A-Z in lower case."""
    size = end - start
    offsets = np.concatenate([[0], np.cumsum(size)])
    data = raw[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)]
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    return pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


class RollingHash:
    """Hashes of any stretch of a run of bytes in constant time."""

    def __init__(self, raw: np.ndarray, codes: np.ndarray | None = None):
        self.n = len(raw)
        up, self.down = _powers(self.n + 1)
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum((byte_codes() if codes is None else codes)[raw] * up[: self.n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of bytes ``start`` to ``end`` (exclusive) for each pair."""
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def with_columns(batch: pa.RecordBatch, **new: pa.Array) -> pa.RecordBatch:
    """``batch`` with columns added at the end; a column of the same name is replaced."""
    keep = [i for i, name in enumerate(batch.schema.names) if name not in new]
    return pa.RecordBatch.from_arrays([*(batch.column(i) for i in keep), *new.values()], names=[*(batch.schema.names[i] for i in keep), *new])
