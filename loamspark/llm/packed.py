"""Runs of whole numbers as compact binary values, for shuffling them by the thousand."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def _pack(values: np.ndarray, width: int) -> bytes:
    import zstandard

    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, width).T).tobytes())


def _unpack(data: bytes, width: int) -> np.ndarray:
    import zstandard

    return np.ascontiguousarray(np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(width, -1).T)


def squeeze(values: np.ndarray) -> bytes:
    """Packs 64-bit numbers by their steps: ascending runs take little room."""
    return _pack(np.diff(values.astype(np.uint64), prepend=np.uint64(0)), 8)


def expand(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, 8).view(np.uint64).ravel(), dtype=np.uint64)


def plain(values: np.ndarray) -> bytes:
    """Packs counts and positions below 2**32 in any order."""
    return _pack(values.astype("<u4"), 4)


def unplain(data: bytes) -> np.ndarray:
    return _unpack(data, 4).view("<u4").ravel().astype(np.int64)


def ask(block: int, keys: np.ndarray, seen: np.ndarray, bucket: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A block's sorted distinct keys and how often it has each, as one row per bucket of keys."""
    edge = np.searchsorted(bucket, np.arange(buckets + 1))
    some = np.flatnonzero(edge[1:] > edge[:-1])
    slices = [slice(edge[b], edge[b + 1]) for b in some]
    return pa.RecordBatch.from_arrays(
        [pa.array(some), pa.array([block] * len(some), pa.int64()), pa.array([squeeze(keys[s]) for s in slices], pa.binary()), pa.array([plain(seen[s]) for s in slices], pa.binary())],
        names=["bucket", "block", "keys", "seen"],
    )


ASKED = "bucket long, block long, keys binary, seen binary"


def answer(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Adds up one bucket: its distinct keys, their totals, and for each row the totals of its keys in order."""
    own = [expand(k) for k in asked.column("keys").to_pylist()]
    seen = np.concatenate([unplain(n) for n in asked.column("seen").to_pylist()])
    distinct, place = np.unique(np.concatenate(own), return_inverse=True)
    totals = np.bincount(place, seen, minlength=len(distinct)).astype(np.int64)
    cut = np.cumsum([0, *map(len, own)])
    return distinct, totals, [plain(totals[place[a:b]]) for a, b in zip(cut[:-1], cut[1:])]
