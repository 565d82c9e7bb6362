"""XXH64 of many short byte ranges at once, in NumPy."""

from __future__ import annotations

import numpy as np

_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)
)
_BLOCK = 1 << 15


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _round(acc: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _rotate(acc + lane * _P2, 31) * _P1


def _hash(lanes: np.ndarray, halves: np.ndarray, data: np.ndarray, at: np.ndarray, size: np.ndarray, seed: int):
    start = np.full(len(at), seed, dtype=np.uint64)
    h, end = start + _P5, at + size
    at = at.copy()
    long = np.flatnonzero(size >= 32)
    if len(long):
        own = start[long]
        acc = [own + _P1 + _P2, own + _P2, own.copy(), own - _P1]
        left = np.arange(len(long))
        while len(left):
            place = at[long[left]]
            for k in range(4):
                acc[k][left] = _round(acc[k][left], lanes[place + 8 * k])
            at[long[left]] += 32
            left = left[end[long[left]] - at[long[left]] >= 32]
        joined = _rotate(acc[0], 1) + _rotate(acc[1], 7) + _rotate(acc[2], 12) + _rotate(acc[3], 18)
        for k in range(4):
            joined = (joined ^ _round(np.zeros_like(joined), acc[k])) * _P1 + _P4
        h[long] = joined
    h += size.astype(np.uint64)
    for _ in range(3):
        left = np.flatnonzero(end - at >= 8)
        lane = _round(np.zeros(len(left), np.uint64), lanes[at[left]])
        h[left] = _rotate(h[left] ^ lane, 27) * _P1 + _P4
        at[left] += 8
    left = np.flatnonzero(end - at >= 4)
    h[left] = _rotate(h[left] ^ (halves[at[left]].astype(np.uint64) * _P1), 23) * _P2 + _P3
    at[left] += 4
    for _ in range(3):
        left = np.flatnonzero(end > at)
        h[left] = _rotate(h[left] ^ (data[at[left]].astype(np.uint64) * _P5), 11) * _P1
        at[left] += 1
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    return h ^ (h >> np.uint64(32))


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """Hash of ``data[starts[i]:ends[i]]`` for every i."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    halves = np.ndarray(len(data) + 1, dtype="<u4", buffer=padded, strides=(1,))
    out = np.empty(len(starts), dtype=np.uint64)
    for k in range(0, len(starts), _BLOCK):
        part = slice(k, k + _BLOCK)
        out[part] = _hash(lanes, halves, data, starts[part], ends[part] - starts[part], seed)
    return out
