"""64-bit hashes of all words of many texts at once.

A word is a run of bytes other than space and the control characters 9 to
13. Each byte stands for a fixed random number; a word's hash is the
polynomial of its bytes, read off running sums over the whole buffer, so no
word becomes a Python object. Equal words have equal hashes; among a
billion different words a few pairs may share one by chance.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


@cache
def byte_values(fold_case: bool) -> np.ndarray:
    """The number each byte stands for; with ``fold_case``, A-Z equal a-z."""
    of = np.arange(256, dtype=np.uint64)
    if fold_case:
        of[65:91] += np.uint64(32)
    return mix(of + np.uint64(1)) | np.uint64(1)


_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_POWERS: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_POWERS.get("up", ())) < n:
        size = max(1 << 20, 1 << (n - 1).bit_length())
        steps = np.full((2, size), _BASE)
        steps[1] = pow(int(_BASE), -1, 1 << 64)
        steps[:, 0] = 1
        _POWERS["up"], _POWERS["down"] = np.multiply.accumulate(steps, axis=1)
    return _POWERS["up"], _POWERS["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the bounds of each; NULL counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def hash_words(texts: pa.Array, fold_case: bool = False, gaps: np.ndarray = _GAP) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin and end among them.

    ``gaps`` tells for each of the 256 bytes if it separates words.
    """
    data, bounds = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~gaps[data]
    starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    cuts = bounds[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    starts = np.sort(np.concatenate((starts, joined)))
    ends = np.sort(np.concatenate((ends, joined)))
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values(fold_case)[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, bounds)
