"""Words of many texts at once: where they lie and a 64-bit hash of each.

All work is on the UTF-8 bytes of a block of texts, as whole-array operations.
A word's hash is read off running sums over the block, so its cost does not
depend on the word's length. Letters A-Z hash as their small forms.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
# For each byte, whether it lies between words.
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])  # space and tab to carriage return
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])  # all of ASCII but letters and digits

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_U = np.uint64

_letters = np.random.Generator(np.random.PCG64(20260302)).integers(1, 1 << 63, 256, _U)
FOLDED = _letters.copy()
FOLDED[ord("A") : ord("Z") + 1] = _letters[ord("a") : ord("z") + 1]
EXACT = _letters


class Words(NamedTuple):
    """Words of a block in reading order; ``first[i]`` is the first word of text ``i``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    sums: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


_powers = {_BASE: np.ones(1, _U), _INVERSE: np.ones(1, _U)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, _U)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=_U)
    return _powers[base][:n]


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and text bounds of runs of texts of about ``size`` bytes; nulls are empty texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, "right")) - 1)
        yield data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]
        i = j


def words(
    data: np.ndarray,
    bounds: np.ndarray,
    parted: np.ndarray | None = None,
    letters: np.ndarray = FOLDED,
    between: np.ndarray = WHITE,
) -> Words:
    """Runs of bytes that are not ``between`` words; ``parted`` marks further places where a word starts."""
    n = len(data)
    inner = np.zeros(n + 2, bool)  # one place before and one behind the data
    inner[1:-1] = ~between[data]
    cut = np.zeros(n + 1, bool)
    cut[bounds] = True
    if parted is not None:
        cut[:-1] |= parted
    start = np.flatnonzero(inner[1:] & (~inner[:-1] | cut))
    end = np.flatnonzero(inner[:-1] & (~inner[1:] | cut))
    sums = np.zeros(n + 1, _U)
    np.cumsum(letters[data] * _power(_BASE, n), out=sums[1:])
    return Words(data, start, end, _hashes(sums, start, end), np.searchsorted(start, bounds), sums)


def _hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mixed((sums[end] - sums[start]) * _power(_INVERSE, len(sums))[start])


def runs(data: np.ndarray, start: np.ndarray, end: np.ndarray, letters: np.ndarray = FOLDED) -> np.ndarray:
    """A hash of the bytes ``start`` to ``end`` (exclusive), for many runs at once."""
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(letters[data] * _power(_BASE, len(data)), out=sums[1:])
    return _hashes(sums, start, end)


def heads(found: Words, size: int) -> np.ndarray:
    """A hash of the first ``size`` bytes of each word, which inflected forms share."""
    return _hashes(found.sums, found.start, np.minimum(found.end, found.start + size))


def sequences(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the words ``start`` to ``end`` (exclusive) in their order, for many runs at once."""
    sums = np.zeros(len(hashes) + 1, _U)
    np.cumsum(hashes * _power(_BASE, len(hashes)), out=sums[1:])
    return _hashes(sums, start, end)
