"""Hash the words and word shingles of many texts at once with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RATE = 0x9E3779B97F4A7C15 | 1
_NEXT_WORD = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


#: A random 64-bit value for each byte; white space counts as nothing.
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_RATE))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES[_SPACE] = 0
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]

_powers_up, _powers_down = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _scales(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, at least ``n`` of each."""
    global _powers_up, _powers_down
    if len(_powers_up) < n:
        size = 1 << n.bit_length()
        _powers_up, _powers_down = _powers(_RATE, size), _powers(pow(_RATE, -1, 2**64), size)
    return _powers_up, _powers_down


@dataclass
class Words:
    """Words of a batch of texts: text ``i`` has ``hashes[first[i]:first[i + 1]]``.

    ``data`` holds the texts' UTF-8 bytes, and word ``j`` is ``data[begin[j]:end[j]]``.
    """

    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and whether they lie in one text."""
        n = len(self.hashes)
        out = np.zeros(n, np.uint64)
        for i in range(min(size, n)):
            out[: n - i] = out[: n - i] * _NEXT_WORD + self.hashes[i:]
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(n)
        return mix(out), left >= size

    def sequence(self, start: int, stop: int) -> np.uint64:
        """Hash of the words ``start`` to ``stop`` as one shingle."""
        value = 0
        for h in self.hashes[start:stop].tolist():
            value = (value * int(_NEXT_WORD) + h) & (2**64 - 1)
        return mix(np.array([value], np.uint64))[0]


def hash_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Words of each text: runs of anything but space, tab, line feed, vertical tab,
    form feed and carriage return. With ``fold_case``, A-Z count as a-z. Null is empty.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held else np.zeros(0, np.uint8)
    bounds = offsets - offsets[0]
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    begin = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    if len(begin):
        up, down = _scales(n)
        table = _FOLDED if fold_case else _BYTES
        hashes = mix(np.add.reduceat(table[data] * up[:n], begin) * down[begin])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(hashes, np.searchsorted(begin, bounds), begin, end, data)
