"""Word shingle sets of texts as sorted 64-bit hashes, computed in numpy.

Words are runs of anything but ASCII white space, with A-Z lower-cased. A
word's hash is a polynomial over its bytes, taken as a difference of running
sums, so all words of a chunk of texts are hashed at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PLACES = np.random.default_rng(11).integers(1, 1 << 63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(n + 1, CHUNK_BYTES + 1)
            grown = []
            for base in (_BASE, _BASE_INVERSE):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                grown.append(np.cumprod(steps))
            self.up, self.down = grown
        return self.up, self.down


_POWERS = _Powers()


def word_hashes(data: np.ndarray, bounds: np.ndarray, blank: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, begin and end of each word in ``data``, which holds texts that meet at
    ``bounds``. ``blank`` says of each byte value whether it separates words."""
    n = len(data)
    inside = ~blank[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < n)]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _POWERS.upto(n)
    running = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * up[:n], out=running[1:])
    return mix((running[last] - running[first]) * down[first]), first, last


def _sets(data: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    words, first, _ = word_hashes(data, bounds)
    at = np.searchsorted(first, bounds)
    grams = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width):
        grams += words[k : k + len(grams)] * _PLACES[k]
    grams = mix(grams)
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= width:
            own = np.sort(grams[a : b - width + 1])
            keep = np.ones(len(own), dtype=bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            yield own[keep]
        elif b > a:
            whole = (words[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            yield mix(np.array([whole], dtype=np.uint64))
        else:
            yield grams[:0]


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The bytes of consecutive texts, about ``CHUNK_BYTES`` at once, with the number
    of the first text and the bounds between them. A null text counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        end = min(end, len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """One sorted array of distinct shingle hashes per text, in order.

    A text with fewer words than ``width`` has its whole word sequence as its
    one shingle; a null, empty or blank text has none.
    """
    for _, data, bounds in text_chunks(texts):
        if len(data):
            yield from _sets(data, bounds, width)
        else:
            yield from (np.zeros(0, dtype=np.uint64) for _ in bounds[1:])
