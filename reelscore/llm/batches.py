"""Arrow batches of texts as flat numpy arrays: slicing, segment sums, word hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
SEPARATORS = b" \t\n\x0b\x0c\r"


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows that hold about ``max_bytes`` of text.

    Yields the rows, their text as one UTF-8 byte array and the offsets of the
    rows in it.  A single text longer than ``max_bytes`` makes a slice alone.
    ``column`` must not hold nulls.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
        if not len(texts):
            continue
        _, raw_offsets, data = texts.buffers()
        offsets = np.frombuffer(raw_offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        start = 0
        while start < len(texts):
            end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
            end = min(max(end, start + 1), len(texts))
            yield (
                batch.slice(start, end - start),
                flat[offsets[start] : offsets[end]],
                offsets[start : end + 1] - offsets[start],
            )
            start = end
    # Workers outlive their tasks; freed memory would stay in Arrow's pool.
    pa.default_memory_pool().release_unused()


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``offsets``; empty segments give 0."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unicode code points of UTF-8 bytes, and the offsets of the rows in them."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return points, starts[offsets]


def mix64(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def _powers(n: int) -> np.ndarray:
    steps = np.full(n + 1, 0x9E3779B97F4A7C15, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64))
_BYTE_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_POWERS = _powers(256)


def byte_class(members: bytes) -> np.ndarray:
    """A lookup table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_SPACE = byte_class(SEPARATORS)


class Words:
    """The words of a slice of texts: maximal runs of bytes outside ``separators``.

    ``offsets`` gives each row's words; ``starts`` and ``lengths`` are in bytes.
    Words never cross rows.  ``hashes`` fold A-Z to lower case.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SPACE):
        inside = ~separators[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        rows = offsets[(offsets > 0) & (offsets < len(data))]
        begins[rows] = inside[rows]
        self.starts = np.flatnonzero(begins)
        self._places = np.flatnonzero(inside)
        self._firsts = np.searchsorted(self._places, self.starts)
        self.lengths = np.diff(np.append(self._firsts, len(self._places)))
        self.offsets = np.searchsorted(self.starts, offsets)
        self._data = data

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``prefix`` bytes."""
        global _POWERS
        if not len(self.starts):
            return np.empty(0, np.uint64)
        longest = int(self.lengths.max())
        if longest >= len(_POWERS):
            _POWERS = _powers(2 * longest)
        within = self._places - np.repeat(self.starts, self.lengths)
        codes = _BYTE_CODES[self._data[self._places]] * _POWERS[within]
        size = self.lengths
        if prefix is not None:
            codes[within >= prefix] = 0
            size = np.minimum(size, prefix)
        return mix64(np.add.reduceat(codes, self._firsts) + size.astype(np.uint64))
