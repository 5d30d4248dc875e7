"""Words, lines and n-grams of a batch of texts as NumPy arrays.

A batch is the UTF-8 bytes of its texts laid end to end. Words are runs of bytes other than space
and tab to carriage return; no word crosses from one text into the next. Words, lines and word
n-grams are named by 64-bit hashes, so that a batch is handled by a few passes over whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE_BYTES = [32, *range(9, 14)]
# Bytes of text handled at a time; a longer text is handled alone. Arrays
# of this size stay in the processor's cache.
SLICE_BYTES = 128 << 10
#: Bytes of text from which a task derives rows at a time. Those rows can take many times the memory of the text.
PART_BYTES = 2 << 20

_random = np.random.RandomState(20240229)
_any_byte = _random.randint(1, 2**62, 256).astype(np.uint64) | np.uint64(1)
IS_SPACE = np.isin(np.arange(256), SPACE_BYTES)
#: One value for each byte: as written, with A-Z read as a-z, and with line ends left out.
EXACT = np.where(IS_SPACE, np.uint64(0), _any_byte)
LOWER = EXACT.copy()
LOWER[65:91] = LOWER[97:123]
IN_LINE = np.where(np.arange(256) == 10, np.uint64(0), _any_byte)
STEP = np.uint64(0x9E3779B97F4A7C15)
GRAM_WEIGHTS = _random.randint(1, 2**62, 64).astype(np.uint64) | np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, start of every text and the end) for slices of ``texts``
    of about ``size`` bytes. A null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(offsets, dtype=width)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def text_parts(batches: Iterator[pa.RecordBatch], size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """All rows of ``batches``, which have a column ``text``, in batches of about ``size`` bytes of text."""
    for batch in batches:
        for first, _, offsets in text_slices(batch["text"], size):
            yield batch.slice(first, len(offsets) - 1)


def span_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash of each span from one start to the next. Bytes whose value is 0 don't count, so they
    may only trail a span."""
    if len(starts) == 0:
        return np.empty(0, np.uint64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), STEP))
    return mixed(np.add.reduceat(values[data[starts[0]:]] * powers[place], starts - starts[0]))


class Words:
    """The words of a slice: where each starts and ends, its text and, by ``hashes``, its name."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        solid = ~IS_SPACE[data]
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        filled = offsets[:-1][np.diff(offsets) > 0]
        begins[filled] = solid[filled]
        cuts = offsets[1:][np.diff(offsets) > 0] - 1
        ends[cuts] = solid[cuts]
        self.data, self.offsets, self.solid = data, offsets, solid
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        #: index of every text's first word, and the number of words
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)
        self.text = np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, values: np.ndarray = LOWER) -> np.ndarray:
        return span_hashes(self.data, self.starts, values)

    def grams(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every run of ``n`` words within one text."""
        m = len(hashes) - n + 1
        if m <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        first = np.flatnonzero(self.text[:m] == self.text[n - 1:])
        total = np.zeros(m, np.uint64)
        for i in range(n):
            total += hashes[i: i + m] * GRAM_WEIGHTS[i]
        return first, mixed(total[first])


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` from each bound to the next; 0 where two bounds are equal."""
    total = np.concatenate([np.zeros(1, np.int64 if values.dtype.kind in "bui" else np.float64), np.cumsum(values)])
    return np.diff(total[bounds])
