"""Words of a batch of texts as flat numpy arrays.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, so words are the same whatever the
language.  Texts are taken in small slices, so memory in a task
depends on its longest text and not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18  # arrays over a slice stay in the processor's cache
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes (the splitmix finalizer)."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * STEP)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64 and of its inverse, at least ``size`` of each."""
    if len(_powers[0]) < size:
        for k, base in enumerate((int(STEP), pow(int(STEP), -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


@dataclass
class TextSlice:
    """Consecutive texts of a batch: rows ``begin`` to ``end``, UTF-8 bytes and word bounds."""

    begin: int
    end: int
    offsets: np.ndarray   # of each text in data, and its end
    data: np.ndarray      # uint8
    starts: np.ndarray    # of each word in data
    ends: np.ndarray
    first: np.ndarray     # index of each text's first word, and the number of words

    def hashes(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of the bytes of each word, or of other parts that follow each other."""
        starts, ends = (self.starts, self.ends) if starts is None else (starts, ends)
        out = np.empty(len(starts), np.uint64)
        i = 0
        while i < len(out):
            low = starts[i]
            j = max(i + 1, int(np.searchsorted(ends, low + SLICE_BYTES, "right")))
            high = ends[j - 1]
            power, inverse = _power_tables(int(high - low) + 1)
            total = np.zeros(high - low + 1, np.uint64)
            np.cumsum(BYTE_CODES[self.data[low:high]] * power[:high - low], out=total[1:])
            start, end = starts[i:j] - low, ends[i:j] - low
            out[i:j] = mix((total[end] - total[start]) * inverse[start])
            i = j
        return out

    def windows(self, codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start words and hashes of all runs of ``size`` words that lie within one text."""
        return inner_starts(self.first, size), run_hashes(codes, size)


class SortedHashes:
    """A sorted array of hashes, with the place where each leading run of bits begins."""

    def __init__(self, keys: np.ndarray):
        self.shift = np.uint64(62 - max(1, len(keys)).bit_length())
        heads = np.arange((1 << 64) >> int(self.shift), dtype=np.uint64) << self.shift
        self.begins = np.searchsorted(keys, heads).astype(np.int32)
        self.keys = np.append(keys, ~np.uint64(0))  # a search may end behind the last key

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each wanted hash belongs, and whether it is there."""
        at = self.begins[wanted >> self.shift]
        here = self.keys[at]
        behind = np.flatnonzero(here < wanted)
        while len(behind):
            at[behind] += 1
            here[behind] = self.keys[at[behind]]
            behind = behind[here[behind] < wanted[behind]]
        return at, here == wanted


def inner_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Starts of the runs of ``size`` items that don't leave their text."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    shift = first[:-1] - (np.cumsum(counts) - counts)
    return np.arange(counts.sum()) + np.repeat(shift, counts)


def run_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive codes, by its start."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = codes[:n].copy()
    for k in range(1, size):
        total *= STEP
        total += codes[k:k + n]
    return mix(total)


def large_binary(column: pa.Array) -> pa.Array:
    """The UTF-8 bytes of a string column, null as empty."""
    return pc.fill_null(column, "").cast(pa.large_binary())


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The texts of a column in slices of at most ``size`` bytes, or of one longer text."""
    texts = large_binary(column)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1
        end = min(max(end, begin + 1), len(texts))
        yield _slice(begin, end, offsets[begin:end + 1] - offsets[begin],
                     data[offsets[begin]:offsets[end]])
        begin = end


def _slice(begin: int, end: int, offsets: np.ndarray, data: np.ndarray) -> TextSlice:
    solid = ~SPACE[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    full = np.flatnonzero(np.diff(offsets))
    opens[offsets[full]] = solid[offsets[full]]
    closes[offsets[full + 1] - 1] = solid[offsets[full + 1] - 1]
    starts = np.flatnonzero(opens)
    return TextSlice(begin, end, offsets, data, starts, np.flatnonzero(closes) + 1,
                     np.searchsorted(starts, offsets))
