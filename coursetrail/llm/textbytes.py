"""Whole texts as byte arrays: words, word windows and byte windows hashed with numpy.

A batch of texts is laid end to end in one byte array, so that one pass of array
arithmetic hashes every word or window of every text in it. Hashes are 64-bit
polynomials over a fixed table of random values; equal content always gets equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once. A longer text makes a slice of its own.
SLICE_BYTES = 128 << 10

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_SEPARATORS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(steps)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of each value over all 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def running(values: np.ndarray) -> np.ndarray:
    """Prefix sums of values[i] * base**i, from which any stretch's hash follows."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the values in [start, end), wherever the stretch lies."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


@dataclass
class Texts:
    """Some whole texts, end to end: ``data[offsets[i]:offsets[i + 1]]`` is text i in UTF-8."""

    data: np.ndarray
    offsets: np.ndarray
    first_row: int

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, fold_case: bool = False) -> Words:
        """Words are runs of bytes other than the space and the control characters 9 to 13."""
        data = self.data
        if fold_case:
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~_SEPARATORS[data]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[self.offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        hashes = stretch_hashes(running(_BYTE_VALUES[data]), starts, ends)
        return Words(starts, ends, hashes, np.searchsorted(starts, self.offsets))

    def byte_hashes(self) -> np.ndarray:
        """Prefix sums over the bytes, for ``stretch_hashes``."""
        return running(_BYTE_VALUES[self.data])


@dataclass
class Words:
    """The words of some texts: byte spans, hashes, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every run of ``size`` words that lies within one text."""
        first = within(self.offsets, size)
        return first, stretch_hashes(running(self.hashes), first, first + size)


def within(offsets: np.ndarray, size: int) -> np.ndarray:
    """Positions from which ``size`` items fit before the end of their own text."""
    n = int(offsets[-1])
    fits = np.zeros(n + 1, dtype=np.int32)
    counts = np.diff(offsets)
    has = counts >= size
    np.add.at(fits, offsets[:-1][has], 1)
    np.add.at(fits, offsets[1:][has] - size + 1, -1)
    return np.flatnonzero(np.cumsum(fits[:-1]) > 0)


def slices(texts: pa.Array | pa.ChunkedArray, most_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts in order, in slices of bounded size. A null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, side="right")) - 1)
        yield Texts(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], row)
        row = end


def owners(item_hashes: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` hashes, the position of its smallest one, the leftmost of equals.

    The choice depends on nothing but the window's own content, so equal windows choose
    the same place within them wherever they stand. ``first`` lists the windows' starts.
    """
    low = (mix(item_hashes) >> np.uint64(32) << np.uint64(32)) | np.arange(len(item_hashes), dtype=np.uint64)
    have = 1
    while have < width:
        step = min(have, width - have)
        low = np.minimum(low[: len(low) - step], low[step:])
        have += step
    return (low[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def small_batches(batch: pa.RecordBatch, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of a few MB of text, so that a worker's memory stays bounded."""
    rows = max(1, int(batch.num_rows * most_bytes / max(batch.nbytes, 1)))
    for k in range(0, batch.num_rows, rows):
        yield batch.slice(k, rows)
