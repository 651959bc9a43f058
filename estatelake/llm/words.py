"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than space and the control characters 0x09-0x0D. In UTF-8 these separators never
occur inside another character, so bytes can be scanned without decoding. Words get 64-bit hashes from prefix sums:
the hash of any stretch is the difference of two sums, whatever its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
BASE = 0x9E3779B97F4A7C15
STEP = 0xD1342543DE82EF95


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; nulls count as empty texts."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks) if array.num_chunks else pa.array([], pa.string())
    if array.null_count:
        array = pc.fill_null(array, "")
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    kind = np.int64 if pa.types.is_large_string(array.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[array.offset : array.offset + len(array) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of a column in row order. ``row``: index of the text, ``start``/``end``: bytes in the column's data."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    n_rows: int

    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.n_rows).astype(np.int64)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``length`` consecutive words of one text."""
        n = len(self.row)
        if n < length:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.row[: n - length + 1] == self.row[length - 1 :])
        return at, stretch_hashes(self.hash, at, length)


def stretch_hashes(hashes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` word hashes from each position of ``at``."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(STEP, len(hashes)), out=sums[1:])
    back = powers(pow(STEP, -1, 2**64), len(hashes))
    return mixed((sums[at + length] - sums[at]) * back[at] + np.uint64(length))


def slices(offsets: np.ndarray, size: int = SLICE_BYTES):
    """Ranges of rows of about ``size`` bytes each; a longer text is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Find and hash the words of all texts; ``fold_case`` treats A-Z as a-z."""
    values = FOLDED_VALUES if fold_case else BYTE_VALUES
    size = max((int(offsets[b] - offsets[a]) for a, b in slices(offsets)), default=0)
    up, down = powers(BASE, size), powers(pow(BASE, -1, 2**64), size)
    rows, starts, ends, hashes = [], [], [], []
    for first, last in slices(offsets):
        base = offsets[first]
        part, inner = data[base : offsets[last]], offsets[first : last + 1] - base
        if not len(part):
            continue
        space = IS_SPACE[part]
        begins = ~space
        begins[1:] &= space[:-1]
        edges = inner[:-1][inner[:-1] < inner[1:]]
        begins[edges] = ~space[edges]
        closes = ~space
        closes[:-1] &= space[1:]
        closes[edges[1:] - 1] = ~space[edges[1:] - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * up[: len(part)], out=sums[1:])
        hashes.append(mixed((sums[end] - sums[start]) * down[start]))
        rows.append((np.searchsorted(inner, start, "right") - 1 + first).astype(np.int32))
        starts.append(start + base)
        ends.append(end + base)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return Words(join(rows, np.int32), join(starts, np.int64), join(ends, np.int64), join(hashes, np.uint64),
                 len(offsets) - 1)
