"""Words and word windows of whole Arrow text columns, as numpy arrays.

The operators on word sequences look at every byte of the corpus, so they work
on the column's UTF-8 buffer instead of one Python string at a time. Texts are
taken in blocks of a few megabytes, which bounds the temporary arrays; a text
longer than a block forms a block of its own.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A table over all byte values that is true inside the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Words between ASCII white space, and words of letters and digits. Bytes of
# non-ASCII characters are part of a word in both.
NOT_SPACE = ~byte_table((0x20, 0x20), (0x09, 0x0D))
LETTERS_AND_DIGITS = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power 0, 1, ... modulo 2**64."""
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS = {base: powers(base, BLOCK_BYTES + 1) for base in (_FACTOR, _INVERSE)}


def _powers(base: int, count: int) -> np.ndarray:
    return _POWERS[base][:count] if count <= BLOCK_BYTES + 1 else powers(base, count)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``; equal ranges hash equally wherever they lie."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_FACTOR, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(values) + 1)[starts])


class Words(NamedTuple):
    """The words of a block of texts.

    Text ``i`` of the block is row ``first_row + i`` of the column and has the
    words ``bounds[i]`` to ``bounds[i + 1]``; word ``w`` is ``raw[starts[w]:ends[w]]``.
    """

    first_row: int
    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        first = 0
        while first < len(out):
            low = self.starts[first]
            last = max(first + 1, int(np.searchsorted(self.ends, low + BLOCK_BYTES, side="right")))
            part = BYTE_VALUES[self.raw[low : self.ends[last - 1]]]
            out[first:last] = range_hashes(part, self.starts[first:last] - low, self.ends[first:last] - low)
            first = last
        return out

    def window_starts(self, length: int) -> np.ndarray:
        """The words at which ``length`` words of one text begin."""
        room = np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.starts))
        return np.flatnonzero(room >= length)


def raw_texts(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's offset; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return raw, offsets


def word_blocks(column: pa.Array | pa.ChunkedArray, in_word: np.ndarray, lower: bool = False) -> Iterator[Words]:
    """The words of every text of a column, block by block.

    ``in_word`` tells which bytes belong to words; ``lower`` turns A-Z into a-z first.
    """
    if not len(column):
        return
    raw, offsets = raw_texts(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        edges = offsets[first : last + 1] - offsets[first]
        block = raw[offsets[first] : offsets[last]]
        if lower:
            block = LOWER_CASE[block]
        inside = np.zeros(len(block) + 2, dtype=bool)
        inside[1:-1] = in_word[block]
        before, after = inside[:-2].copy(), inside[2:].copy()
        before[edges[:-1][edges[:-1] < len(block)]] = False
        after[edges[1:][edges[1:] > 0] - 1] = False
        starts = np.flatnonzero(inside[1:-1] & ~before)
        ends = np.flatnonzero(inside[1:-1] & ~after) + 1
        yield Words(first, block, starts, ends, np.searchsorted(starts, edges))
        first = last


def smaller_batches(batch: pa.RecordBatch, size: int, text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, each of one row at least."""
    offsets, first = raw_texts(batch[text])[1], 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield batch.slice(first, last - first)
        first = last
