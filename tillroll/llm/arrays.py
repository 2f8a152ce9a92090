"""Words, shingles and substring hashes of many texts at once, in numpy.

Texts arrive as Arrow string arrays.  They are handled in blocks of a few
megabytes, each block being one byte buffer, so that a step costs a few array
operations per block whatever the lengths of its texts, and memory stays
bounded by the block (or by the longest single text).

Hashes are polynomial in the bytes, modulo 2**64, with prefix sums: the hash
of any substring then costs two look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_BYTE = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_tables: dict[str, np.ndarray] = {}


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of SplitMix64)."""
    x = x + np.uint64((salt * _BASE + 0x1234567) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    if len(_tables.get("up", ())) < n:
        n = max(n, BLOCK_BYTES + (BLOCK_BYTES >> 2))
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _tables[name] = np.multiply.accumulate(steps)
        _tables["symbol"] = mix(np.arange(256, dtype=np.uint64), 99)
    return _tables["up"][:n], _tables["down"][:n]


@dataclass
class Block:
    """Consecutive texts: ``data`` is their bytes, text i being data[bounds[i]:bounds[i + 1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def prefix_hash(self, symbols: np.ndarray | None = None) -> np.ndarray:
        """Prefix sums that ``span_hash`` reads; one longer than the data."""
        n = len(self.data)
        up, _ = _powers(n + 1)
        out = np.zeros(n + 1, np.uint64)
        np.cumsum(_tables["symbol"][self.data] * up[:n], out=out[1:])
        return out

    def rows(self, positions: np.ndarray) -> np.ndarray:
        """Index, within the block, of the text that holds each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for every pair of positions."""
    _, down = _powers(len(prefix))
    return mix((prefix[ends] - prefix[starts]) * down[starts])


def prefix_hashes(texts: np.ndarray) -> np.ndarray:
    """``Block.prefix_hash`` of every row of a matrix of bytes."""
    n = texts.shape[1]
    up, _ = _powers(n + 1)
    out = np.zeros((len(texts), n + 1), np.uint64)
    np.cumsum(_tables["symbol"][texts] * up[:n], axis=1, out=out[:, 1:])
    return out


def between(prefix: np.ndarray, start: int | np.ndarray, end: int) -> np.ndarray:
    """``span_hash`` of bytes ``start`` to ``end`` of every row."""
    _, down = _powers(prefix.shape[1])
    return mix((prefix[:, end] - prefix[np.arange(len(prefix)), start]) * down[start])


class HashIndex:
    """Finds 64-bit hashes in a fixed sorted array; most absent ones cost a single look-up."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        bits = min(20, len(keys).bit_length() + 6)  # few enough keys in the table of first bits
        self.shift = np.uint64(64 - bits)
        self.first_bits = np.bincount((keys >> self.shift).astype(np.int64), minlength=1 << bits) > 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The position of each hash, or -1."""
        out = np.full(len(hashes), -1)
        likely = np.flatnonzero(self.first_bits[hashes >> self.shift])
        if len(likely):
            at = np.minimum(np.searchsorted(self.keys, hashes[likely]), len(self.keys) - 1)
            out[likely] = np.where(self.keys[at] == hashes[likely], at, -1)
        return out


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut an array of strings or bytes into blocks of at most ``limit`` bytes (or one longer text). Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    kind = pa.large_binary() if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else pa.large_string()
    texts = pc.fill_null(texts.cast(kind), pa.scalar(b"", kind) if kind == pa.large_binary() else "")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, n + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield Block(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word: a longest run of letters, digits and non-ASCII characters."""
    inside = _WORD_BYTE[block.data]
    n = len(inside)
    edge = np.zeros(n + 1, bool)
    edge[block.bounds] = True
    before = np.zeros(n + 1, bool)
    before[1:] = inside
    after = np.zeros(n + 1, bool)
    after[:n] = inside
    return np.flatnonzero(after & (edge | ~before)), np.flatnonzero(before & (edge | ~after))


def lowered(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts)


def shingles(block: Block, size: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text index and first word's start byte of every run of ``size`` words.

    A text of fewer words has one shingle made of all of them; a text without
    words has none.  Shingles never cross texts.
    """
    starts, ends = words(block)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), starts
    hashes = span_hash(block.prefix_hash(), starts, ends)
    rows = block.rows(starts)
    counts = np.bincount(rows, minlength=len(block))
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(rows))  # words from here to the text's end
    total = np.zeros(len(hashes), np.uint64)
    for k in range(min(size, int(counts.max()))):
        m = len(hashes) - k
        total[:m] += np.where(left[:m] > k, mix(hashes[k:], k + 1), np.uint64(0))
    begins = left == np.repeat(counts, counts)
    keep = (left >= size) | begins & (left < size)
    return mix(total[keep]), rows[keep], starts[keep]


def distinct_sets(values: np.ndarray, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values as sorted 32-bit hashes, and where each row's values begin."""
    keys = np.unique(rows.astype(np.uint64) << np.uint64(32) | values >> np.uint64(32))
    bounds = np.searchsorted(keys, np.arange(count + 1, dtype=np.uint64) << np.uint64(32))
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32), bounds


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Slices of a numeric array as a binary column, one slice per row."""
    offsets = pa.py_buffer((bounds - bounds[0]).astype(np.int64) * values.itemsize)
    part = np.ascontiguousarray(values[bounds[0]:bounds[-1]])
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(part)]).cast(pa.binary())


def unpacked(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``packed``: all values together, and where each row's values begin."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    size = np.dtype(dtype).itemsize
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return data.view(dtype), (bounds - bounds[0]) // size
