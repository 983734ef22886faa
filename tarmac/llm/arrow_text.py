"""Column-wise text helpers for Arrow batches inside Spark tasks.

Texts of one Arrow batch lie in one contiguous buffer. These helpers cut that
buffer into words or chunks without copying it and give equal pieces equal
codes, so that work on a piece is done once per batch, not once per use.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A task handles the rows of a batch in slices of at most this many text bytes (one row may exceed it).
SLICE_BYTES = 8 << 20
#: Long columns are worked through in blocks of this many values, which stay in the processor's cache.
BLOCK = 1 << 15


IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def as_text(column: pa.Array) -> pa.Array:
    """The column as strings, null as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.cast(pa.string()).fill_null("")


def sliced(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts in ``column`` stay under ``limit`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()  # the worker process lives on and serves other tasks


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts in them (with the end)."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets.astype(np.int64) - offsets[0]


def binary_pieces(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The pieces of ``data`` between consecutive edges, as an array over the same bytes."""
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1,
                                 [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)])


def coded(pieces: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A code for each piece, and the distinct pieces that the codes index."""
    found = pieces.dictionary_encode()
    return found.indices.to_numpy(zero_copy_only=False), found.dictionary


_BYTES = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base & (1 << 64) - 1, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    return both[0], both[1]


def blocks_of(edges: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """First and last (exclusive) of consecutive pieces that are ``size`` long together, or one that is longer."""
    low = 0
    while low < len(edges) - 1:
        high = max(low + 1, int(np.searchsorted(edges, edges[low] + size, "right")) - 1)
        yield low, high
        low = high


def piece_hashes(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes between consecutive edges, the same in every batch."""
    hashes, full = np.zeros(len(edges) - 1, np.uint64), np.flatnonzero(np.diff(edges))
    edges, found = np.append(edges[full], edges[-1]), np.zeros(len(full), np.uint64)
    up, down = _powers(BLOCK)
    for low, high in blocks_of(edges, BLOCK):
        start, values = edges[low:high] - edges[low], _BYTES[data[edges[low]:edges[high]]]
        if len(values) > BLOCK:  # a single piece
            values *= np.cumprod(np.append(np.uint64(1), np.full(len(values) - 1, _BASE, np.uint64)))
        else:
            values *= up[:len(values)]
        found[low:high] = np.add.reduceat(values, start) * down[start]
    hashes[full] = found
    return hashes


def rolling_hashes(data: np.ndarray, width: int | np.ndarray, start: np.ndarray | None = None) -> np.ndarray:
    """Mixed hashes of the strings of ``width`` bytes at every place, or at each ``start``."""
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[:len(data)], out=total[1:])
    if start is None:
        h = (total[width:] - total[:-width]) * down[:len(data) + 1 - width]
    else:
        h = (total[start + width] - total[start]) * down[start]
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(31))


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space, and where each text's words start (with the end)."""
    lists = pc.ascii_split_whitespace(texts)
    words, edges = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    edges = edges - edges[0]
    full = pc.greater(pc.binary_length(words), 0)
    if not pc.all(full).as_py():
        kept = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
        words, edges = words.filter(full), kept[edges]
    return words, edges


def sums_between(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The sum of the values between consecutive edges."""
    sums, full = np.zeros(len(edges) - 1, np.int64), np.diff(edges) > 0
    if full.any():
        sums[full] = np.add.reduceat(values, edges[:-1][full], dtype=np.int64)
    return sums


def owners_of(edges: np.ndarray) -> np.ndarray:
    """For each piece the number of the text that holds it."""
    return np.repeat(np.arange(len(edges) - 1), np.diff(edges))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start and length, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum()), dtype=np.int64) + np.repeat(starts - before, lengths)
