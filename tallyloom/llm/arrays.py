"""Vectorised NumPy and Arrow helpers for processing a batch of texts as flat arrays within a task."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The 64-bit golden ratio constant. It is odd, so it is invertible modulo 2**64.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
SPACE = ord(" ")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def counts_to_offsets(counts: Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - counts_to_offsets(counts)[run_ids]


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def split_by_size(sizes: Sequence[int], limit: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into index ranges whose total size exceeds ``limit`` by at most their last item."""
    return pairwise(run_offsets(counts_to_offsets(sizes)[:-1] // limit).tolist())


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds the bytes of one run of ``values``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and each value's offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty strings, and invalid UTF-8 is replaced with U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and each text's offsets."""
    return np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.uint32
    ), counts_to_offsets([len(text) for text in texts])


def map_characters(
    code_points: np.ndarray, convert: Callable[[str], int], dtype=np.uint32
) -> np.ndarray:
    """Apply ``convert`` to every code point, calling it only once per distinct character."""
    distinct_code_points = np.flatnonzero(np.bincount(code_points, minlength=1))
    lookup_table = np.zeros(distinct_code_points.max(initial=0) + 1, dtype)
    lookup_table[distinct_code_points] = [
        convert(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup_table.take(code_points)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    byte_masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

    def hash_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(uint64_view[positions] & byte_masks[np.minimum(n_remaining, 8)])
            + n_remaining.astype(np.uint64)
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    run_ids, chunk_indices = expand_runs((lengths[long_spans] - 1) // 8)
    span_ids = long_spans[run_ids]
    chunk_offsets = 8 * (chunk_indices + 1)
    np.add.at(
        hashes,
        span_ids,
        hash_chunks(
            starts[span_ids] + chunk_offsets, lengths[span_ids] - chunk_offsets
        ),
    )
    return hashes


def rabin_karp(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = GOLDEN_GAMMA
) -> np.ndarray:
    """Compute the polynomial hash modulo 2**64 of each non-empty window, in O(1) per window using prefix sums."""
    powers = np.cumprod(np.full(len(values), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(values), pow(base, -1, 1 << 64), np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * inverse_powers, out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * powers[ends - 1]


class WordSpans(NamedTuple):
    """The words in a batch of texts, as spans of ``data``. ``offsets[i]`` is the index of text ``i``'s first word."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace. Each text in the returned ``data`` is followed by one space."""
    data, offsets = flatten_bytes(texts)
    data = np.insert(data, offsets[1:], SPACE)
    offsets = offsets + np.arange(len(offsets))
    starts, ends = find_true_runs((data != SPACE) & ((data < 0x09) | (data > 0x0D)))
    return WordSpans(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def value_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string, or the element count of each list."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()
