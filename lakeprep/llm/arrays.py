"""Helpers for ragged arrays within a task, represented as flat values plus row offsets.

Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and ``offsets`` starts at zero.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Use a plain alias, because one defined by a type statement would not be pickled with the task.
Batches = Iterator[pa.RecordBatch]

# Processing a slice takes roughly a dozen times its size in memory.
BYTES_PER_SLICE = 1 << 20


def lengths_to_offsets(lengths: np.ndarray | pa.Array | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range ``i`` has ``lengths[i]`` values from ``starts[i]``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + step * np.arange(
        offsets[-1]
    )


def row_sums(values: np.ndarray | pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row."""
    return np.diff(lengths_to_offsets(values)[offsets])


def row_histograms(bins: np.ndarray, offsets: np.ndarray, n_bins: int) -> np.ndarray:
    """Count the occurrences of each bin index in ``range(n_bins)`` per row."""
    counts = np.bincount(
        offsets_to_row_indices(offsets) * n_bins + bins,
        minlength=(len(offsets) - 1) * n_bins,
    )
    return counts.reshape(-1, n_bins)


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the size of each list; nulls have length zero."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def chunk_by_size(lengths: np.ndarray | pa.Array, chunk_size: int) -> Iterator[slice]:
    """Return slices of consecutive rows whose lengths sum to roughly ``chunk_size``."""
    chunk_ids = lengths_to_offsets(lengths)[:-1] // chunk_size
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(lengths)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def iter_slices(
    values: pa.Array, chunk_size: int = BYTES_PER_SLICE
) -> Iterator[pa.Array]:
    """Split strings or lists on row boundaries into about ``chunk_size`` bytes or elements each."""
    return (
        values[row_slice]
        for row_slice in chunk_by_size(get_lengths(values), chunk_size)
    )


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary array with no nulls."""
    _, raw_offsets, data = values.buffers()
    is_large = values.type in (pa.large_binary(), pa.large_string())
    raw_offsets = np.frombuffer(raw_offsets, np.int64 if is_large else np.int32)
    offsets = raw_offsets[values.offset : values.offset + len(values) + 1].astype(
        np.int64
    )
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and their row offsets."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    return (
        tokens.filter(is_word),
        lengths_to_offsets(is_word)[lengths_to_offsets(token_lists.value_lengths())],
    )


def encode_characters(
    texts: pa.Array, encode_fn: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return character codes and row offsets, calling ``encode_fn`` once per distinct character."""
    code_points = np.frombuffer(
        flatten_bytes(texts)[0].decode().encode("utf-32-le"), np.int32
    )
    counts = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), np.uint32)
    lookup[distinct_code_points] = [
        encode_fn(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup.take(code_points), lengths_to_offsets(pc.utf8_length(texts))
