"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SLICE_BYTES = 2 << 20
# The odd integer nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = [
        0,
        *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
        len(values),
    ]
    return [slice(start, stop) for start, stop in pairwise(boundaries) if stop > start]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def positions_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each integer to the indices where it occurs, with keys and indices in ascending order."""
    order = np.argsort(values, kind="stable")
    return {
        int(values[order[run.start]]): order[run] for run in find_runs(values[order])
    }


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices of at most `max_size` plus one row in total size, to bound working memory.

    Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation,
    so unused memory is released after every slice.
    """
    for row_slice in find_runs(lengths_to_offsets(sizes)[:-1] // max_size):
        yield row_slice
        pa.default_memory_pool().release_unused()


def slice_texts(texts: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Apply `slice_by_size` to the byte lengths of the texts."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"], max_bytes)
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def hash_words(words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and row index of every non-empty word, in input order."""
    flat_words = words.flatten()
    encoded = flat_words.dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    non_empty = pc.binary_length(flat_words).to_numpy() > 0
    return (
        hashes[encoded.indices.to_numpy()[non_empty]],
        words.value_parent_indices().to_numpy()[non_empty],
    )


def combine_hashes(hash_arrays: Iterable[np.ndarray], seed: int) -> np.ndarray:
    """Combine hash arrays element-wise. The result depends on the order of the arrays."""
    state = np.uint64(seed)
    for hashes in hash_arrays:
        state = (state ^ hashes) * _HASH_MULTIPLIER
        state ^= state >> np.uint64(32)
    return state


def hash_ngrams(
    hashes: np.ndarray, row_indices: np.ndarray, offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's hash and row index. Word `offsets` of (0, 1) give bigrams; (0, 2) give skip-grams."""
    count = max(len(hashes) - offsets[-1], 0)
    ngram_hashes = combine_hashes(
        (hashes[i : i + count] for i in offsets), seed=sum(1 << i % 64 for i in offsets)
    )
    within_row = row_indices[:count] == row_indices[offsets[-1] :]
    return ngram_hashes[within_row], row_indices[:count][within_row]
