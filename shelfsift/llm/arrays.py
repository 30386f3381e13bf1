"""Array steps for use inside tasks. Lists of lists are flat values with ``bounds``, as in Arrow."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The running sum of ``sizes``, from 0."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each flat value, the number of its list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start`` to ``start + size``, one after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each list; 0 for an empty one."""
    totals = np.zeros(len(bounds) - 1, np.result_type(values.dtype, np.int64))
    filled = np.flatnonzero(np.diff(bounds))
    totals[filled] = np.add.reduceat(values, bounds[filled], dtype=totals.dtype)
    return totals


def runs(ordered: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal values."""
    changes = np.ones(len(ordered) + 1, bool)
    np.not_equal(ordered[1:], ordered[:-1], out=changes[1:-1])
    return np.flatnonzero(changes)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, ascending, and how often each occurs."""
    ordered = np.sort(values)
    bounds = runs(ordered)
    return ordered[bounds[:-1]], np.diff(bounds)


def find_sorted_indices(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value in an ascending array, by binary search; -1 if it is not there."""
    if not len(ordered):
        return np.full(wanted.shape, -1)
    places = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return np.where(ordered[places] == wanted, places, -1)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values, so that sums of the results collide only by chance."""
    mixed = values.view(np.uint64) * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    mixed *= _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(29)
    return mixed


def chunk_by_size(sizes: np.ndarray, size: int) -> Iterator[slice]:
    """Cut items into consecutive portions of at most ``size`` in all, plus their last item."""
    return (
        slice(start, stop)
        for start, stop in pairwise(runs(sizes_to_offsets(sizes)[:-1] // size).tolist())
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into pieces with about ``size`` bytes in ``column``."""
    for batch in batches:
        for portion in chunk_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), size
        ):
            yield batch[portion]
    release_memory()


def release_memory() -> None:
    """Hand freed buffers back to the system. A reused worker would otherwise keep the peak of every earlier task."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The bytes of each text; none for null."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def as_binary(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The pieces of ``data`` between byte bounds, without a copy."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


def as_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The lists between ``bounds``."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
