"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from riskvane.models.arrays import iter_equal_runs


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_by_size(
    rows: pa.Array | pa.RecordBatch, sizes: pa.Array, target_size: int
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield slices whose row sizes total about `target_size`. A row is never split, however large."""
    for start, end in iter_equal_runs(
        np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // target_size
    ):
        yield rows.slice(start, end - start)


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + count - 1` into one array."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio
    mixed ^= mixed >> np.uint64(29)
    return mixed


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` values by repeatedly doubling the window."""
    hashes = mix_bits(values.astype(np.uint64))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix_bits(hashes[:-step] * np.uint64(3) + hashes[step:])
        current_width += step
    return hashes
