"""NumPy helpers for ragged arrays and conversion to and from Arrow. Everything here runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and each row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def find_runs(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a boolean mask of run starts."""
    run_starts = np.flatnonzero(is_start)
    return run_starts, np.diff(run_starts, append=len(is_start))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices, each with a total weight of at most ``limit``, excluding its last item."""
    starts, lengths = find_runs(
        mark_run_starts(lengths_to_offsets(weights)[:-1] // limit)
    )
    return (
        slice(start, start + length)
        for start, length in zip(starts, lengths, strict=True)
    )


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each group. Input must be sorted by group and start."""
    max_stops = np.maximum.accumulate((groups << 32) + stops)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = ((groups << 32) + starts)[1:] > max_stops[:-1]
    run_starts, run_lengths = find_runs(is_start)
    return (
        groups[run_starts],
        starts[run_starts],
        max_stops[run_starts + run_lengths - 1] - (groups[run_starts] << 32),
    )


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def span_list_array(
    row_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray, row_count: int
) -> pa.ListArray:
    """Build an ``array<struct<start: long, stop: long>>`` column from spans sorted by row."""
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int64), stops.astype(np.int64)], ["start", "stop"]
    )
    return list_array(spans, np.bincount(row_indices, minlength=row_count))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from a byte buffer and value offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def rebatch(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes``, preserving order."""
    pending, pending_bytes = [], 0
    for batch in batches:
        rows_per_slice = max(
            1, batch.num_rows * target_bytes // max(1, 8 * batch.nbytes)
        )
        for offset in range(0, batch.num_rows, rows_per_slice):
            pending.append(batch.slice(offset, rows_per_slice))
            pending_bytes += pending[-1].nbytes
            if pending_bytes >= target_bytes:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)
