"""NumPy and Arrow helpers for ragged arrays: variable-length segments stored contiguously."""

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each segment's start offset, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all segments."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Flag which of ``size`` positions lie in any ``[start, start + width)``. Starts must be unique."""
    deltas = np.zeros(size + 1, np.int32)
    deltas[starts] += 1
    deltas[starts + width] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def get_byte_buffers(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into a binary value, far cheaper to shuffle than one row per element."""
    values = np.ascontiguousarray(values)
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column produced by ``pack_binary`` into its values and offsets."""
    data, offsets = get_byte_buffers(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def null_unless(condition: pa.Array | pa.ChunkedArray, values: pa.Array) -> pa.Array:
    """Return ``values`` where ``condition`` is true, and null elsewhere."""
    null_mask = ~np.asarray(condition.fill_null(False))
    return (
        values.take(pa.array(np.arange(len(values)), mask=null_mask))
        if null_mask.any()
        else values
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_list_array(
    segment_ids: np.ndarray, size: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group structs into ``size`` lists by ``segment_ids``, which must be sorted ascending."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(
        structs, lengths_to_offsets(np.bincount(segment_ids, minlength=size))
    )
