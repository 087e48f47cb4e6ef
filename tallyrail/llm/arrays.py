"""Task-side helpers for ragged arrays, stored as flat values plus segment ``offsets``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def positions_in_segments(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def sums_by_segment(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and their offsets. ``texts`` must have no nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, binary.offset + len(binary) + 1)[
        binary.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(
    data: np.ndarray | bytes, offsets: np.ndarray, arrow_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow string or binary array from a byte buffer and its segment offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack numeric segments into a binary column. Spark copies binary in bulk, but arrays per element."""
    data = np.ascontiguousarray(values).view(np.uint8)
    return to_string_array(data, offsets * values.itemsize, pa.binary())


def unpack_segments(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column built by ``pack_segments`` into flat values and row offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.cast(pa.large_binary()).combine_chunks()
    data, offsets = to_byte_buffer(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding each slice's last row, is below ``limit``."""
    offsets = run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, offsets[:-1], offsets[1:])
