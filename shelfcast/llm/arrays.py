"""Ragged arrays stored as flat values plus offsets: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of contiguous segments with the given lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    offsets = offsets_from_lengths(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments. The last offset must equal ``len(values)``."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[:-1] < offsets[1:]
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    changes = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return changes[::2], changes[1::2]


def shifted(values: np.ndarray, shift: int) -> np.ndarray:
    """Shift values right by ``shift`` positions, or left if negative, padding with zeros."""
    result = np.zeros_like(values)
    if shift > 0:
        result[shift:] = values[:-shift]
    else:
        result[:shift] = values[-shift:]
    return result


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of an Arrow string or binary array."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert segments to an Arrow binary array that shares memory with ``values``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64, copy=False)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert segments to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and each element's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def find_indices(values: pa.Array, lookup: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Map distinct ``values`` to their indices in the much larger ``lookup``, or -1. Only ``values`` is hashed."""
    matches = pc.index_in(lookup, values.cast(lookup.type)).fill_null(-1).to_numpy()
    indices = np.full(len(values), -1)
    matched = np.flatnonzero(matches >= 0)
    indices[matches[matched]] = matched
    return indices


def segment_value_counts(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's sorted distinct values, their counts and their offsets. Values must fit in 32 bits."""
    pairs, counts = np.unique(segment_ids(offsets) << 32 | values, return_counts=True)
    return (
        pairs & 0xFFFFFFFF,
        counts,
        np.searchsorted(pairs, np.arange(len(offsets)) << 32),
    )
