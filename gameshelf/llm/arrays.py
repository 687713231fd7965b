"""NumPy helpers for vectorised processing of text batches within a task.

Ragged arrays are stored as one flat array plus ``offsets``: row ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 18
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ROW_BYTES = 512
_REUSED_BYTES = 24 << 20


def make_text_udf(
    batch_func: Callable[..., pa.Array | list], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF whose first argument is a non-null text column.

    ``batch_func`` receives about ``SLICE_BYTES`` of complete texts per call, so its memory use scales with the
    longest text rather than with the batch or partition size.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for row_slice in slice_by_bytes(columns[0]):
            result = batch_func(*(column[row_slice] for column in columns))
            results.append(
                pa.array(result, arrow_type)
                if isinstance(result, list)
                else result.cast(arrow_type)
            )
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_slices, return_type)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split texts into slices of about ``target_bytes`` each, with a bounded row count even for very short texts."""
    # Once a large block has been freed, glibc reuses memory for temporary arrays instead of calling mmap again.
    np.empty(_REUSED_BYTES, np.uint8)
    return slices(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES, target_bytes
    )


def slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into consecutive slices that exceed ``target_size`` by less than one row."""
    starts = np.flatnonzero(
        key_change_mask(counts_to_offsets(sizes)[:-1] // target_size)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, along with their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | dict[str, np.ndarray]
) -> pa.Array:
    """Build an Arrow list array of scalars, or of structs if ``values`` is a dict of fields."""
    if isinstance(values, dict):
        values = pa.StructArray.from_arrays(list(values.values()), list(values))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand row lengths into each element's row index and its position within the row."""
    offsets = counts_to_offsets(counts)
    row_indices = np.cumsum(np.bincount(offsets[1:], minlength=1)[:-1])
    return row_indices, np.arange(offsets[-1]) - offsets[row_indices]


def key_change_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any key differs from its previous value."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return changed


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true elements. Runs never cross row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def find_sorted_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each uint64 value in ``sorted_keys``, or ``len(sorted_keys)`` if it is missing."""
    # Most values are missing, so prefilter on 16-bit hashes to skip their binary search.
    occupied = np.zeros(1 << 16, bool)
    occupied[sorted_keys * HASH_MULTIPLIER >> 48] = True
    candidates = np.flatnonzero(
        occupied[(values * HASH_MULTIPLIER >> 48).view(np.int64)]
    )
    positions = np.minimum(
        np.searchsorted(sorted_keys, values[candidates]), len(sorted_keys) - 1
    )
    indices = np.full(len(values), len(sorted_keys))
    indices[candidates] = np.where(
        sorted_keys[positions] == values[candidates], positions, len(sorted_keys)
    )
    return indices


def build_byte_table(classes: dict[int, bytes], default: int = 0) -> np.ndarray:
    """Build a lookup table that maps each byte to its class."""
    table = np.full(256, default, np.uint8)
    for class_id, members in classes.items():
        table[list(members)] = class_id
    return table


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def read_uint64_be(data: np.ndarray, positions: np.ndarray | slice) -> np.ndarray:
    """Read a big-endian uint64 at each position, preserving bytewise sort order. The data is zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))[positions].astype(
        np.uint64
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
    span_idx, chunk_idx = expand_counts((ends - starts + 7) // 8)
    positions = starts[span_idx] + 8 * chunk_idx
    excess_bytes = np.maximum(positions + 8 - ends[span_idx], 0)
    values = read_uint64_be(data, positions) >> (8 * excess_bytes).astype(np.uint64)
    values += (8 * chunk_idx + excess_bytes + 1).astype(np.uint64) * HASH_MULTIPLIER
    return np.add.reduceat(mix64(values), np.flatnonzero(chunk_idx == 0))
