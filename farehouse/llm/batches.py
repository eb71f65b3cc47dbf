"""Utilities for processing Spark's Arrow batches with NumPy in slices of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20
_SCATTER_ADD_BATCH_ROWS = 1 << 11


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``n`` is ``values[offsets[n]:offsets[n + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def rows(self, row_range: range) -> RaggedArray:
        """Return a contiguous range of rows."""
        offsets = self.offsets[row_range.start : row_range.stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def where(self, keep: np.ndarray) -> RaggedArray:
        """Filter the values in each row by the boolean mask ``keep``."""
        indices = np.flatnonzero(keep)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def mapped(self, lookup_table: np.ndarray) -> RaggedArray:
        """Map each value through ``lookup_table``, preserving row boundaries."""
        return RaggedArray(lookup_table[self.values], self.offsets)

    def sums(self) -> np.ndarray:
        """Return the sum of each row."""
        return np.bincount(self.owners(), self.values, len(self.offsets) - 1)

    def distinct(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return RaggedArray(values, self.offsets).where(is_first[:-1])

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), pa.array(self.values)
        )

    def to_binary(self) -> pa.BinaryArray:
        """Return an Arrow binary array holding the raw bytes of each row."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def scatter_add_rows(sums: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add ``rows`` in place to the contiguous matrix ``sums`` at ``indices``, which may repeat."""
    width = sums.shape[1]
    # ``add.at`` is fast only in one dimension and with NumPy's own dtype, not an unpickled copy.
    flat_sums = sums.reshape(-1)
    rows = np.asarray(rows, sums.dtype).view(sums.dtype)
    column_indices = np.tile(np.arange(width), _SCATTER_ADD_BATCH_ROWS)
    for start in range(0, len(rows), _SCATTER_ADD_BATCH_ROWS):
        row_slice = slice(start, start + _SCATTER_ADD_BATCH_ROWS)
        flat_indices = np.repeat(indices[row_slice].astype(np.intp) * width, width)
        flat_indices += column_indices[: len(flat_indices)]
        np.add.at(flat_sums, flat_indices, rows[row_slice].ravel())


def ragged_from_lists(lists: pa.ListArray) -> RaggedArray:
    """Convert an Arrow list array to a ragged array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return RaggedArray(
        lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
    )


def ragged_from_binary(array: pa.Array, dtype: type = np.uint8) -> RaggedArray:
    """Return a zero-copy ``dtype`` view of a string or binary array, which must have no nulls."""
    if not len(array):
        return RaggedArray(np.zeros(0, dtype), np.zeros(1, np.int64))
    array = array.cast(pa.binary())
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(array) + 1, 4 * array.offset
    ).astype(np.int64)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return RaggedArray(values, (offsets - offsets[0]) // values.itemsize)


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices that exceed ``limit`` by at most their last row's size."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_by_bytes(array: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Apply ``slice_by_size`` to a string or binary array's byte lengths, or to integer sizes."""
    sizes = array if pa.types.is_integer(array.type) else pc.binary_length(array)
    return slice_by_size(sizes.to_numpy(), limit)


def sliced(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``limit`` bytes in ``column``."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in slice_by_bytes(batch[column], limit)
        )
    _release_memory()


def _release_memory() -> None:
    """Release unused memory from the Arrow memory pools.

    Python workers outlive their tasks and would otherwise hold their peak memory through stages
    that run no Python.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of rows with equal numeric keys."""
    is_first = np.arange(batch.num_rows) == 0
    for key in keys:
        values = batch[key].to_numpy()
        is_first[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_first)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no key group spans batches. Groups must be of bounded size."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = int(find_group_starts(combined, keys)[-1])
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    result_ddl: str,
    keep: Sequence[str] = (),
    sized_by: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to size-bounded Arrow slices of ``df``.

    Args:
        func: returns one NumPy array, Arrow array or list per column in ``result_ddl``.
        keep: input columns to prepend. Requires ``func`` to return one row per input row.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]
    output_names = [*keep, *result_schema.names]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, sized_by, limit):
            result_columns = [
                (
                    column.cast(dtype)
                    if isinstance(column, pa.Array)
                    else pa.array(column, dtype)
                )
                for column, dtype in zip(func(batch), arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*(batch[name] for name in keep), *result_columns], output_names
            )

    return df.mapInArrow(
        process_partition,
        StructType([*(df.schema[name] for name in keep), *result_schema]),
    )


def score_slices(texts: Column, func: Callable[[pa.Array], np.ndarray]) -> Column:
    """Score each text by applying ``func`` to size-bounded slices of the column."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                np.concatenate(
                    [func(batch[row_slice]) for row_slice in slice_by_bytes(batch)]
                )
            )
        _release_memory()

    return score(texts)
