"""NumPy helpers for vectorized batch processing within a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def find_in_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    positions = np.searchsorted(sorted_values, targets)
    return np.where(
        sorted_values.take(positions, mode="clip") == targets, positions, -1
    )


def bounded_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Split rows into slices with a total weight of at most ``max_weight``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective avalanche mixing function to unsigned 64-bit integers."""
    # The shifts and multipliers of the SplitMix64 finaliser.
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_rows(
        cls, values: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> "Ragged":
        """Build an array of ``num_rows`` rows from values and their row indices, which must be in ascending order."""
        return cls(
            values, lengths_to_offsets(np.bincount(row_indices, minlength=num_rows))
        )

    @classmethod
    def from_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from a numeric Arrow list column without nulls."""
        lists = _combine_chunks(lists)
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        )

    @classmethod
    def from_bytes(
        cls, strings: pa.Array | pa.ChunkedArray, dtype: str = "u1"
    ) -> "Ragged":
        """Interpret the bytes of an Arrow string or binary column as ``dtype``. Nulls become empty rows."""
        strings = _combine_chunks(strings).cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, row_indices: np.ndarray | slice) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[:-1][row_indices]
        lengths = self.offsets[1:][row_indices] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Empty rows sum to zero."""
        sums = np.zeros(len(self), np.result_type(self.values, np.int64))
        is_nonempty = self.lengths > 0
        sums[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty], dtype=sums.dtype
        )
        return sums

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list column."""
        return list_column(self.offsets, self.values)

    def to_bytes(self) -> pa.Array:
        """Convert the rows to an Arrow binary column of packed values."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def list_column(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list column by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def single_row_list_column(values: np.ndarray | pa.Array) -> pa.Array:
    """Wrap ``values`` in a single-row Arrow list column."""
    return list_column(np.array([0, len(values)]), values)


def struct_column(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct column from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
