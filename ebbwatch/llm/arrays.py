"""NumPy array utilities shared by several kernels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored as a flat array of values with row offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split `values` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow column of numeric lists without nulls."""
        lists = lists.combine_chunks()
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @classmethod
    def of_texts(cls, texts: pa.Array, lead: bytes = b"") -> "Ragged":
        """Build a row of UTF-8 bytes per text, prefixed with `lead`. Nulls are treated as empty."""
        rows = [
            lead + (text or b"") for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return cls.of_lengths(
            np.frombuffer(b"".join(rows), np.uint8), [len(row) for row in rows]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def row_numbers(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return per-row sums of `values`, which must be aligned with `self.values`."""
        is_nonempty = self.lengths > 0
        totals = np.zeros(len(self), np.result_type(values, np.int64))
        totals[is_nonempty] = np.add.reduceat(
            values, self.offsets[:-1][is_nonempty], dtype=totals.dtype
        )
        return totals

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def distinct_per_row(
    row_indices: np.ndarray, values: np.ndarray, n_rows: int
) -> Ragged:
    """Return each row's distinct values in ascending order. Values must fit in 32 bits."""
    pairs = np.sort(row_indices << 32 | values)
    pairs = pairs[run_starts(pairs)]
    return Ragged(
        pairs & 0xFFFFFFFF, np.searchsorted(pairs, np.arange(n_rows + 1) << 32)
    )


def search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up `targets` in a non-empty sorted array, returning clamped indices and a match mask."""
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets


def byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the big-endian 64-bit word at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))
