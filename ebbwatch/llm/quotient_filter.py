"""A counting quotient filter: a compact multiset of fingerprints that supports lossless merging.

A fingerprint's high bits (the quotient) select its home slot; only the low bits (the remainder)
are stored. Remainders with the same quotient form a sorted run, which starts at the home slot or
right after the previous run. Two bits per slot, `occupied` and `run_end`, map each run to its
quotient, so the fingerprints can be read back in order. A third marks slots that have a counter.
"""

import io
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from ebbwatch.llm.arrays import concat_ranges, run_starts

_MAX_LOAD = 0.95


@dataclass(frozen=True)
class QuotientFilter:
    """An immutable filter over non-negative fingerprints of at most 63 bits."""

    remainder_bits: int
    occupied: np.ndarray
    run_end: np.ndarray
    counted: np.ndarray
    remainders: np.ndarray
    counters: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> "QuotientFilter":
        """Build the smallest filter for fingerprints of width `bits`, summing duplicate counts."""
        order = np.argsort(fingerprints, kind="stable")
        starts = run_starts(fingerprints[order])
        fingerprints = fingerprints[order[starts]]
        counts = np.add.reduceat(counts[order], starts)

        quotient_bits = min(bits, int(len(fingerprints) / _MAX_LOAD).bit_length())
        remainder_bits = bits - quotient_bits
        quotients = fingerprints >> remainder_bits
        rank = np.arange(len(fingerprints))
        slots = rank + np.maximum.accumulate(quotients - rank)

        n_slots = max(1 << quotient_bits, slots.max(initial=0) + 1)
        occupied, run_end, counted = np.zeros((3, n_slots), bool)
        remainders = np.zeros(n_slots, np.int64)
        occupied[quotients] = True
        run_end[slots[np.diff(quotients, append=-1) != 0]] = True
        counted[slots[counts > 1]] = True
        remainders[slots] = fingerprints - (quotients << remainder_bits)
        return cls(
            remainder_bits, occupied, run_end, counted, remainders, counts[counts > 1]
        )

    @classmethod
    def merge(cls, filters: Iterable["QuotientFilter"], bits: int) -> "QuotientFilter":
        """Merge filters of any size, summing counts. A stable sort combines their sorted items."""
        fingerprints, counts = zip(*(qf.items() for qf in filters))
        return cls.of(np.concatenate(fingerprints), np.concatenate(counts), bits)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_end) + 1
        starts = np.maximum(quotients, np.append(0, ends)[:-1])
        slots = concat_ranges(starts, ends - starts)
        counts = np.ones(len(slots), np.int64)
        counts[self.counted[slots]] = self.counters
        high_bits = np.repeat(quotients, ends - starts) << self.remainder_bits
        return high_bits | self.remainders[slots], counts

    def to_bytes(self) -> bytes:
        """Serialize the filter with three flag bits per slot and the fewest bytes per remainder."""
        header = np.array([self.remainder_bits, len(self.remainders)], "<i8")
        flags = np.packbits([self.occupied, self.run_end, self.counted])
        slots = self.remainders.astype("<i8").view(np.uint8).reshape(-1, 8)
        remainders = slots[:, : _n_bytes(self.remainder_bits)]
        counters = self.counters.astype("<i8")
        return b"".join(
            part.tobytes() for part in (header, flags, remainders, counters)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "QuotientFilter":
        """Deserialize a filter written by `to_bytes`."""
        read = io.BytesIO(data).read
        remainder_bits, n_slots = np.frombuffer(read(16), "<i8").tolist()
        flags = np.unpackbits(np.frombuffer(read(_n_bytes(3 * n_slots)), np.uint8))
        flags = flags[: 3 * n_slots].astype(bool).reshape(3, n_slots)
        slots = np.zeros((n_slots, 8), np.uint8)
        width = _n_bytes(remainder_bits)
        slots[:, :width] = np.frombuffer(read(n_slots * width), np.uint8).reshape(
            n_slots, width
        )
        return cls(
            remainder_bits,
            *flags,
            slots.view("<i8").ravel(),
            np.frombuffer(read(), "<i8")
        )


def _n_bytes(n_bits: int) -> int:
    return (n_bits + 7) // 8
