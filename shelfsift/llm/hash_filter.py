"""A Bloom filter of 64-bit hashes, built with Spark and probed on executors, for sets too large to broadcast."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

# Each hash sets four bits in one 64-bit slot. The low 24 bits give four 6-bit positions; the rest select the slot.
_BIT_SHIFTS = (0, 6, 12, 18)
_SLOT_SHIFT = 24
_HASHES_PER_SLOT = 2


@dataclass(frozen=True)
class HashFilter:
    """A blocked Bloom filter with no false negatives and a false positive rate of about 0.1% at four bytes per hash."""

    slots: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame, max_bytes: int) -> "HashFilter":
        """Build a filter from a single-column DataFrame. Scans it twice and collects only the slots to the driver."""
        num_slots = max(min(hashes.count() // _HASHES_PER_SLOT, max_bytes // 8), 1)
        slot = (
            (shiftrightunsigned("hash", _SLOT_SHIFT) % num_slots)
            .cast("int")
            .alias("slot")
        )
        mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
                for shift in _BIT_SHIFTS
            )
        )
        slot_bits = (
            hashes.toDF("hash").groupBy(slot).agg(bit_or(mask).alias("bits")).toArrow()
        )
        slots = np.zeros(num_slots, np.int64)
        slots[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy()
        return cls(slots.view(np.uint64))

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the unsigned hashes that may be in the set."""
        mask = np.zeros_like(hashes)
        for shift in _BIT_SHIFTS:
            mask |= np.uint64(1) << ((hashes >> shift) & 63)
        return self.slots[(hashes >> _SLOT_SHIFT) % len(self.slots)] & mask == mask
