"""A bitmap of fixed size that tells which keys are worth shuffling."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One bit per slot: 1 MB to broadcast, however many keys there are.
SLOTS = 1 << 23


class KeyFilter:
    """Says of a key "perhaps there" or "surely not".

    A fuller bitmap lets more other keys through, which costs time but never
    changes a result: an exact join always follows.
    """

    def __init__(self, bits: bytes):
        self.bits = np.frombuffer(bits, np.uint64)

    @classmethod
    def of(cls, keys: DataFrame, column: str, slots: int = SLOTS) -> bytes:
        """The bitmap of a long column; at most ``slots / 64`` numbers reach the driver."""
        words = (
            keys.select((F.col(column).bitwiseAND(F.lit(slots - 1))).alias("slot"))
            .groupBy(F.expr("slot DIV 64").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, CAST(slot % 64 AS INT)))").alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros(slots // 64, np.int64)
        bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
        return bitmap.tobytes()

    def __contains__(self, key: int) -> bool:
        slot = key & (len(self.bits) * 64 - 1)
        return bool(int(self.bits[slot >> 6]) >> (slot & 63) & 1)

    def has(self, keys: np.ndarray) -> np.ndarray:
        """The same for an array of signed keys."""
        slots = keys & (len(self.bits) * 64 - 1)
        return (self.bits[slots >> 6] >> (slots & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
