"""A filter that tells tasks which rows can have a partner in another table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.shipping import ship_with_tasks

SLOTS_PER_KEY = 16
LEAST, MOST = 1 << 15, 1 << 29  # slots; the filter reaches every task and has 64 megabytes at most


class KeyFilter:
    """Marked slots of 64-bit hashes, two for each key.

    It holds every key it was made of and about one in seventy others. Its size follows the number
    of keys; beyond 33 million keys more of the others pass, so whoever uses it must still check.
    """

    def __init__(self, hashes: DataFrame) -> None:
        """``hashes`` has one column of hashes and should be a stored table, since it is read twice."""
        self.slots = min(max(LEAST, 1 << (SLOTS_PER_KEY * hashes.count()).bit_length()), MOST)
        key, mask = F.col(hashes.columns[0]), F.lit(self.slots - 1).cast("bigint")
        both = F.array(key.bitwiseAND(mask), F.shiftrightunsigned(key, 32).bitwiseAND(mask))
        slot = F.col("slot") + 1  # the bitmap functions count from 1
        marked = (
            hashes.where(key.isNotNull()).select(F.explode(both).alias("slot"))
            .groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        )
        self.bits = np.zeros(self.slots // 8, dtype=np.uint8)
        # Fetched in one job: an iterator would run one for each shuffle partition, most of them empty.
        for r in marked.collect():
            part = np.frombuffer(r["bits"], dtype=np.uint8)
            self.bits[(r["part"] - 1) * len(part) :][: len(part)] = part

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be that of a key."""
        hashes = hashes.view(np.uint64)
        found = np.ones(len(hashes), dtype=bool)
        for bits in (hashes, hashes >> np.uint64(32)):
            slot = (bits & np.uint64(self.slots - 1)).astype(np.int64)
            found &= (self.bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 != 0
        return found


ship_with_tasks(__name__)
