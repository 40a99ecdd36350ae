"""Helpers for joining derived tables back to their source documents."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, shiftright, struct, xxhash64

FILTER_BITS = 1 << 27


def row_key(*columns: str | Column) -> Column:
    """Build a join key from `doc_id` and a hash of `columns`, so that null and duplicate ids are safe to join on.

    Only rows that match on all of these share a key, and therefore a result.
    """
    return struct(col("doc_id").alias("doc_id"), xxhash64(*columns).alias("hash"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to a temporary column name until it collides with no column of `rows`, ignoring case."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


@dataclass(frozen=True)
class HashFilter:
    """A fixed-size, single-hash Bloom filter stored as a broadcast bitmap.

    It lets a scan skip most rows that a join would drop, and takes 16 MB regardless of the number of hashes.
    It has no false negatives but allows false positives, so the exact join is still required.
    """

    bitmap: Broadcast

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> "HashFilter":
        slots = rows.select(col(column).bitwiseAND(FILTER_BITS - 1).alias("slot"))
        words = slots.groupBy(shiftright("slot", 6)).agg(
            bit_or(expr("shiftleft(1L, int(slot % 64))"))
        )
        word_indices, bits = words.toArrow().columns
        bitmap = np.zeros(FILTER_BITS // 64, np.int64)
        bitmap[word_indices.to_numpy()] = bits.to_numpy()
        return cls(rows.sparkSession.sparkContext.broadcast(bitmap))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes & (FILTER_BITS - 1)
        return self.bitmap.value[slots >> 6] >> (slots & 63) & 1 == 1
