"""Skew-aware joins and writes for data in which one key holds a large share of the rows.

Spark's built-in skew handling is not enough here. It does not apply to a bucketed table or a freshly
aggregated join side, and it measures compressed bytes, which understates heavily duplicated data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

N_SLOTS = 65_536
MIN_ROWS_PER_PIECE = 100_000

ROWS_PER_BUCKET = 4_000_000
MIN_BUCKETS, MAX_BUCKETS = 8, N_SLOTS
HOT_KEY_ROWS = ROWS_PER_BUCKET // 4
MAX_BROADCAST_KEYS = 250_000

# A slot needs at least four times the average row count to be skewed, so uniform data has no skewed slots.
_MAX_SHARES = N_SLOTS // 4
_STREAMS_PER_FOLDER = 8
_COPIES_AT_ONCE = 4096
_FILTER_WORDS = 1 << 19


def choose_bucket_count(n_rows: int) -> int:
    """Return a power-of-two bucket count, so that it changes only when a growing table doubles in size."""
    required_buckets = -(-n_rows // ROWS_PER_BUCKET)
    return min(MAX_BUCKETS, max(MIN_BUCKETS, 1 << (required_buckets - 1).bit_length()))


@dataclass(frozen=True)
class KeyCensus:
    """Key distribution statistics: the total row count and the row counts of the large hash slots.

    Counting by hash slot instead of by key bounds both the shuffle and the result by `N_SLOTS`.
    """

    on: tuple[str, ...]
    n_rows: int
    crowded_slots: Mapping[int, int]
    min_rows_per_piece: int

    @classmethod
    def of(
        cls,
        *dfs: DataFrame,
        on: Sequence[str],
        min_rows_per_piece: int = MIN_ROWS_PER_PIECE,
    ) -> "KeyCensus":
        """Compute statistics in one scan of the key columns. `dfs` should be materialized or cheap to compute."""
        keys_df = reduce(DataFrame.union, (df.select(*on) for df in dfs))
        return cls._of_slots(
            keys_df.groupBy(_hash_slot(on).alias("slot")).count(),
            on,
            min_rows_per_piece,
        )

    @classmethod
    def of_counts(
        cls,
        key_counts_df: DataFrame,
        on: Sequence[str],
        count: str,
        min_rows_per_piece: int = MIN_ROWS_PER_PIECE,
    ) -> "KeyCensus":
        """Compute statistics from a pre-aggregated per-key `count` column, without rescanning the source rows."""
        slot_counts_df = key_counts_df.groupBy(_hash_slot(on).alias("slot")).agg(
            F.sum(count).alias("count")
        )
        return cls._of_slots(slot_counts_df, on, min_rows_per_piece)

    @classmethod
    def even(cls, on: Sequence[str]) -> "KeyCensus":
        """Return placeholder statistics for data that is known to have no hot key."""
        return cls(tuple(on), 0, {}, MIN_ROWS_PER_PIECE)

    def sized(self, n_rows: int) -> "KeyCensus":
        """Return a copy whose total row count is at least `n_rows`."""
        return replace(self, n_rows=max(self.n_rows, n_rows))

    @classmethod
    def _of_slots(
        cls, slot_counts_df: DataFrame, on: Sequence[str], min_rows_per_piece: int
    ) -> "KeyCensus":
        large_slot = when(col("count") > min_rows_per_piece, struct("slot", "count"))
        n_rows, large_slots = slot_counts_df.agg(
            F.sum("count"), collect_list(large_slot)
        ).first()
        return cls(tuple(on), n_rows or 0, dict(large_slots), min_rows_per_piece)

    @property
    def n_buckets(self) -> int:
        return choose_bucket_count(self.n_rows)

    @property
    def fits_buckets(self) -> bool:
        """Return True if no key is large enough to skew its bucket."""
        return not self.pieces(2 * self.n_buckets)

    def pieces(self, n_partitions: int = N_SLOTS) -> dict[int, int]:
        """Return the split count for each slot with more than 1/`n_partitions` of the rows, largest first."""
        split_size = max(
            self.min_rows_per_piece, self.n_rows // min(n_partitions, _MAX_SHARES)
        )
        slots_by_size = sorted(self.crowded_slots.items(), key=lambda item: -item[1])
        return {
            slot: -(-size // split_size)
            for slot, size in slots_by_size
            if size > split_size
        }

    def per_slot(self, slot_values: Mapping[int, int]) -> Column:
        """Map each row's hash slot to its value in `slot_values`, or to null if it has none."""
        slot = _hash_slot(self.on)
        entries = ", ".join(
            f"{slot_id}, {value}" for slot_id, value in slot_values.items()
        )
        # The `isin` check takes constant time, so only rows in the listed slots pay for the linear map lookup.
        return when(slot.isin(list(slot_values)), expr(f"map({entries})")[slot])


def hot_keys(key: Column, n_rows: Column) -> Column:
    """Collect keys with over `HOT_KEY_ROWS` rows, as structs to retain a null key. There are few per bucket."""
    return collect_set(when(n_rows > HOT_KEY_ROWS, struct(key.alias("key"))))


def can_broadcast(n_keys: int) -> bool:
    """Return True if `n_keys` keys are few enough to broadcast.

    Spark estimates from file size, but sorted keys take about 100 times more space in memory than on disk.
    """
    return n_keys <= MAX_BROADCAST_KEYS


def replicate_rows(rows: DataFrame, count: str, spread: bool = False) -> DataFrame:
    """Repeat each row `count` times, possibly zero. With `spread`, distribute a row's copies across tasks."""
    n_copies = col(count)
    batch_start = col("_batch")
    batches_df = rows.filter(n_copies > 0).withColumn(
        "_batch", explode(sequence(lit(1), n_copies, lit(_COPIES_AT_ONCE)))
    )
    batches_df = batches_df.repartition(*batches_df.columns) if spread else batches_df
    copy_index = explode(
        sequence(batch_start, least(batch_start + _COPIES_AT_ONCE - 1, n_copies))
    )
    return batches_df.withColumn("_copy", copy_index).drop(count, "_batch", "_copy")


def balanced_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    census: KeyCensus | None = None,
) -> DataFrame:
    """Join `rows`, which may have hot keys, to a `lookup` that has few rows per join key.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. Key statistics for `rows` are computed unless
    `census` is given. If no slot is skewed, this is a plain join that can use bucketing. Otherwise the
    rows of each skewed slot are salted and its lookup rows are replicated for each salt value, which
    grows `lookup` by about 25% at most.
    """
    census = census or KeyCensus.of(rows, on=on)
    splits_by_slot = census.pieces()
    if not splits_by_slot:
        return rows.join(lookup, list(on), how)
    n_splits = census.per_slot(splits_by_slot)
    salted_df = rows.withColumn(
        "_salt", when(n_splits.isNull(), 0).otherwise(_salt(rows, n_splits))
    )
    replicated_df = lookup.withColumn(
        "_salt", explode(sequence(lit(0), coalesce(n_splits - 1, lit(0))))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def apply_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop most `rows` whose key is not in `keys_df`, without shuffling them. Matching rows are always kept.

    The keys are broadcast as a Bloom filter of bounded size. Its false positive rate rises as it fills, so an
    exact join must follow.
    """
    # Equal numbers have the same hash only if they have the same type.
    keys_df = keys_df.select(
        *(col(field.name).try_cast(field.dataType) for field in rows.select(*on).schema)
    ).toDF(*on)
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
    word_index = expr(f"shiftright({hash_sql}, 12) & {_FILTER_WORDS - 1}")
    bitmask = expr(
        f"shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int(shiftright({hash_sql}, 6) & 63))"
    )
    bloom_filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    may_match = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(broadcast(bloom_filter_df), may_match, "left_semi")


def selective_join(
    rows: DataFrame,
    lookup: DataFrame,
    n_keys: int,
    on: Sequence[str],
    how: str,
    census: KeyCensus,
) -> DataFrame:
    """Run an `inner` or `left_semi` `balanced_join` against a materialized `lookup` of at most `n_keys` rows.

    If the lookup is too large to broadcast, `rows` are Bloom-filtered first so that few unmatched rows are shuffled.
    """
    if not can_broadcast(n_keys):
        rows = apply_bloom_filter(rows, lookup, on)
        lookup = lookup.hint("merge")
    return balanced_join(rows, lookup, on, how, census)


def repartition_for_bucketed_write(
    rows: DataFrame, n_buckets: int, census: KeyCensus
) -> DataFrame:
    """Repartition `rows` for a bucketed write, splitting each hot key across several dedicated partitions.

    Spark skips the shuffle if the rows are already partitioned into these buckets.
    """
    splits_by_slot = census.pieces(2 * n_buckets)
    if not splits_by_slot:
        return rows.repartition(n_buckets, *census.on)
    *partition_offsets, n_partitions = accumulate(
        splits_by_slot.values(), initial=n_buckets
    )
    offset = census.per_slot(dict(zip(splits_by_slot, partition_offsets)))
    bucket_id = pmod(F.hash(*census.on), lit(n_buckets))
    return rows.repartitionById(
        n_partitions,
        coalesce(offset + _salt(rows, census.per_slot(splits_by_slot)), bucket_id),
    )


def rebalance_for_partitioned_write(rows: DataFrame, key: str) -> DataFrame:
    """Rebalance `rows` for a write partitioned by `key`. Spark coalesces small partitions and splits large ones."""
    salted_df = rows.withColumn("_stream", spark_partition_id() % _STREAMS_PER_FOLDER)
    return salted_df.hint("rebalance", key, "_stream").drop("_stream")


def _hash_slot(on: Sequence[str]) -> Column:
    """Return each row's hash slot. Uses Spark's bucketing hash, so that a slot maps to exactly one bucket."""
    return pmod(F.hash(*on), lit(N_SLOTS))


def _salt(rows: DataFrame, n_splits: Column) -> Column:
    """Return a salt in the range [0, `n_splits`).

    Hashing the partition ID spreads exact duplicates and, unlike a row counter, is stable across task retries.
    """
    return pmod(xxhash64(spark_partition_id(), *rows.columns), n_splits).cast("int")
