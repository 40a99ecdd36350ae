"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Implements best-fit packing (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).
Documents are hash-partitioned into shards. Within a shard, pieces are assigned longest first to the open
sequence with the tightest fit (best-fit decreasing). Sharding adds about one partially filled sequence per shard.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    struct,
    xxhash64,
)

from barflow.llm.arrays import (
    build_binary_array,
    get_values_and_offsets,
    concat_ranges,
    iter_with_memory_release,
)
from barflow.llm.tokenizing import SharedTokenizer

DOCUMENTS_PER_SHARD = 32_768
_SEQUENCE_BITS = 32
_PIECES_PER_BATCH = 1000
_PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids binary, shard long"
)


class BestFitPacker:
    """A best-fit bin packer that indexes open sequences by remaining capacity in a max segment tree."""

    def __init__(self, capacity: int):
        self.capacity, self.n_sequences = capacity, 0
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence, or a new one if none fits. Return the sequence and offset."""
        if self._most_room[1] < length:
            sequence = self.n_sequences
            remaining = self.capacity
            self.n_sequences += 1
        else:
            node = 1
            while node < self._first_leaf:
                node = 2 * node + (self._most_room[2 * node] < length)
            remaining = node - self._first_leaf
            sequence = self._with_room[remaining].pop()
            self._refresh(remaining)
        if remaining > length:
            self._with_room[remaining - length].append(sequence)
            self._refresh(remaining - length)
        return sequence, self.capacity - remaining

    def _refresh(self, remaining: int) -> None:
        tree = self._most_room
        node = self._first_leaf + remaining
        max_remaining = remaining if self._with_room[remaining] else 0
        while node and tree[node] != max_remaining:
            tree[node] = max_remaining
            max_remaining = max(max_remaining, tree[node ^ 1])
            node = node // 2


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and assign the resulting pieces to sequences of `capacity` tokens.

    Only documents longer than `capacity` are split: the first piece holds the remainder and the others are full.
    Returns `doc_id`, `piece` (0-based), `start` (token offset within the document), `length`, `ids` (little-endian
    unsigned 32-bit integers), `sequence_id` and `offset` (contiguous from 0 within the sequence).

    A null or empty text produces only `end_id`. Every row is packed, including duplicates and rows with a null
    id. Ties in length are broken by ascending `doc_id`. Empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer = SharedTokenizer.load(documents.sparkSession, tokenizer_path, end_id)
    id_type = tokenizer.id_type
    n_shards = max(1, -(-documents.count() // documents_per_shard))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in tokenizer.encode(batches):
            n_pieces = -(-np.diff(offsets) // capacity)
            row_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            piece_offsets = np.append(
                0, offsets[row_idx + 1] - (n_pieces[row_idx] - 1 - piece_idx) * capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_offsets[:-1] - offsets[row_idx],
                    "length": np.diff(piece_offsets),
                    "ids": build_binary_array(ids, piece_offsets),
                    "shard": batch["shard"].take(row_idx),
                }
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, packer, batches = None, None, iter_with_memory_release(batches)
        for batch in chain.from_iterable(
            pa.table(input_batch).to_batches(_PIECES_PER_BATCH)
            for input_batch in batches
        ):
            assignments = []
            for shard, length in zip(
                batch["shard"].to_pylist(), batch["length"].to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = BestFitPacker(capacity)
                sequence, offset = packer.place(length)
                assignments.append(((shard << _SEQUENCE_BITS) + sequence, offset))
            sequence_ids, offsets = np.array(assignments, np.int64).reshape(-1, 2).T
            # Token ids are shuffled in the narrowest type that fits the vocabulary, then widened here.
            ids, piece_offsets = get_values_and_offsets(batch["ids"], id_type)
            packed_columns = {
                "ids": build_binary_array(ids.astype("<u4"), piece_offsets),
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns)) | packed_columns
            )

    shard = pmod(xxhash64("doc_id", "text"), lit(n_shards))
    pieces = documents.select(
        col("doc_id").cast("long"), "text", shard.alias("shard")
    ).mapInArrow(tokenize_and_split, _PIECES_SCHEMA)
    partitioned = pieces.repartitionById(n_shards, col("shard").cast("int"))
    sorted_pieces = partitioned.sortWithinPartitions(
        "shard", desc("length"), "doc_id", "piece", "ids"
    )
    return sorted_pieces.mapInArrow(
        pack_partition, f"{_PIECES_SCHEMA}, sequence_id long, offset long"
    ).drop("shard")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with concatenated `ids` and per-piece `doc_ids` and `lengths`."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
