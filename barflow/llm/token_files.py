"""Store a corpus as a single stream of token ids, with random access to any token without decoding its neighbours.

A token folder has two Parquet tables. `segments` holds the stream, split at document boundaries. Each segment
is one binary value of directly addressable codes, stored with the ids and lengths of its documents.
`parts` records each partition's start offset in the stream, and is written last. All I/O goes through Spark,
so the folder can be on any supported storage, and task retries leave no partial output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, floor, sequence, xxhash64

from barflow.llm import direct_codes
from barflow.llm.arrays import (
    build_binary_array,
    build_list_array,
    lengths_to_offsets,
    find_run_starts,
)
from barflow.llm.tokenizing import SharedTokenizer

SEGMENT_TOKENS = 1 << 18
_SEGMENTS_SCHEMA = "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, codes binary"
_PARTS_SCHEMA = "part int, part_start long, part_tokens long"
# Keep row groups small, because a reader loads a whole row group of segments into memory.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": False,
    "compression": "none",
}


@dataclass(frozen=True)
class TokenFiles:
    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        tokenizer_path: str,
        end_id: int,
        segment_tokens: int = SEGMENT_TOKENS,
    ) -> "TokenFiles":
        """Tokenize each `text` without truncation, append `end_id`, and write to a new folder in `doc_id` order.

        A null or empty text produces only `end_id`. All rows are written, including duplicates. Null ids
        sort first, and ties on id are broken by a hash of the text. Empty input produces files with
        no tokens.
        """
        spark = documents.sparkSession
        tokenizer = SharedTokenizer.load(spark, tokenizer_path, end_id)

        def encode_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            tokens_written = 0
            for batch, ids, offsets in tokenizer.encode(batches):
                boundaries = np.append(
                    find_run_starts(offsets[:-1] // segment_tokens), len(batch)
                )
                codes = [
                    direct_codes.encode(ids[start:end])
                    for start, end in pairwise(offsets[boundaries])
                ]
                yield pa.record_batch(
                    {
                        "part": np.full(len(codes), partition_id, np.int32),
                        "offset": tokens_written + offsets[boundaries[:-1]],
                        "n_tokens": np.diff(offsets[boundaries]),
                        "doc_ids": build_list_array(batch["doc_id"], boundaries),
                        "lengths": build_list_array(np.diff(offsets), boundaries),
                        "codes": pa.array(codes, pa.binary()),
                    }
                )
                tokens_written += len(ids)

        sort_cols = ["doc_id", "text_hash"]
        texts = documents.select(
            col("doc_id").cast("long"), "text", xxhash64("text").alias("text_hash")
        )
        ordered = (
            texts.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .drop("text_hash")
        )
        ordered.mapInArrow(encode_segments, _SEGMENTS_SCHEMA).write.options(
            **_PARQUET_OPTIONS
        ).parquet(f"{folder}/segments")

        # Collects only one row per non-empty partition.
        segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{folder}/segments")
        sizes = sorted(segments.groupBy("part").agg(F.sum("n_tokens")).collect())
        starts = accumulate((size for _, size in sizes), initial=0)
        parts = [(part, start, size) for (part, size), start in zip(sizes, starts)]
        spark.createDataFrame(parts, _PARTS_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/parts"
        )
        return cls(spark, folder)

    def segments(self) -> DataFrame:
        """Return every segment with `start`, the global offset of its first token."""
        segments = self.spark.read.schema(_SEGMENTS_SCHEMA).parquet(
            f"{self.folder}/segments"
        )
        parts = self.spark.read.schema(_PARTS_SCHEMA).parquet(f"{self.folder}/parts")
        start = col("part_start") + col("offset")
        return segments.join(parts, "part").select(
            start.alias("start"), "n_tokens", "doc_ids", "lengths", "codes"
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids` (packed as little-endian uint32)."""

        def decode_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, doc_ids, lengths, codes in zip(*batch.columns):
                    offsets = lengths_to_offsets(lengths.values.to_numpy())
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids.values,
                            "start": start.as_py() + offsets[:-1],
                            "n_tokens": lengths.values,
                            "ids": build_binary_array(
                                direct_codes.DirectCodes(codes.as_buffer()).to_numpy(),
                                offsets,
                            ),
                        }
                    )

        segments = self.segments().select("start", "doc_ids", "lengths", "codes")
        return segments.mapInArrow(
            decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the `token_id` at each distinct `position`. Null and out-of-range positions are dropped."""

        def get_stripe(position):
            return floor(position / SEGMENT_TOKENS)

        def look_up_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, requested, codes in zip(*batch.columns):
                    token_positions = requested.values.to_numpy()
                    ids = direct_codes.DirectCodes(codes.as_buffer()).take(
                        token_positions - start.as_py()
                    )
                    yield pa.record_batch(
                        {"position": token_positions, "token_id": ids.astype(np.int64)}
                    )

        start = col("start")
        end = col("start") + col("n_tokens")
        position = col("position").cast("long")
        requested = positions.groupBy(get_stripe(position).alias("stripe")).agg(
            collect_set(position).alias("wanted")
        )
        striped = self.segments().withColumn(
            "stripe", explode(sequence(get_stripe(start), get_stripe(end - 1)))
        )
        in_segment = F.filter("wanted", lambda pos: (pos >= start) & (pos < end))
        lookups = striped.join(requested, "stripe").select(
            "start", in_segment.alias("wanted"), "codes"
        )
        return lookups.mapInArrow(look_up_tokens, "position long, token_id long")
