"""Encode texts as token ids using a `tokenizers` file, which only needs to exist on the driver."""

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from barflow.llm.arrays import (
    build_binary_array,
    get_values_and_offsets,
    lengths_to_offsets,
    split_batches,
)

MAX_CACHED_PIECES = 500_000
_BATCH_BYTES = 3_000_000
_PIECES_PER_CALL = 2048


def get_tokenizer_path(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


@dataclass(frozen=True)
class SharedTokenizer:
    """A broadcast tokenizer for use on executors. It appends `end_id` to each text and adds no other special tokens."""

    shared: Broadcast
    id_type: str
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "SharedTokenizer":
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        broadcast_state = spark.sparkContext.broadcast({"definition": definition})
        return cls(broadcast_state, "<u2" if max_id < 1 << 16 else "<u4", end_id)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield batches with the concatenated token ids of `text` and per-row offsets. Null is treated as empty."""
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
        state = self.shared.value
        if "encoder" not in state:
            state["encoder"] = CachingEncoder(state["definition"], self.id_type)
        for batch in split_batches(batches, _BATCH_BYTES):
            ids, offsets = state["encoder"].encode(batch["text"])
            yield batch, np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )


class CachingEncoder:
    """Produces the same ids as the underlying tokenizer, but caches the result for each distinct piece of text.

    A byte-level tokenizer never merges across word boundaries, so texts can be split there and each
    piece looked up in the cache. For any other tokenizer, each text is treated as a single piece.
    """

    def __init__(
        self, definition: str, id_type: str, remembered_pieces: int = MAX_CACHED_PIECES
    ):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.id_type = id_type
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _splits_at_word_boundaries(json.loads(definition))
        self.remembered_pieces = remembered_pieces
        self.pieces = self.ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_starts = get_values_and_offsets(texts)
        boundaries = (
            _find_word_boundaries(data)
            if self.by_word
            else np.zeros(len(data) + 1, bool)
        )
        boundaries[text_starts] = True
        boundaries = np.flatnonzero(boundaries)

        # Dictionary encoding orders values by first occurrence, so cached pieces keep their indices.
        n_cached = len(self.pieces)
        dict_array = pa.concat_arrays(
            [self.pieces, build_binary_array(data, boundaries)]
        ).dictionary_encode()
        self.pieces = dict_array.dictionary
        self.ids = pa.concat_arrays(
            [self.ids, *self._ask_tokenizer(self.pieces[n_cached:])]
        )
        ids, piece_starts = get_values_and_offsets(
            self.ids.take(dict_array.indices[n_cached:]), self.id_type
        )

        if (
            len(self.pieces) > self.remembered_pieces
            or self.pieces.nbytes > 32 * self.remembered_pieces
        ):
            # Evict the newest entries, since frequent pieces tend to be seen first.
            n_retained = (
                min(len(self.pieces), self.remembered_pieces) * 3 // 4
                if self.by_word
                else 0
            )
            self.pieces, self.ids = self.pieces[:n_retained], self.ids[:n_retained]
        return ids, piece_starts[np.searchsorted(boundaries, text_starts)]

    def _ask_tokenizer(self, pieces: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            texts = [
                piece.decode(errors="replace")
                for piece in pieces[start : start + _PIECES_PER_CALL].to_pylist()
            ]
            ids = [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
            flat_ids = np.array(
                [token for piece_ids in ids for token in piece_ids], self.id_type
            )
            yield build_binary_array(
                flat_ids, lengths_to_offsets([len(piece_ids) for piece_ids in ids])
            )


def _splits_at_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and not definition["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,")
            for token in definition.get("added_tokens", ())
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces and newlines after a visible character, and periods and commas after a letter a-z."""
    previous, current = data[:-1], data[1:]
    after_visible = (previous > 0x20) & (previous < 0x7F)
    # Two-byte UTF-8 characters from U+00C0 upwards are never whitespace.
    after_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_letter = (previous >= ord("a")) & (previous <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = after_visible & (
        (current == ord(" ")) | (current == ord("\n"))
    ) | after_letter & ((current == ord(".")) | (current == ord(",")))
    return is_boundary
