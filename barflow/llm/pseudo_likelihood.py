"""Score documents by masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring", 2020).

A document's score is the sum of the log-probabilities of its words, each conditioned on its left and
right context. The model is trained on the corpus itself, with a vocabulary built from exact word
counts. A fixed fraction of each document's words is masked, and the network is trained to predict
them over a few rounds of model averaging: each shard trains a replica, and Spark averages the replicas.

Frequent words get their own token ids. All others are hashed into small classes, each with its own embedding and
output, so rare words can be distinguished from one another both as context and as prediction targets.
Within a class, a word's probability is proportional to its count. The counts stay in a DataFrame, and both they
and the number of classes grow with the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    exp,
    explode,
    length,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    shiftright,
    try_divide,
    xxhash64,
)

from barflow.cluster import materialize
from barflow.llm.arrays import (
    build_binary_array,
    get_values_and_offsets,
    build_list_array,
    mix64,
    lengths_to_offsets,
    split_batches,
)
from barflow.llm.window_network import WindowNetwork
from barflow.llm.words import ALPHANUMERIC_TABLE, Words

_WEIGHTS_PER_ROW = 4096
_SLICES_PER_COUNT = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `n_words` is the vocabulary size and `reach` the number of context words per side.

    There is one hash class for every `words_per_class` out-of-vocabulary words that occur more than once.
    `max_classes` bounds task memory; once it is reached, each class holds more words.

    Each word is masked with probability `mask_rate` and, if masked, used in one of `n_rounds` rounds. A larger
    corpus increases the number of shards per round rather than the shard size.
    """

    n_words: int = 128**2 - 1
    words_per_class: int = 4
    max_classes: int = 255**2 - n_words
    reach: int = 2
    embedding_size: int = 16
    hidden_size: int = 31
    mask_rate: float = 0.15
    n_rounds: int = 3
    windows_per_shard: int = 500_000
    learning_rate: float = 0.1


@dataclass(frozen=True)
class MaskedModel:
    """Masked language model whose tokens are sequences of letters and digits, with A-Z lowercased.

    `vocabulary` holds the hashes of the most frequent tokens. Any other token is hashed into a class and gets a
    share of the class's probability proportional to its count. `class_counts` holds each class's total count.
    `counts` holds the `count` of every `word` seen more than once. All others, even unseen words, default to 1.
    """

    vocabulary: np.ndarray
    class_counts: np.ndarray
    counts: DataFrame
    network: WindowNetwork

    @property
    def n_rare(self) -> int:
        """Number of out-of-vocabulary token occurrences in the training corpus."""
        return int(self.class_counts.sum())

    @classmethod
    def fit(
        cls, documents: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "MaskedModel":
        """Train a model on the `text` column. Null and empty texts are ignored, and duplicates count each time.

        `doc_id` is only used to seed the masking. A corpus without words gives a model with an empty vocabulary.
        """
        counts = materialize(_count_words(documents))
        is_repeated = col("count") > 1
        n_tokens, n_repeated = counts.agg(
            coalesce(F.sum("count"), lit(0)), count_if(is_repeated)
        ).first()
        top_words = (
            counts.filter(is_repeated)
            .orderBy(desc("count"), "word")
            .limit(config.n_words)
            .toArrow()
        )
        vocabulary, vocab_counts = (
            top_words[name].to_numpy() for name in ("word", "count")
        )

        n_classes = min(
            config.max_classes,
            (n_repeated - len(vocabulary)) // config.words_per_class + 1,
        )
        class_ids, class_totals = (
            counts.groupBy(pmod("word", lit(n_classes)))
            .agg(F.sum("count"))
            .toArrow()
            .columns
        )
        class_counts = np.zeros(n_classes, np.int64)
        class_counts[class_ids.to_numpy()] = class_totals.to_numpy()
        np.subtract.at(class_counts, vocabulary % n_classes, vocab_counts)
        all_counts = np.append(class_counts, vocab_counts)
        network = WindowNetwork.initial(
            all_counts, config.reach, config.embedding_size, config.hidden_size
        )
        model = cls(vocabulary, class_counts, counts.filter(is_repeated), network)

        n_shards = max(
            1,
            math.ceil(
                n_tokens * config.mask_rate / config.n_rounds / config.windows_per_shard
            ),
        )
        masked_df = materialize(model._masked_windows(documents, config.mask_rate))
        for round_idx in range(config.n_rounds):
            round_df = masked_df.filter(pmod("seed", lit(config.n_rounds)) == round_idx)
            model = replace(
                model,
                network=_train_and_average(
                    model.network,
                    round_df,
                    n_shards,
                    config.learning_rate / (1 + round_idx),
                ),
            )
        return model

    def score(self, documents: DataFrame) -> DataFrame:
        """Compute `n_tokens`, `log_likelihood` and `pseudo_perplexity` (low for typical text) over each full `text`.

        Returns one row per input row, with its `doc_id`. Null text or text without tokens gets 0, 0.0 and null.
        """

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                words = Words.of(batch["text"], ALPHANUMERIC_TABLE)
                is_rare = self._numbers(words) < len(self.class_counts)
                rare_offsets = lengths_to_offsets(
                    np.bincount(words.rows[is_rare], minlength=len(batch))
                )
                log_prob_sums = np.bincount(
                    words.rows, self.log_probabilities(words), len(batch)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": words.counts,
                        "predicted": log_prob_sums.astype(np.float64),
                        "rare": build_list_array(words.hashes[is_rare], rare_offsets),
                    }
                )

        id_type = documents.schema["doc_id"].dataType.simpleString()
        predictions_df = documents.select("doc_id", "text").mapInArrow(
            predict_batches,
            f"doc_id {id_type}, n_tokens long, predicted double, rare array<long>",
        )
        # Ids may be duplicated or null, so add a surrogate join key and materialize to keep it stable.
        predictions_df = materialize(
            predictions_df.withColumn("row", monotonically_increasing_id())
        )
        rare_counts_df = predictions_df.select(
            "row", explode("rare").alias("word")
        ).join(self.counts, "word")
        log_counts_df = rare_counts_df.groupBy("row").agg(
            F.sum(log("count")).alias("gain")
        )
        log_likelihood = col("predicted") + coalesce("gain", lit(0.0))
        return (
            predictions_df.drop("rare")
            .join(log_counts_df, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                log_likelihood.alias("log_likelihood"),
                exp(try_divide(-log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
            )
        )

    def log_probabilities(self, words: Words) -> np.ndarray:
        """Return per-token log-probabilities, excluding the log-count term for rare words, which requires a join."""
        windows = self._windows(words, np.arange(len(words.starts)))
        log_class_counts = np.append(np.log(np.maximum(self.class_counts, 1)), 0.0)
        return self.network.log_probabilities(windows) - log_class_counts.take(
            windows[:, 0], mode="clip"
        )

    def __getstate__(self) -> dict:
        """Exclude the `counts` DataFrame when pickling the model for tasks; it is only used in Spark joins."""
        return {**self.__dict__, "counts": None}

    def _numbers(self, words: Words) -> np.ndarray:
        """Map words to token ids. Class ids come first, followed by vocabulary ids."""
        vocab_indices = (
            pc.index_in(words.hashes, value_set=pa.array(self.vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(
            vocab_indices < 0,
            words.hashes % len(self.class_counts),
            vocab_indices + len(self.class_counts),
        )

    def _windows(self, words: Words, positions: np.ndarray) -> np.ndarray:
        """Return one window of token ids per position: the target word, followed by its left and right context."""
        token_ids = self._numbers(words)
        radius = self.network.reach
        padded_idx = np.arange(len(token_ids)) + radius * (words.rows + 1)
        padded = np.full(
            len(token_ids) + radius * (len(words.counts) + 1),
            self.network.edge,
            self._number_type,
        )
        padded[padded_idx] = token_ids
        return np.column_stack(
            [
                padded[padded_idx[positions] + shift]
                for shift in (0, *range(-radius, 0), *range(1, radius + 1))
            ]
        )

    @property
    def _number_type(self) -> np.dtype:
        return np.min_scalar_type(self.network.edge)

    def _masked_windows(self, documents: DataFrame, mask_rate: float) -> DataFrame:
        """Return one row of training `windows` per document, with the deterministic `seed` that selects its masked words."""

        def mask_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                words = Words.of(batch["text"], ALPHANUMERIC_TABLE)
                random_values = (
                    mix64(batch["seed"].to_numpy()[words.rows] + words.words_left)
                    & 0xFFFF
                )
                positions = np.flatnonzero(random_values < mask_rate * 0x10000)
                windows = self._windows(words, positions)
                offsets = lengths_to_offsets(
                    np.bincount(words.rows[positions], minlength=len(batch))
                    * windows.shape[1]
                )
                yield pa.record_batch(
                    {
                        "seed": batch["seed"],
                        "windows": build_binary_array(windows.ravel(), offsets),
                    }
                )

        return documents.select(
            xxhash64("doc_id", "text").alias("seed"), "text"
        ).mapInArrow(mask_batches, "seed long, windows binary")


def _count_words(documents: DataFrame) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = (
            Words.of(batch["text"], ALPHANUMERIC_TABLE).hashes
            for batch in split_batches(batches)
        )
        for hash_arrays in batched(hashes, _SLICES_PER_COUNT):
            words, counts = np.unique(np.concatenate(hash_arrays), return_counts=True)
            yield pa.record_batch({"word": words, "count": counts})

    partial_counts_df = documents.select("text").mapInArrow(
        count_batches, "word long, count long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _train_and_average(
    network: WindowNetwork, masked_df: DataFrame, n_shards: int, learning_rate: float
) -> WindowNetwork:
    """Train a replica on each shard, and apply the average of the updates, weighted by each shard's window count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        token_ids, _ = get_values_and_offsets(
            shard.sort_by("seed")["windows"], np.min_scalar_type(network.edge)
        )
        windows = np.random.default_rng(0).permutation(
            token_ids.reshape(-1, 2 * network.reach + 1)
        )
        delta = (network.trained(windows, learning_rate) - network.weights) * len(
            windows
        )
        offsets = np.append(np.arange(0, len(delta), _WEIGHTS_PER_ROW), len(delta))
        return pa.table(
            {
                "start": offsets[:-1],
                "n_windows": np.full(len(offsets) - 1, len(windows)),
                "change": build_binary_array(delta, offsets),
            }
        )

    def average_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for start, n_windows, delta in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                acc_windows, acc_delta = sums.get(start, (0, np.float64(0)))
                sums[start] = acc_windows + n_windows, acc_delta + np.frombuffer(
                    delta, np.float32
                )
        for start, (n_windows, delta) in sums.items():
            yield pa.record_batch(
                {"start": [start], "change": [(delta / n_windows).tobytes()]}
            )

    shard_id = pmod(shiftright("seed", 32), lit(n_shards)).cast("int")
    shards = (
        masked_df.filter(length("windows") > 0)
        .withColumn("shard", shard_id)
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
    )
    deltas_df = shards.applyInArrow(
        train_shard, "start long, n_windows long, change binary"
    )
    weights = network.weights.copy()
    for start, delta in (
        deltas_df.repartition("start")
        .mapInArrow(average_deltas, "start long, change binary")
        .collect()
    ):
        weights[start : start + _WEIGHTS_PER_ROW] += np.frombuffer(delta)
    return replace(network, weights=weights)
