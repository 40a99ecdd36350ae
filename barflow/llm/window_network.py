"""A small NumPy neural network that predicts a word from the context words on both sides of it.

The context embeddings pass through one hidden layer. A two-level hierarchical softmax predicts a word group and
then a word within it, so an exact probability costs about twice the square root of the vocabulary size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from barflow.llm.arrays import lengths_to_offsets, find_run_starts

BATCH_SIZE = 2048


@dataclass(frozen=True)
class WindowNetwork:
    """A context-window model whose `weights` are one flat array, so independently trained replicas can be averaged.

    Word ids start at 0, and words of similar frequency have adjacent ids. The id after the last marks a text boundary.
    """

    n_groups: int
    reach: int
    embedding_size: int
    hidden_size: int
    weights: np.ndarray

    @classmethod
    def initial(
        cls,
        word_counts: np.ndarray,
        context_radius: int,
        embedding_size: int,
        hidden_size: int,
    ) -> "WindowNetwork":
        """Initialise to the unigram model of `word_counts`, with random embeddings that do not yet affect the output."""
        n_groups = math.isqrt(len(word_counts) - 1) + 1
        sizes = n_groups, context_radius, embedding_size, hidden_size
        network = cls(
            *sizes, np.zeros(sum(map(math.prod, cls._shapes(*sizes))), np.float32)
        )
        embeddings, hidden_weights, group_weights, word_weights = network._layers(
            network.weights
        )
        rng = np.random.default_rng(0)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        hidden_weights[:-1] = rng.normal(
            0, 2 / math.sqrt(len(hidden_weights)), hidden_weights[:-1].shape
        )
        counts = np.pad(
            word_counts + 1.0, (0, n_groups**2 - len(word_counts)), constant_values=1e-9
        ).reshape(n_groups, -1)
        group_weights[-1] = np.log(counts.sum(axis=1) / counts.sum())
        word_weights[:, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return network

    @property
    def edge(self) -> int:
        return self.n_groups**2

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the log-probability of each row's first word, given the `2 * reach` context words in the other columns."""
        order = np.argsort(windows[:, 0], kind="stable")
        scores = np.zeros(len(windows), np.float32)
        embeddings, hidden_weights, group_weights, word_weights = self._layers(
            self.weights
        )
        for start in range(0, len(windows), BATCH_SIZE):
            rows = order[start : start + BATCH_SIZE]
            batch = windows[rows]
            groups, word_idx = np.divmod(batch[:, 0], self.n_groups)
            _, state = _hidden_state(embeddings, hidden_weights, batch)
            word_logits = np.vstack(
                [
                    state[span] @ word_weights[group]
                    for group, span in _iter_group_slices(groups)
                ]
            )
            scores[rows] = _log_softmax_at(
                state @ group_weights, groups
            ) + _log_softmax_at(word_logits, word_idx)
        return scores

    def trained(self, windows: np.ndarray, learning_rate: float) -> np.ndarray:
        """Return the weights after one epoch of AdaGrad over `windows`, in the order given."""
        weights = self.weights.copy()
        accumulators = np.full_like(self.weights, 1.0)
        layers = self._layers(weights)
        layer_accumulators = self._layers(accumulators)
        embeddings, hidden_weights, group_weights, word_weights = layers

        def apply_gradient(layer: int, gradient: np.ndarray, rows=slice(None)) -> None:
            sum_squares = np.square(gradient)
            sum_squares += layer_accumulators[layer][rows]
            layer_accumulators[layer][rows] = sum_squares
            gradient *= learning_rate
            gradient /= np.sqrt(sum_squares, out=sum_squares)
            layers[layer][rows] -= gradient

        # Use smaller batches on small inputs so that the epoch still has enough update steps.
        for batch in np.array_split(
            windows, max(len(windows) // BATCH_SIZE, math.isqrt(len(windows)) // 4, 1)
        ):
            batch = batch[np.argsort(batch[:, 0], kind="stable")]
            groups, word_idx = np.divmod(batch[:, 0], self.n_groups)
            inputs, state = _hidden_state(embeddings, hidden_weights, batch)
            group_slices = list(_iter_group_slices(groups))
            group_grad = _softmax_gradient(state @ group_weights, groups)
            word_grad = _softmax_gradient(
                np.vstack(
                    [state[span] @ word_weights[group] for group, span in group_slices]
                ),
                word_idx,
            )
            hidden_grad = group_grad @ group_weights.T + np.vstack(
                [
                    word_grad[span] @ word_weights[group].T
                    for group, span in group_slices
                ]
            )
            hidden_grad = (hidden_grad * (1 - state**2))[:, :-1]
            embedding_grad = (hidden_grad @ hidden_weights[:-1].T).reshape(
                -1, self.embedding_size
            )

            context_ids = batch[:, 1:].ravel()
            order = np.argsort(context_ids, kind="stable")
            starts = find_run_starts(context_ids[order])
            apply_gradient(
                0,
                np.add.reduceat(embedding_grad[order], starts),
                context_ids[order[starts]],
            )
            apply_gradient(1, inputs.T @ hidden_grad)
            apply_gradient(2, state.T @ group_grad)
            # Update one group at a time: its weights fit in the CPU cache, but the full layer does not.
            for group, span in group_slices:
                apply_gradient(3, np.dot(state[span].T, word_grad[span]), group)
        return weights

    @staticmethod
    def _shapes(
        n_groups: int, context_radius: int, embedding_size: int, hidden_size: int
    ) -> list[tuple[int, ...]]:
        """Return the weight shape of each layer. The last input of each dense layer is a constant 1 for the bias."""
        return [
            (n_groups**2 + 1, embedding_size),
            (2 * context_radius * embedding_size + 1, hidden_size),
            (hidden_size + 1, n_groups),
            (n_groups, hidden_size + 1, n_groups),
        ]

    def _layers(self, flat: np.ndarray) -> list[np.ndarray]:
        shapes = self._shapes(
            self.n_groups, self.reach, self.embedding_size, self.hidden_size
        )
        bounds = pairwise(lengths_to_offsets([math.prod(shape) for shape in shapes]))
        return [
            flat[start:end].reshape(shape)
            for (start, end), shape in zip(bounds, shapes)
        ]


def _hidden_state(
    embeddings: np.ndarray, hidden_weights: np.ndarray, batch: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones((len(batch), 1), np.float32)
    inputs = np.hstack(
        [embeddings.take(batch[:, 1:], axis=0).reshape(len(batch), -1), ones]
    )
    return inputs, np.hstack([np.tanh(inputs @ hidden_weights), ones])


def _iter_group_slices(sorted_groups: np.ndarray) -> Iterator[tuple[int, slice]]:
    bounds = pairwise([*find_run_starts(sorted_groups).tolist(), len(sorted_groups)])
    return ((int(sorted_groups[start]), slice(start, end)) for start, end in bounds)


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    """Clip and exponentiate `logits` in place.

    The hidden state is bounded, so a single clipping pass can replace the usual subtraction of each row's maximum.
    """
    return np.exp(np.clip(logits, -60, 60, out=logits), out=logits)


def _log_softmax_at(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    exps = _clipped_exp(logits)
    return np.log(exps[np.arange(len(exps)), targets]) - np.log(
        exps @ np.ones(exps.shape[1], np.float32)
    )


def _softmax_gradient(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    grad = _clipped_exp(logits)
    grad /= (grad @ np.ones(grad.shape[1], np.float32))[:, None]
    grad[np.arange(len(grad)), targets] -= 1
    return grad
