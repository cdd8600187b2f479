"""A small neural network that predicts a masked symbol from its left and right context."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Padding symbol added before and after every text so that context windows never cross into another text.
BOUNDARY = 0

GROUP_SIZE = 16
BATCH_SIZE = 256
TILE_SIZE = 16
ADAM_DECAYS = (0.9, 0.99)

# The symbol count scales as this factor times the cube root of the vocabulary size.
SYMBOL_GROWTH = 8


def symbol_dtype(n_symbols: int) -> np.dtype:
    """Return the smallest integer dtype that can represent ``n_symbols`` symbols."""
    return np.min_scalar_type(n_symbols - 1)


def scatter_add_rows(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add ``rows[i]`` to ``table[idx[i]]`` for each ``idx`` in ``indices``, accumulating over duplicate indices.

    ``table`` and ``rows`` must be contiguous.
    """
    if table.shape[1] % 2 == 0:
        # Scatter cost per element is independent of dtype, and a complex view adds two elements at once.
        complex_dtype = np.result_type(table.dtype, np.complex64)
        table = table.view(complex_dtype)
        rows = rows.view(complex_dtype)
    flat_indices = np.arange(table.size).reshape(table.shape)
    for idx in indices:
        np.add.at(table.ravel(), flat_indices.take(idx, axis=0).ravel(), rows.ravel())


class Tiles:
    """A batch's positions packed into zero-padded tiles, each holding masked symbols from a single group.

    This lets one batched matrix multiplication handle all groups, each with its own slice of the output layer.
    """

    def __init__(self, sorted_groups: np.ndarray) -> None:
        sizes = np.bincount(sorted_groups)
        padding = -sizes % TILE_SIZE
        self.groups = np.repeat(np.arange(len(sizes)), (sizes + padding) // TILE_SIZE)
        self._seats = np.repeat(np.cumsum(padding) - padding, sizes) + np.arange(
            len(sorted_groups)
        )

    def seated(self, rows: np.ndarray) -> np.ndarray:
        """Pack one row per position into one zero-padded matrix per tile."""
        tiles = np.zeros((len(self.groups) * TILE_SIZE, rows.shape[1]), rows.dtype)
        tiles[self._seats] = rows
        return tiles.reshape(len(self.groups), TILE_SIZE, -1)

    def unseated(self, tiles: np.ndarray) -> np.ndarray:
        return tiles.reshape(-1, tiles.shape[2]).take(self._seats, axis=0)

    def summed(self, tiles: np.ndarray, n_groups: int) -> np.ndarray:
        """Sum the tile matrices by group, returning zeros for empty groups."""
        group_mask = (self.groups == np.arange(n_groups)[:, None]).astype(tiles.dtype)
        return (group_mask @ tiles.reshape(len(tiles), -1)).reshape(
            n_groups, *tiles.shape[1:]
        )


class Activations(NamedTuple):
    """Forward pass results for a batch of positions.

    The last unit of ``hidden`` is the bias unit, always 1. ``seated`` is ``hidden`` packed into tiles, and
    ``members`` is each tile's slice of the output layer. ``logits`` holds the logits over all groups and over the
    target group's members, with one column per position, shifted so that each column's maximum is 0.
    """

    hidden: np.ndarray
    seated: np.ndarray
    members: np.ndarray
    logits: tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class WindowNetwork:
    """Summed position-specific context embeddings, followed by a ReLU and a two-level hierarchical softmax.

    The network predicts a group of ``GROUP_SIZE`` symbols and then a symbol within it, which needs far fewer
    exponentials than a flat softmax. The weights are one float32 vector, so they are easy to serialize and average.
    """

    n_symbols: int = 128
    radius: int = 2
    n_hidden: int = 32

    def __post_init__(self) -> None:
        if self.n_symbols < GROUP_SIZE or self.n_symbols % GROUP_SIZE:
            raise ValueError(f"the symbols must fill groups of {GROUP_SIZE}")

    @classmethod
    def for_vocabulary(cls, vocab_size: int) -> WindowNetwork:
        """Create a network whose symbol count scales with the vocabulary, with the default as a minimum and no cap."""
        return cls(
            max(
                cls.n_symbols,
                GROUP_SIZE
                * math.ceil(SYMBOL_GROWTH * math.cbrt(vocab_size) / GROUP_SIZE),
            )
        )

    @property
    def n_groups(self) -> int:
        return self.n_symbols // GROUP_SIZE

    @property
    def batch_size(self) -> int:
        """Positions per step. Each step updates every weight, so larger networks amortize that over larger batches."""
        return max(BATCH_SIZE, self.n_symbols)

    def initial_weights(self, frequencies: np.ndarray, seed: int) -> np.ndarray:
        """Initialize random embeddings and an output layer that predicts the unigram ``frequencies``."""
        embeddings = np.random.default_rng(seed).normal(
            0, 0.1, 2 * self.radius * self.n_symbols * self.n_hidden
        )
        bias = np.log(
            np.r_[frequencies, frequencies.reshape(-1, GROUP_SIZE).sum(axis=1)]
            / frequencies.sum()
        )
        return np.r_[embeddings, np.zeros(self.n_hidden * len(bias)), bias].astype(
            np.float32
        )

    def joined(self, texts: list[bytes]) -> np.ndarray:
        """Concatenate texts packed as :func:`symbol_dtype` values, with boundary padding around each."""
        padding = np.full(self.radius, BOUNDARY, symbol_dtype(self.n_symbols))
        return np.frombuffer(padding.tobytes().join([b"", *texts, b""]), padding.dtype)

    def log_probabilities(self, weights: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the log-probability of each non-boundary symbol from :meth:`joined`, masking one at a time."""
        positions = np.flatnonzero(symbols != BOUNDARY)
        log_probs = np.zeros(len(positions))
        for start in range(0, len(positions), 4 * self.batch_size):
            batch = start + np.argsort(
                symbols[positions[start : start + 4 * self.batch_size]], kind="stable"
            )
            targets = np.divmod(symbols[positions[batch]], GROUP_SIZE)
            level_logits = self._forward(
                weights, self._inputs(symbols, positions[batch]), Tiles(targets[0])
            ).logits
            for logits, target in zip(level_logits, targets):
                log_probs[batch] += logits[target, np.arange(len(batch))] - np.log(
                    np.exp(logits).sum(axis=0)
                )
        return log_probs

    def trained(
        self,
        weights: np.ndarray,
        symbols: np.ndarray,
        masked: np.ndarray,
        learning_rate: float,
    ) -> np.ndarray:
        """Return the weights after one epoch of Adam (Kingma and Ba, 2015) over the ``masked`` positions."""
        weights, (first_moment, second_moment) = weights.copy(), np.zeros(
            (2, len(weights)), np.float32
        )
        beta1, beta2 = ADAM_DECAYS
        for step, start in enumerate(range(0, len(masked), self.batch_size), 1):
            # Store the moments as decayed sums and reuse the gradient buffer so the update allocates nothing.
            update = self.gradient(
                weights, symbols, masked[start : start + self.batch_size]
            )
            first_moment *= beta1
            first_moment += update
            second_moment *= beta2
            second_moment += np.square(update, out=update)
            np.sqrt(second_moment, out=update)
            update += 1e-6 / (1 - beta2) ** 0.5
            np.divide(first_moment, update, out=update)
            update *= (
                learning_rate
                * ((1 - beta2**step) / (1 - beta2)) ** 0.5
                * (1 - beta1)
                / (1 - beta1**step)
            )
            weights -= update
        return weights

    def gradient(
        self, weights: np.ndarray, symbols: np.ndarray, masked: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean cross-entropy loss at the ``masked`` positions."""
        masked = masked[np.argsort(symbols[masked], kind="stable")]
        targets = np.divmod(symbols[masked], GROUP_SIZE)
        inputs = self._inputs(symbols, masked)
        tiles = Tiles(targets[0])
        hidden, tiled_hidden, members, errors = self._forward(weights, inputs, tiles)
        for error, target in zip(errors, targets):
            np.exp(error, out=error)
            error /= error.sum(axis=0) * len(masked)
            error[target, np.arange(len(masked))] -= 1 / len(masked)
        d_group_logits = errors[0]
        d_member_logits = tiles.seated(errors[1].T)

        gradient = np.zeros_like(weights)
        (d_embeddings, d_groups, d_members), (_, groups, _) = self._layers(
            gradient
        ), self._layers(weights)
        d_groups[:] = (d_group_logits @ hidden).T
        d_members[:] = tiles.summed(
            tiled_hidden.mT @ d_member_logits, self.n_groups
        ).swapaxes(0, 1)
        d_hidden = tiles.unseated(d_member_logits @ members[:, :-1].mT)
        d_hidden += d_group_logits.T @ groups[:-1].T
        d_hidden *= (hidden > 0)[:, :-1]
        scatter_add_rows(d_embeddings, inputs, d_hidden)
        return gradient

    def _inputs(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the embedding indices for each context offset. The masked symbol itself is never read."""
        offsets = np.array(
            [[offset] for offset in range(-self.radius, self.radius + 1) if offset]
        )
        return (
            symbols.take(positions + offsets)
            + np.arange(len(offsets))[:, None] * self.n_symbols
        )

    def _forward(
        self, weights: np.ndarray, inputs: np.ndarray, tiles: Tiles
    ) -> Activations:
        embeddings, groups, members = self._layers(weights)
        embedding_sum = embeddings.take(inputs[0], axis=0)
        for indices in inputs[1:]:
            embedding_sum += embeddings.take(indices, axis=0)
        embedding_sum *= embedding_sum > 0
        hidden = np.ones((len(embedding_sum), self.n_hidden + 1), weights.dtype)
        hidden[:, :-1] = embedding_sum
        tiled_hidden = tiles.seated(hidden)
        members = members.take(tiles.groups, axis=1).swapaxes(0, 1)
        level_logits = (
            groups.T @ hidden.T,
            tiles.unseated(tiled_hidden @ members).T.copy(),
        )
        for logits in level_logits:
            logits -= logits.max(axis=0)
        return Activations(hidden, tiled_hidden, members, level_logits)

    def _layers(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the embeddings and of the group and member output weights, with biases in the last row."""
        n_embedding_weights = 2 * self.radius * self.n_symbols * self.n_hidden
        output = weights[n_embedding_weights:].reshape(self.n_hidden + 1, -1)
        members = output[:, : self.n_symbols].reshape(-1, self.n_groups, GROUP_SIZE)
        return (
            weights[:n_embedding_weights].reshape(-1, self.n_hidden),
            output[:, self.n_symbols :],
            members,
        )
