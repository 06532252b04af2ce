"""Batched forward-backward algorithm for linear-chain conditional random fields."""

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets, concat_ranges

# Clipping scores keeps every label's probability positive, so messages cannot underflow to zero.
_MIN_SCORE = -40


class ChainPosterior:
    """The posterior label distribution for a batch of variable-length sequences.

    Args:
        scores: Emission scores of the concatenated sequences, by position (row) and label (column).
        offsets: The sequence boundaries within `scores`.
        transitions: Transition scores from each label (row) to the next label (column).
    """

    def __init__(
        self, scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
    ) -> None:
        self._lengths = lengths = np.diff(offsets)
        self._steps = concat_ranges(0, lengths)
        self._moves = np.exp(transitions - transitions.max()).astype(scores.dtype)
        shifted_scores = scores - np.maximum.reduce(list(scores.T))[:, None]
        self._evidence = np.exp(np.maximum(shifted_scores, _MIN_SCORE), order="C")
        self._forward = self._sweep(self._steps, self._moves)
        self._backward = self._sweep(
            np.repeat(lengths - 1, lengths) - self._steps, self._moves.T
        )

    def marginals(self) -> np.ndarray:
        """Return the marginal label probabilities at each position, given the full sequence."""
        return _normalise_rows(self._forward / self._evidence * self._backward)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label transition, summed over all sequences."""
        non_initial = np.flatnonzero(self._steps)
        forward = self._forward[non_initial - 1]
        backward = self._backward[non_initial]
        totals = ((forward @ self._moves) * backward).sum(axis=1, keepdims=True)
        return (forward / totals).T @ backward * self._moves

    def _sweep(self, steps: np.ndarray, transition_weights: np.ndarray) -> np.ndarray:
        """Compute each position's label distribution, given the emissions up to and including it.

        Positions are packed by time step, longest sequence first. Advancing all active sequences
        by one step is then a single matrix product over contiguous rows.
        """
        lengths = self._lengths
        rank = np.argsort(np.argsort(-lengths, kind="stable"))
        step_offsets = lengths_to_offsets(np.bincount(steps))
        packed_indices = step_offsets[steps] + np.repeat(rank, lengths)
        source_indices = np.empty_like(packed_indices)
        source_indices[packed_indices] = np.arange(len(packed_indices))
        messages = self._evidence.take(source_indices, axis=0)
        ones = np.ones_like(transition_weights)
        step_offsets = step_offsets.tolist()
        for prev_start, start, end in zip(
            step_offsets, step_offsets[1:], step_offsets[2:]
        ):
            current = messages[start:end]
            current *= messages[prev_start : prev_start + end - start].dot(
                transition_weights
            )
            current /= current.dot(ones)
        return messages.take(packed_indices, axis=0)


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.dot(np.ones((weights.shape[1], 1), weights.dtype))
