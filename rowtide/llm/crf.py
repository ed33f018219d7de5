"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from rowtide.llm import ragged

# Clamp log potentials from below so that a product of probabilities cannot underflow to all zeros.
_MIN_LOG_POTENTIAL = -40.0


class Posterior:
    """Posterior distribution over the label assignments of each sequence.

    ``scores`` has one row per item and one column per label, and ``offsets`` splits the items into sequences.
    ``transitions[a, b]`` is the score of a transition from label ``a`` to label ``b``.
    """

    def __init__(
        self, scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
    ):
        # Pack items in time-major order, longest sequence first, so each time step is one contiguous slice.
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        self._steps = ragged.lengths_to_offsets(
            np.bincount(ragged.local_indices(offsets), minlength=1)
        )
        self._items = offsets[
            longest_first[ragged.local_indices(self._steps)]
        ] + ragged.parent_indices(self._steps)
        self._moves = np.exp(transitions).astype(scores.dtype)

        potentials = scores[self._items]
        potentials = np.exp(
            np.maximum(
                potentials - potentials.max(axis=1, keepdims=True), _MIN_LOG_POTENTIAL
            )
        )
        steps = [slice(start, stop) for start, stop in pairwise(self._steps.tolist())]
        step_pairs = [
            (slice(prev.start, prev.start + step.stop - step.start), step)
            for prev, step in pairwise(steps)
        ]
        ones = np.ones((len(transitions), 1), scores.dtype)

        self._forward = forward = potentials / (potentials @ ones)
        for prev, step in step_pairs:
            alpha = (forward[prev] @ self._moves) * potentials[step]
            forward[step] = alpha / (alpha @ ones)
        backward = np.ones_like(forward)
        for prev, step in reversed(step_pairs):
            beta = (potentials[step] * backward[step]) @ self._moves.T
            backward[prev] = beta / (beta @ ones)
        joint = forward * backward
        self._marginals = joint / (joint @ ones)

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label for each item, in input order."""
        unpacked = np.empty_like(self._marginals)
        unpacked[self._items] = self._marginals
        return unpacked

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label transition, summed over all sequences."""
        prev_forward = self._forward[
            ragged.concat_ranges(self._steps[:-2], np.diff(self._steps)[1:])
        ]
        return self._moves * (
            prev_forward.T
            @ (self._marginals[self._steps[1] :] / (prev_forward @ self._moves))
        )
