"""A linear-chain conditional random field with two labels (Lafferty et al., 2001)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

UNKNOWN_LABEL = -1


@dataclass(frozen=True)
class ChainCrf:
    """Binary CRF with emission score ``features @ weights`` for label 1 and zero for label 0.

    ``transitions[a, b]`` is the transition score from label ``a`` to label ``b``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find each sequence's most likely labels by Viterbi decoding. Ties go to label 1."""
        scores = (features @ self.weights).tolist()
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        labels = [False] * len(scores)
        for start, stop in pairwise(offsets.tolist()):
            if start == stop:
                continue
            best_0 = 0.0
            best_1 = scores[start]
            backpointers = []
            for score in scores[start + 1 : stop]:
                into_0 = (best_0 + trans_00, best_1 + trans_10)
                into_1 = (best_0 + trans_01, best_1 + trans_11)
                backpointers.append((into_0[1] >= into_0[0], into_1[1] >= into_1[0]))
                best_0, best_1 = max(into_0), max(into_1) + score
            labels[stop - 1] = best_1 >= best_0
            for t in range(stop - 1, start, -1):
                labels[t - 1] = backpointers[t - start - 1][labels[t]]
        return np.array(labels, bool)

    def _expectations(
        self, features: np.ndarray, label_mask: np.ndarray, sequence_mask: np.ndarray
    ) -> np.ndarray:
        """Compute expected feature and transition counts with the forward-backward algorithm.

        ``label_mask`` marks the allowed labels, and ``sequence_mask`` is false for padding.
        """
        scores = np.clip(features @ self.weights, -30, 30)
        potentials = label_mask * np.stack(
            [np.ones_like(scores), np.exp(scores)], axis=-1
        )
        transition_potentials = np.exp(self.transitions)
        forward = potentials.copy()
        backward = np.ones_like(potentials)
        for t in range(1, len(scores)):
            forward[t] *= _normalise(forward[t - 1]) @ transition_potentials
        transition_counts = np.zeros((2, 2))
        for t in range(len(scores) - 1, 0, -1):
            active = sequence_mask[t]
            backward_msg = _normalise(potentials[t, active] * backward[t, active])
            backward[t - 1, active] = backward_msg @ transition_potentials.T
            forward_msg = forward[t - 1, active]
            total = (forward_msg * backward[t - 1, active]).sum(axis=-1, keepdims=True)
            transition_counts += transition_potentials * (
                (forward_msg / total).T @ backward_msg
            )
        positive_marginals = _normalise(forward * backward)[..., 1] * sequence_mask
        return np.append(
            np.tensordot(positive_marginals, features, 2), transition_counts
        )

    def fitted(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        l2_penalty: float = 1.0,
        steps: int = 80,
    ) -> ChainCrf:
        """Return a model fitted by maximum likelihood, marginalizing out ``UNKNOWN_LABEL`` entries.

        Rows form consecutive sequences of the given ``lengths``. ``l2_penalty`` regularizes the
        parameters towards this model's, which act as a prior where training data is sparse.
        """
        if not len(labels):
            return self
        sequence_mask = np.arange(lengths.max()) < lengths[:, None]
        padded = np.zeros((*sequence_mask.shape, len(self.weights)))
        label_mask = np.ones((*sequence_mask.shape, 2))
        padded[sequence_mask], label_mask[sequence_mask] = features, np.column_stack(
            [labels != 1, labels != 0]
        )
        padded, label_mask, sequence_mask = (
            batch_major.swapaxes(0, 1).copy()
            for batch_major in (padded, label_mask, sequence_mask)
        )

        initial_params = np.append(self.weights, self.transitions)
        model = self
        params = initial_params
        squared_grad_sum = 1e-8
        for _ in range(steps):
            observed = model._expectations(padded, label_mask, sequence_mask)
            expected = model._expectations(padded, np.ones(2), sequence_mask)
            gradient = observed - expected - l2_penalty * (params - initial_params)
            squared_grad_sum = squared_grad_sum + gradient**2
            params = params + 0.5 * gradient / np.sqrt(squared_grad_sum)
            model = ChainCrf(params[:-4], params[-4:].reshape(2, 2))
        return model


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
