"""A linear-chain conditional random field (Lafferty et al., 2001) for BIO tagging.

Sequences are concatenated into one chain. The last token of each is flagged in ``end_mask`` and is
always tagged outside, as is a virtual token before the first; this keeps the sequences independent.
"""

from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
N_TAGS = 3

# Emission scores that force the OUTSIDE tag.
_END_TRANSITION_SCORES = np.array([0.0, -1e4, -1e4])


@dataclass(frozen=True)
class CrfSettings:
    """Training settings. Features seen fewer than ``min_feature_count`` times get zero weight."""

    iterations: int = 60
    learning_rate: float = 0.15
    l2_penalty: float = 0.5
    min_feature_count: int = 3


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with ``weights`` indexed by (feature, tag) and ``transitions`` by (tag, next tag).

    Features are passed as a matrix of ids with one row per template and one column per token.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        n_features: int,
        end_mask: np.ndarray,
        tags: np.ndarray,
        settings: CrfSettings,
    ) -> "ChainCrf":
        """Maximise the L2-regularised log-likelihood of the tags with Adam."""
        seen_ids, local_ids, counts = np.unique(
            features, return_inverse=True, return_counts=True
        )
        local_ids = local_ids.reshape(features.shape)
        is_trainable = np.append(counts >= settings.min_feature_count, [True] * N_TAGS)[
            :, None
        ]
        params, moment1, moment2 = np.zeros((3, len(seen_ids) + N_TAGS, N_TAGS))
        for step in range(1, settings.iterations + 1):
            model = cls(params[:-N_TAGS], params[-N_TAGS:])
            grad = np.vstack(model.gradient(local_ids, end_mask, tags)) * is_trainable
            grad += settings.l2_penalty * params
            moment1 = 0.8 * moment1 + 0.2 * grad
            moment2 = 0.9 * moment2 + 0.1 * grad**2
            denom = np.sqrt(moment2 / (1 - 0.9**step)) + 1e-8
            params = params - settings.learning_rate * moment1 / (1 - 0.8**step) / denom
        weights = np.zeros((n_features, N_TAGS), np.float32)
        weights[seen_ids] = params[:-N_TAGS]
        return cls(weights, params[-N_TAGS:])

    def emissions(self, features: np.ndarray, end_mask: np.ndarray) -> np.ndarray:
        """Compute the emission score for every token and tag."""
        scores = self.weights.take(features[0], axis=0)
        for template in features[1:]:
            scores += self.weights.take(template, axis=0)
        scores[end_mask] = _END_TRANSITION_SCORES
        return scores

    def gradient(
        self, features: np.ndarray, end_mask: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute expected minus observed feature and transition counts using forward-backward."""
        lengths = np.diff(np.flatnonzero(end_mask), prepend=-1)
        # Short sequences are padded with end tokens, which contribute equally to both counts.
        seq_idx, position = np.nonzero(np.arange(lengths.max()) < lengths[:, None])
        scores = self.emissions(features, end_mask)
        potentials = np.tile(
            np.exp(_END_TRANSITION_SCORES), (lengths.max() + 1, len(lengths), 1)
        )
        potentials[position + 1, seq_idx] = np.exp(scores - scores[:, [OUTSIDE]])
        exp_transitions = np.exp(self.transitions)
        ones = np.ones((N_TAGS, 1))

        forward = potentials.copy()
        backward = np.ones_like(potentials)
        for t in range(1, len(potentials)):
            incoming = forward[t - 1] @ exp_transitions
            potentials[t] /= (incoming * potentials[t]) @ ones
            forward[t] = incoming * potentials[t]
        expected = np.zeros_like(exp_transitions)
        for t in range(len(potentials) - 1, 0, -1):
            weighted_backward = potentials[t] * backward[t]
            backward[t - 1] = weighted_backward @ exp_transitions.T
            expected += exp_transitions * (forward[t - 1].T @ weighted_backward)

        padded = np.full(potentials.shape[:2], OUTSIDE)
        padded[position + 1, seq_idx] = tags
        observed = np.bincount(
            (padded[:-1] * N_TAGS + padded[1:]).ravel(), minlength=N_TAGS**2
        )
        errors = (forward * backward)[position + 1, seq_idx] - np.eye(N_TAGS)[tags]
        grads_by_tag = [
            np.bincount(
                features.ravel(), np.tile(error, len(features)), len(self.weights)
            )
            for error in errors.T
        ]
        return np.stack(grads_by_tag, axis=1), expected - observed.reshape(
            N_TAGS, N_TAGS
        )

    def decode(self, features: np.ndarray, end_mask: np.ndarray) -> np.ndarray:
        """Return the most likely tags, running Viterbi only where a non-outside tag is possible."""
        scores = self.emissions(features, end_mask)
        tags = np.full(len(scores), OUTSIDE, np.int8)
        boundaries = np.diff(self._contested(scores), prepend=False, append=False)
        for start, end in np.flatnonzero(boundaries).reshape(-1, 2).tolist():
            tags[start:end] = self._viterbi(scores[start:end])
        return tags

    def _contested(self, scores: np.ndarray) -> np.ndarray:
        """Flag tokens in any span that could outscore all-outside under best-case transitions."""
        relative = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        max_inner = relative[1:, 1:].max()
        boundary_score = (
            relative[OUTSIDE, 1:].max() + relative[1:, OUTSIDE].max() - max_inner
        )
        gains = (
            np.maximum(scores[:, BEGIN], scores[:, INSIDE])
            - scores[:, OUTSIDE]
            + max_inner
        )
        sums = np.append(0.0, np.cumsum(gains, dtype=np.float64))
        max_gain = np.maximum.accumulate(sums[:0:-1])[::-1] - np.minimum.accumulate(
            sums[:-1]
        )
        return max_gain + boundary_score > -0.01

    def _viterbi(self, scores: np.ndarray) -> list[int]:
        """Return the highest-scoring tag sequence for a span between two outside tokens."""
        best_scores = self.transitions[OUTSIDE] + scores[0]
        backpointers = []
        for emission in scores[1:]:
            candidates = best_scores[:, None] + self.transitions
            backpointers.append(candidates.argmax(axis=0))
            best_scores = candidates.max(axis=0) + emission
        path = [(best_scores + self.transitions[:, OUTSIDE]).argmax()]
        for backpointer in reversed(backpointers):
            path.append(backpointer[path[-1]])
        return path[::-1]
