"""Viterbi segmentation, formulated so that the chunks of a text can be processed independently.

The state at a boundary between two characters is the piece covering the preceding character. A
chunk's transfer matrix holds the best score from each entry state to each exit state. The max-plus
product is associative and combines the matrices of adjacent chunks into one matrix for both.

A unigram model scores each transition by its piece. BPE has no such scores, but its output is the
only segmentation in which every pair of adjacent pieces, encoded in isolation, yields the same
pair. Scoring those transitions 0 and all others minus infinity makes the best path match BPE exactly.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache, reduce

import numpy as np

from riskloom.llm.piece_model import PieceModel

# SentencePiece scores an out-of-vocabulary character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
MAX_CACHED_STEPS = 200_000

LatticeState = tuple[int, str]


class PieceLattice:
    """Lattice of the possible segmentations of normalised text into a model's pieces."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.longest = max(map(len, model.scores))
        self._inner_pairs = {
            p[i : i + 2] for p in model.scores for i in range(len(p) - 1)
        }
        self._unknown_score = min(model.scores.values()) - UNKNOWN_PENALTY
        self._step = lru_cache(MAX_CACHED_STEPS)(self._step_score)

    def __reduce__(self):
        return type(self), (self.model,)

    def states(self, text: str, boundary: int) -> list[LatticeState]:
        """Return ``(end, piece)`` for each piece that starts before the boundary and reaches it."""
        if boundary == 0:
            return [(0, "")]
        return [
            (start + len(piece), piece)
            for start in range(max(boundary - self.longest, 0), boundary)
            for piece in self._pieces_at(text, start)
            if start + len(piece) >= boundary
        ]

    def transfer(self, text: str, start: int, stop: int) -> np.ndarray:
        """Compute the transfer matrix of ``text[start:stop]``, up to an additive constant.

        Requires ``longest`` characters of context. All paths converge at a cut point, a position
        between two characters that no piece spans. The text between the first and last cut points
        adds the same score to every path and is skipped.
        """
        entry_states = self.states(text, start)
        unreachable = np.full(len(entry_states), -np.inf)
        best_scores = defaultdict(dict)
        for row, (end, piece) in enumerate(entry_states):
            best_scores[end][piece] = np.where(
                np.arange(len(entry_states)) == row, 0.0, unreachable
            )

        def run_forward_pass(positions: range) -> None:
            for position in positions:
                incoming = best_scores.pop(position, {})
                for piece in self._pieces_at(text, position):
                    transitions = (
                        (best, self._step(previous, piece))
                        for previous, best in incoming.items()
                    )
                    if candidates := [
                        best + score for best, score in transitions if score > -np.inf
                    ]:
                        best_scores[position + len(piece)][piece] = reduce(
                            np.maximum, candidates
                        )

        def is_cut_point(position: int) -> bool:
            return (
                position == 0
                or text[position - 1 : position + 1] not in self._inner_pairs
            )

        first_cut = next(filter(is_cut_point, range(start, stop)), stop)
        run_forward_pass(range(start, first_cut))
        if first_cut < stop:
            last_cut = next(filter(is_cut_point, reversed(range(stop))))
            best_scores[last_cut] = {
                "": reduce(np.maximum, best_scores[first_cut].values(), unreachable)
            }
            run_forward_pass(range(last_cut, stop))
        exit_states = self.states(text, stop)
        return np.stack(
            [best_scores[end].get(piece, unreachable) for end, piece in exit_states],
            axis=1,
        )

    def _pieces_at(self, text: str, start: int) -> list[str]:
        """Return the pieces at ``start``. Byte fallback makes any single character a valid piece."""
        lookahead = text[start : start + self.longest]
        prefixes = (lookahead[:length] for length in range(2, len(lookahead) + 1))
        return [
            lookahead[0],
            *(piece for piece in prefixes if piece in self.model.scores),
        ]

    def _step_score(self, previous: str, piece: str) -> float:
        if not self.model.is_bpe:
            return self.model.scores.get(piece, self._unknown_score)
        in_vocab = [part for part in (previous, piece) if part in self.model.scores]
        return (
            0.0
            if self.model.verbatim.encode("".join(in_vocab), out_type=str) == in_vocab
            else -np.inf
        )


def max_plus_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in the max-plus semiring: max replaces sum, and sum replaces product."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_boundary_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state before each chunk and after the last one.

    The up-sweep multiplies adjacent matrices pairwise in a balanced tree. The down-sweep uses the
    states on either side of each pair to determine the state between its two matrices.
    """
    if len(matrices) == 1:
        return [0, int(matrices[0][0].argmax())]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = find_boundary_states(
        [*(max_plus_matmul(*pair) for pair in pairs), *matrices[2 * len(pairs) :]]
    )
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [
            entry_state,
            int((left[entry_state] + right[:, exit_state]).argmax()),
        ]
    return states + outer_states[len(pairs) :]
