"""A hidden Markov model over the lines of a chat transcript, with Viterbi decoding.

Each role has three states: a turn's opening line, a continuation line, and a blank line. State 0
covers blank lines before the first turn. Each line emits a few categorical features that are
conditionally independent given its state; the first is its length class, 0 for a blank line.

The meaning of a blank line depends on the transcript's layout. If every turn has a marker, it only
separates paragraphs; if markers can be missing and turns have no paragraphs, it signals a speaker
change. The states are therefore replicated per layout and a path stays within one layout, so
decoding also infers the layout.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

LEAD_IN = 0
OPENING, FURTHER, BLANK = 1, 2, 3
STATES_PER_ROLE = 3
# A transcript's layout is a bitmask of these flags.
HAS_PARAGRAPHS = 1
HAS_SEPARATORS = 2
LOSES_MARKERS = 4
NUM_LAYOUTS = 8


def viterbi(
    steps: Iterable[np.ndarray], start_state: int, end_state: int | None = None
) -> list[int]:
    """Return the best path, one state per step, given scores indexed by (layout, from, to).

    Path states are numbered across all layouts. ``start_state`` selects its state in every layout.
    """
    steps = iter(steps)
    first_scores = next(steps)
    num_states = first_scores.shape[-1]
    best = first_scores[..., start_state % num_states, :]
    backpointers = []
    for scores in steps:
        candidates = best[..., None] + scores
        backpointers.append(candidates.argmax(axis=-2))
        best = candidates.max(axis=-2)
    path = [int(best.argmax()) if end_state is None else end_state]
    for predecessors in reversed(backpointers):
        path.append(path[0] // num_states * num_states + predecessors.item(path[-1]))
    return path[::-1]


def compose_transfer_matrices(matrices: Iterable[np.ndarray]) -> np.ndarray:
    """Compose consecutive transfer matrices into one, using the max-plus product.

    A transfer matrix holds the best path's score and the number of turns it opens, each indexed
    by (layout, start state, end state).
    """
    matrices = iter(matrices)
    best, turn_counts = next(matrices)
    layout, start, end = np.indices(best.shape, sparse=True)
    for scores, new_turns in matrices:
        via = (best[:, :, None] + scores.swapaxes(1, 2)[:, None]).argmax(axis=3)
        best = best[layout, start, via] + scores[layout, via, end]
        turn_counts = turn_counts[layout, start, via] + new_turns[layout, via, end]
    return np.stack([best, turn_counts])


def _roles_and_kinds(num_states: int) -> tuple[np.ndarray, np.ndarray]:
    role, kind = np.divmod(np.arange(num_states) - 1, STATES_PER_ROLE)
    return role, kind + 1


def _smooth_counts(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    return (counts + prior) / (counts.sum(axis=1, keepdims=True) + 1)


@dataclass(frozen=True)
class TurnModel:
    """Transition (``moves``) and emission (``shows``) log-probabilities of the HMM.

    Transitions are indexed by (layout, state, next state).
    """

    roles: tuple[str, ...]
    speakers: tuple[str, ...]
    moves: np.ndarray
    shows: np.ndarray

    @classmethod
    def from_counts(
        cls,
        roles: tuple[str, ...],
        speakers: tuple[str, ...],
        transitions: np.ndarray,
        emissions: np.ndarray,
    ) -> "TurnModel":
        """Fit from transition counts, and emission counts by (feature, category, layout, state).

        Only an opening line can change the role, and the first one also carries the layout prior.
        Emissions of rare layouts are smoothed toward those pooled over all layouts, and an unseen
        category favours no state.
        """
        role, kind = _roles_and_kinds(transitions.shape[-1])
        prior = np.where(kind == OPENING, 0.1, role[:, None] == role)
        weights = (transitions + prior) * (prior > 0)
        layout_counts = transitions[:, LEAD_IN].sum(axis=1) + 0.1
        with np.errstate(divide="ignore"):
            log_transitions = np.log(weights / weights.sum(axis=2, keepdims=True))
        log_transitions[:, LEAD_IN, 1:] += np.log(layout_counts / layout_counts.sum())[
            :, None
        ]

        category_counts = emissions.sum(axis=(2, 3), keepdims=True)
        marginal = category_counts / np.maximum(
            category_counts.sum(axis=1, keepdims=True), 1
        )
        smoothed = _smooth_counts(
            emissions, _smooth_counts(emissions.sum(axis=2, keepdims=True), marginal)
        )
        log_emissions = np.log(
            np.where(category_counts > 0, smoothed, 1), dtype=np.float32
        )
        is_blank = np.arange(emissions.shape[1])[:, None, None] == 0
        log_emissions[0] = np.where(
            is_blank == (kind == BLANK), log_emissions[0], -np.inf
        )
        return cls(roles, speakers, log_transitions, log_emissions)

    def _steps(self, lines: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the summed transition and emission log-probabilities for each line."""
        emission_scores = self.shows[np.arange(lines.shape[1]), lines].sum(
            axis=1, dtype=float
        )
        return (self.moves + line_scores for line_scores in emission_scores[:, :, None])

    def best_path(
        self,
        lines: np.ndarray,
        start_state: int = LEAD_IN,
        end_state: int | None = None,
    ) -> list[int]:
        """Return the most likely states after ``start_state``, ending in ``end_state`` if set."""
        return viterbi(self._steps(lines), start_state, end_state)

    def passage(self, lines: np.ndarray) -> np.ndarray:
        """Return the transfer matrix of ``lines``, for :func:`compose_transfer_matrices`."""
        _, kind = _roles_and_kinds(self.moves.shape[-1])
        new_turns = np.broadcast_to(1.0 * (kind == OPENING), self.moves.shape)
        return compose_transfer_matrices(
            (scores, new_turns) for scores in self._steps(lines)
        )

    def turns(self, path: list[int]) -> list[tuple[int, str, int, int]]:
        """Split a path into (turns opened so far, role, 1-based first line, line count) tuples."""
        path = [state % self.moves.shape[-1] for state in path]
        turn_starts = [
            i for i, state in enumerate(path) if state % STATES_PER_ROLE == OPENING
        ]
        return [
            (
                turn_index,
                self.roles[(path[start] - 1) // STATES_PER_ROLE],
                start + 1,
                stop - start,
            )
            for turn_index, (start, stop) in enumerate(
                pairwise([0, *turn_starts, len(path)])
            )
            if stop > start and path[start] != LEAD_IN
        ]
