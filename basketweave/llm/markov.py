"""The scaled forward-backward algorithm for a hidden Markov model (Rabiner, 1989), over one block of sequences.

All sequences in a block are processed together, longest first, so each time step takes a few matrix
operations regardless of the number of sequences. No sequence is truncated or padded.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from basketweave.llm.arrays import run_indices, concat_ranges

# Initialisation: states per group, Dirichlet concentration of within-group transitions, and the
# probability mass spread uniformly over all states so that a group can be left.
TEAM_SIZE = 4
TEAM_CONCENTRATION = 0.3
TEAM_LEAK = 0.05

# Pseudocount added to each state's emissions, split by overall symbol frequency, to avoid zero probabilities.
PRIOR_EMISSIONS = 500.0


class TimeMajorSequences(NamedTuple):
    """Sequences in time-major layout: the symbols of step ``t`` lie between ``bounds[t]`` and ``bounds[t + 1]``."""

    symbols: np.ndarray
    sequence: np.ndarray
    bounds: list[int]

    @classmethod
    def of(cls, symbols: np.ndarray, lengths: np.ndarray) -> TimeMajorSequences:
        """Build from concatenated sequences with the given positive ``lengths``."""
        longest_first = np.argsort(-lengths, kind="stable")
        n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        sequence_ids = longest_first[concat_ranges(0, n_active)]
        indices = (np.cumsum(lengths) - lengths)[sequence_ids] + run_indices(n_active)
        return cls(
            symbols[indices].astype(np.intp),
            sequence_ids,
            [0, *np.cumsum(n_active).tolist()],
        )


class ExpectedCounts(NamedTuple):
    """Expected counts shaped like ``HmmParameters``, plus the natural log-likelihood of the observed sequences."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray
    log_likelihood: np.ndarray

    def plus(self, other: ExpectedCounts) -> ExpectedCounts:
        return ExpectedCounts(*map(np.add, self, other))


class HmmParameters(NamedTuple):
    """The probabilities ``initial[state]``, ``transition[state, next state]`` and ``emission[symbol, state]``."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def first_guess(
        cls, frequencies: np.ndarray, n_states: int, seed: int
    ) -> HmmParameters:
        """Initialise each state's emissions to the overall symbol ``frequencies`` with random noise.

        Half of the states form groups with mostly internal transitions, which lets them learn word order.
        The rest start as singleton groups. Because transitions between groups are rare, long passages in
        one language or topic cause the groups to specialise.
        """
        rng = np.random.default_rng(seed)
        states = np.arange(n_states)
        group = np.where(states // TEAM_SIZE % 2, states, states - states % TEAM_SIZE)
        state_noise, group_noise = rng.lognormal(size=(2, len(frequencies), n_states))
        emission = frequencies[:, None] * state_noise * group_noise[:, group]
        within_group = rng.gamma(TEAM_CONCENTRATION, size=(n_states, n_states)) * (
            group[:, None] == group
        )
        transition = (1 - TEAM_LEAK) * _normalize(
            within_group, axis=1
        ) + TEAM_LEAK / n_states
        return cls(
            np.full(n_states, 1 / n_states), transition, _normalize(emission, axis=0)
        )

    @classmethod
    def from_counts(
        cls, counts: ExpectedCounts, frequencies: np.ndarray
    ) -> HmmParameters:
        """Run the Baum-Welch M-step with light smoothing."""
        emission = counts.emission + PRIOR_EMISSIONS * frequencies[:, None]
        return cls(
            _normalize(counts.initial + 1, 0),
            _normalize(counts.transition + 1, 1),
            _normalize(emission, 0),
        )

    def log_likelihoods(self, batch: TimeMajorSequences) -> np.ndarray:
        """Return each sequence's natural log-likelihood, marginalised over all state paths."""
        scales = np.concatenate([scale for _, scale in self._forward(batch)])
        return np.bincount(batch.sequence, np.log(scales))

    def expected_counts(self, batch: TimeMajorSequences) -> ExpectedCounts:
        """Run the Baum-Welch E-step. The recursions use single precision; the sums use double precision."""
        params = HmmParameters(
            *(probabilities.astype(np.float32) for probabilities in self)
        )
        steps = list(pairwise(batch.bounds))
        alphas, scales = map(list, zip(*params._forward(batch)))
        posterior = np.empty((len(self.initial), len(batch.symbols)), np.float32)
        xi_sum = np.zeros_like(self.transition)
        weighted_beta = np.empty((0, len(self.initial)), np.float32)
        for (start, end), scale in zip(reversed(steps), reversed(scales)):
            alpha = alphas.pop()
            xi_sum += alpha[: len(weighted_beta)].T @ weighted_beta
            beta = np.ones_like(alpha)
            np.matmul(
                weighted_beta, params.transition.T, out=beta[: len(weighted_beta)]
            )
            posterior[:, start:end] = (alpha * beta).T
            weighted_beta = params.emission.take(batch.symbols[start:end], axis=0)
            weighted_beta *= beta
            weighted_beta /= scale[:, None]
        emission = np.stack(
            [
                np.bincount(batch.symbols, gamma, len(self.emission))
                for gamma in posterior
            ],
            axis=1,
        )
        initial = posterior[:, : batch.bounds[1]].sum(axis=1, dtype=float)
        return ExpectedCounts(
            initial,
            xi_sum * self.transition,
            emission,
            np.log(np.concatenate(scales)).sum(dtype=float),
        )

    def _forward(
        self, batch: TimeMajorSequences
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each time step, yield P(state | symbols so far) and the scale factor P(symbol | previous symbols)."""
        predicted = np.tile(self.initial, (batch.bounds[1], 1))
        ones = np.ones_like(self.initial)
        for start, end in pairwise(batch.bounds):
            alpha = self.emission.take(batch.symbols[start:end], axis=0)
            alpha *= predicted[: end - start]
            scale = alpha @ ones
            alpha /= scale[:, None]
            yield alpha, scale
            predicted = alpha @ self.transition


def _normalize(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
