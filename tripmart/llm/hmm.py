"""Forward-backward algorithm for hidden Markov models (Rabiner, 1989), vectorized over sequences.

Sequences are passed as one concatenated array of symbols, with their lengths. None may be empty.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tripmart.llm.batches import concat_ranges

_SELF_TRANSITION_PROB = 0.95
_PRIOR_TOKENS = 2.0


@dataclass(frozen=True)
class Chain:
    """The HMM parameters whose size does not depend on the vocabulary."""

    initial: np.ndarray  # indexed by [state]
    transition: np.ndarray  # indexed by [from_state, to_state]
    usage: np.ndarray  # fraction of all tokens emitted by each state

    @classmethod
    def slow(cls, n_states: int) -> "Chain":
        """Initialize training with uniform states and a high self-transition probability."""
        uniform = np.full(n_states, 1 / n_states)
        return cls(
            uniform,
            _SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - _SELF_TRANSITION_PROB) / n_states,
            uniform,
        )

    @classmethod
    def estimated(cls, counts: np.ndarray) -> "Chain":
        """Estimate a chain from the summed initial-state and transition ``expected_counts``."""
        probs = _normalize(counts + 0.1, 1)
        return cls(probs[0], probs[1:], _normalize(counts.sum(axis=0) + 0.1, 0))

    def state_shares(self, emission_counts: np.ndarray) -> np.ndarray:
        """Estimate P(state | symbol) from the expected emission counts.

        Smooths towards the overall state distribution so a rare symbol is not tied to one state.
        """
        return _normalize(
            emission_counts.reshape(-1, len(self.usage)) + _PRIOR_TOKENS * self.usage, 1
        )


@dataclass(frozen=True)
class Hmm:
    initial: np.ndarray  # indexed by [state]
    transition: np.ndarray  # indexed by [from_state, to_state]
    emission: np.ndarray  # indexed by [symbol, state]

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        packed, batch_sizes, order = _pack_sequences(symbols, lengths)
        totals = np.zeros(len(lengths))
        for _, _, scale in self._forward(packed, batch_sizes):
            totals[: len(scale)] += np.log10(scale)
        return totals[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute expected counts (the Baum-Welch E-step), with one column per state.

        Rows hold the emission counts for each symbol, then the initial-state counts, then the
        transition counts from each state.
        """
        packed, batch_sizes, _ = _pack_sequences(symbols, lengths)
        model = Hmm(
            *[
                p.astype(np.float32)
                for p in (self.initial, self.transition, self.emission)
            ]
        )
        steps = list(model._forward(packed, batch_sizes))
        posteriors = np.empty((len(self.initial), len(packed)), np.float32)
        transition_sums = np.zeros_like(self.transition)
        weighted_backward = model.emission[:0]
        end = len(packed)
        for state_probs, emission_probs, scale in reversed(steps):
            n_continuing = len(weighted_backward)
            transition_sums += state_probs[:n_continuing].T @ weighted_backward
            backward = weighted_backward @ model.transition.T
            state_probs[:n_continuing] *= backward
            posteriors[:, end - len(state_probs) : end] = state_probs.T
            weighted_backward = emission_probs / scale[:, None]
            end = end - len(state_probs)
            weighted_backward[:n_continuing] *= backward
        emission_counts = [
            np.bincount(packed, weights, len(self.emission)) for weights in posteriors
        ]
        initial_counts = posteriors[:, : len(lengths)].sum(axis=1)
        return np.vstack(
            [
                np.transpose(emission_counts),
                initial_counts,
                transition_sums * self.transition,
            ]
        )

    def _forward(
        self, packed: np.ndarray, batch_sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's filtered state distribution, emission probabilities and scale."""
        prior = self.initial[None, :]
        ones = np.ones_like(self.initial)
        offset = 0
        for batch_size in batch_sizes.tolist():
            emission_probs = self.emission.take(
                packed[offset : offset + batch_size], axis=0
            )
            state_probs = prior[:batch_size] * emission_probs
            scale = state_probs @ ones
            state_probs /= scale[:, None]
            prior = state_probs @ self.transition
            offset = offset + batch_size
            yield state_probs, emission_probs, scale


def _pack_sequences(symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pack the symbols in time-major order, longest sequence first.

    Also returns the number of active sequences at each step and the sequence sort order.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    steps = np.arange(lengths.max())
    batch_sizes = np.searchsorted(-lengths[order], -steps)
    packed = symbols[
        starts[concat_ranges(0, batch_sizes)] + np.repeat(steps, batch_sizes)
    ]
    return packed.astype(np.intp), batch_sizes, order


def _normalize(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
