"""A hidden Markov model over integer symbols: scaled forward and backward passes, and the M-step.

The passes are vectorized over many sequence spans. Spans are sorted by length and packed in
time-major order, so each time step is one small matrix product over all active spans.

Splitting a long sequence into spans does not change the results. Each span is first reduced to a
transfer matrix, and chaining these gives the forward and backward messages at span boundaries.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from dockledger.llm.arrays import lengths_to_offsets, expand_run_lengths

# Pseudo-observations that shrink each symbol's state distribution towards overall state occupancy.
_SHRINKAGE = 2.0
# Added to every initial and transition count to avoid zero probabilities.
_PSEUDO_COUNT = 0.1
# Span length bounds the time steps in a pass, and symbols per batch bounds its memory use.
SPAN_LENGTH = 2048
_SYMBOLS_PER_BATCH = 2**18


class _PackedBatch(NamedTuple):
    """Spans packed in time-major order. Time step ``i`` occupies ``steps[i]:steps[i + 1]``.

    ``spans`` holds span indices, longest first, and ``ends`` the offset of each span's last symbol.
    """

    spans: np.ndarray
    ends: np.ndarray
    steps: np.ndarray
    symbols: np.ndarray


class HiddenMarkov(NamedTuple):
    """HMM probabilities, or their expected counts. States are on the last axis."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def seeded(cls, frequencies: np.ndarray, n_states: int, seed: int) -> Self:
        """Initialize a model with sticky states and randomly perturbed symbol frequencies.

        Sticky states pool evidence across many words, so they diverge within a few iterations.
        """
        noise = np.random.default_rng(seed).gamma(
            2.0, size=(len(frequencies), n_states)
        )
        emission = frequencies[:, None] * noise
        transition = 0.98 * np.eye(n_states) + 0.02 / n_states
        return cls(
            np.full(n_states, 1 / n_states), transition, emission / emission.sum(axis=0)
        )

    @classmethod
    def from_table(cls, table: np.ndarray) -> Self:
        """Split a table into views: one initial row, then one row per state and one per symbol."""
        n_states = table.shape[1]
        return cls(table[0], table[1 : n_states + 1], table[n_states + 1 :])

    def empty_table(self) -> np.ndarray:
        """Return a zero-filled table in the layout that `from_table` expects."""
        return np.zeros(
            (1 + len(self.transition) + len(self.emission), len(self.initial))
        )

    def normalized(self, frequencies: np.ndarray) -> Self:
        """Smooth and normalize expected counts. With one state, emissions match ``frequencies``."""
        initial = self.initial + _PSEUDO_COUNT
        transition = self.transition + _PSEUDO_COUNT
        occupancy = self.emission.sum(axis=0) + _PSEUDO_COUNT
        smoothed_counts = self.emission + _SHRINKAGE * occupancy / occupancy.sum()
        emission = (
            smoothed_counts * (frequencies / smoothed_counts.sum(axis=1))[:, None]
        )
        return type(self)(
            initial / initial.sum(),
            transition / transition.sum(axis=1, keepdims=True),
            emission / emission.sum(axis=0),
        )

    def log10_likelihoods(
        self, symbols: np.ndarray, lengths: np.ndarray, span_length: int = SPAN_LENGTH
    ) -> np.ndarray:
        """Return each concatenated sequence's exact log10 likelihood over all state paths."""
        sequence_ids, span_sizes, has_next = _split_into_spans(lengths, span_length)
        priors, _ = self._across_seams(symbols, span_sizes, has_next)
        log_likelihoods = np.zeros(len(span_sizes))
        for batch in _pack_batches(symbols, span_sizes):
            _, scales = self._forward(batch, priors[batch.spans])
            _, span_indices = expand_run_lengths(np.diff(batch.steps))
            log_likelihoods[batch.spans] = np.bincount(span_indices, np.log10(scales))
        return np.bincount(sequence_ids, log_likelihoods, len(lengths))

    def add_expected_counts(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        counts: Self,
        span_length: int = SPAN_LENGTH,
    ) -> None:
        """Run the Baum-Welch E-step, adding the expected counts to ``counts`` in place."""
        _, span_sizes, has_next = _split_into_spans(lengths, span_length)
        priors, betas = self._across_seams(symbols, span_sizes, has_next)
        is_first_span = ~np.roll(has_next, 1)
        for batch in _pack_batches(symbols, span_sizes):
            beliefs, _ = self._forward(batch, priors[batch.spans])
            transitions = self._smooth(
                batch, beliefs, betas[batch.spans], has_next[batch.spans]
            )
            counts.initial[:] += (
                is_first_span[batch.spans] @ beliefs[: len(batch.spans)]
            )
            counts.transition[:] += transitions
            for state, probs in enumerate(beliefs.T):
                counts.emission[:, state] += np.bincount(
                    batch.symbols, probs, len(self.emission)
                )

    def _forward(
        self, batch: _PackedBatch, priors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass, returning each position's normalized beliefs and scaling factor."""
        beliefs = self.emission.take(batch.symbols, axis=0)
        scales = np.empty(len(batch.symbols))
        ones = np.ones(len(self.initial))
        for start, stop in pairwise(batch.steps.tolist()):
            belief = beliefs[start:stop]
            belief *= priors[: stop - start]
            scales[start:stop] = scale = belief.dot(ones)
            belief /= scale[:, None]
            priors = belief.dot(self.transition)
        return beliefs, scales

    def _smooth(
        self,
        batch: _PackedBatch,
        beliefs: np.ndarray,
        betas: np.ndarray,
        has_next: np.ndarray,
    ) -> np.ndarray:
        """Smooth ``beliefs`` into posteriors in place and return expected transition counts."""
        last_beliefs = beliefs[batch.ends]
        transposed = self.transition.T.copy()
        betas = betas / (last_beliefs @ self.transition * betas).sum(
            axis=1, keepdims=True
        )
        transition_weights = last_beliefs[has_next].T @ betas[has_next]
        beliefs[batch.ends] = last_beliefs * (betas @ transposed)
        offsets = batch.steps.tolist()
        for prev_start, start, stop in reversed(
            list(zip(offsets, offsets[1:], offsets[2:]))
        ):
            prev_beliefs = beliefs[prev_start : prev_start + stop - start]
            ratios = beliefs[start:stop] / prev_beliefs.dot(self.transition)
            transition_weights += prev_beliefs.T.dot(ratios)
            prev_beliefs *= ratios.dot(transposed)
        return transition_weights * self.transition

    def _across_seams(
        self, symbols: np.ndarray, span_sizes: np.ndarray, has_next: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return P(first state | prefix) and scaled P(suffix | next state) for each span."""
        priors = np.tile(self.initial, (len(span_sizes), 1))
        betas = np.ones_like(priors)
        boundaries = np.flatnonzero(has_next)
        is_split = has_next | np.roll(has_next, 1)
        matrices = self._transfers(
            symbols[np.repeat(is_split, span_sizes)], span_sizes[is_split]
        )
        transfers = dict(zip(np.flatnonzero(is_split), matrices))
        for boundary in boundaries:
            prior = priors[boundary] @ transfers[boundary]
            priors[boundary + 1] = prior / prior.sum()
        for boundary in boundaries[::-1]:
            beta = transfers[boundary + 1] @ betas[boundary + 1]
            betas[boundary] = beta / beta.sum()
        return priors, betas

    def _transfers(self, symbols: np.ndarray, span_sizes: np.ndarray) -> np.ndarray:
        """Return each span's scaled transfer matrix, P(symbols, next state | first state)."""
        n_states = len(self.initial)
        transfers = np.empty((len(span_sizes), n_states, n_states))
        ones = np.ones(n_states * n_states)
        for batch in _pack_batches(symbols, span_sizes):
            matrices = np.tile(np.eye(n_states), (len(batch.spans), 1, 1))
            for start, stop in pairwise(batch.steps.tolist()):
                active = matrices[: stop - start]
                emissions = self.emission.take(batch.symbols[start:stop], axis=0)
                emissions /= active.reshape(stop - start, -1).dot(ones)[:, None]
                weighted = (active * emissions[:, None]).reshape(-1, n_states)
                weighted.dot(self.transition, out=active.reshape(-1, n_states))
            transfers[batch.spans] = matrices
        return transfers


def _split_into_spans(
    lengths: np.ndarray, span_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's sequence index, its size, and whether the sequence continues after it."""
    sequence_ids, positions = expand_run_lengths(-(-lengths // span_length))
    remaining = lengths[sequence_ids] - positions * span_length
    return sequence_ids, np.minimum(remaining, span_length), remaining > span_length


def _pack_batches(
    symbols: np.ndarray, span_sizes: np.ndarray
) -> Iterator[_PackedBatch]:
    """Batch spans of similar length together to minimize underfilled time steps."""
    starts = lengths_to_offsets(span_sizes)
    longest_first = np.argsort(-span_sizes, kind="stable")
    batch_ids = lengths_to_offsets(span_sizes[longest_first])[:-1] // _SYMBOLS_PER_BATCH
    for batch_id in np.unique(batch_ids):
        spans = longest_first[batch_ids == batch_id]
        n_active = len(spans) - np.cumsum(np.bincount(span_sizes[spans]))[:-1]
        offsets, (positions, rows) = lengths_to_offsets(n_active), expand_run_lengths(
            n_active
        )
        ends = offsets[span_sizes[spans] - 1] + np.arange(len(spans))
        yield _PackedBatch(
            spans,
            ends,
            offsets,
            symbols[starts[spans][rows] + positions].astype(np.intp),
        )
