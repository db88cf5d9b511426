"""The forward-backward algorithm for hidden Markov models, vectorized over the sequences in a task.

Sequences are passed as a flat array of symbols and an array of lengths. They are packed in
time-major order, longest first, so each step is one matrix product over all active sequences.

Long sequences are split into spans that are processed in parallel. The product of a span's step
matrices is its transfer matrix, and chaining these gives each span its forward and backward
boundary values. Results match those of the unsplit sequence, in a bounded number of steps. If both
ends of a span have mixed (no longer depend on their initial state, within rounding error), the
transfer matrix is computed from the ends alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from wordlean.llm.batches import (
    size_bounded_slices,
    counts_to_offsets,
    run_starts,
    expand_group_indices,
)

_TOKENS_AT_ONCE = 1 << 19
_SPAN = 2048
_SPAN_END = 96
_ROUNDING = 1e-13
_STEPS_PER_SCALING = 8
_TOKENS_PER_TALLY = 1 << 12
_PRIOR_TOKENS_PER_SYMBOL = 0.1


def _batch_by_time_step(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple]:
    """Yield each batch's symbols in time-major order, sequence indices and per-step slices."""
    by_length = np.argsort(-lengths, kind="stable")
    for batch_slice in size_bounded_slices(lengths[by_length], _TOKENS_AT_ONCE):
        batch = by_length[batch_slice]
        n_active = len(batch) - np.cumsum(np.bincount(lengths[batch]))[:-1]
        offsets, boundaries = starts[batch], [
            *run_starts(n_active).tolist(),
            len(n_active),
        ]
        chunks = [
            symbols.take(
                np.add.outer(np.arange(t, t_end), offsets[: n_active[t]]).ravel()
            )
            for t, t_end in pairwise(boundaries)
        ]
        steps = [
            slice(*bounds) for bounds in pairwise(counts_to_offsets(n_active).tolist())
        ]
        yield np.concatenate(chunks, dtype=np.intp), batch, steps


def _has_mixed(products: np.ndarray) -> np.ndarray:
    """Return whether each matrix maps every initial state to the same distribution."""
    normalized = products / products.sum(axis=2, keepdims=True).clip(
        np.finfo(float).tiny
    )
    return np.isclose(normalized, normalized[:, :1], rtol=_ROUNDING, atol=0).all(
        axis=(1, 2)
    )


def _accumulate_by_symbol(sums: np.ndarray, obs: np.ndarray, rows: np.ndarray) -> None:
    """Scatter-add ``rows`` into ``sums`` by symbol. A complex view adds two columns at a time."""
    if rows.shape[1] % 2 == 0:
        sums = sums.view(complex)
        rows = rows.view(complex)
    for start in range(0, len(obs), _TOKENS_PER_TALLY):
        chunk = slice(start, min(start + _TOKENS_PER_TALLY, len(obs)))
        for column in range(rows.shape[1]):
            np.add.at(sums[:, column], obs[chunk], rows[chunk, column])


@dataclass(frozen=True)
class _Spans:
    """Consecutive sequence segments. ``owners`` holds the sequence index of each span.

    ``priors`` is the distribution of a span's first state, given all earlier symbols. ``futures``
    is the probability of all later symbols given the state after the span, normalized by their
    overall probability.
    """

    owners: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    is_first: np.ndarray
    goes_on: np.ndarray
    priors: np.ndarray
    futures: np.ndarray


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with ``start[state]``, ``transitions[state, next]`` and ``emissions[symbol, state]``."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def near(cls, unigram: np.ndarray, n_states: int) -> HiddenMarkovModel:
        """Initialize a model with sticky transitions and emissions perturbed from ``unigram``."""
        rng = np.random.default_rng(0)
        emissions = unigram[:, None] * rng.gamma(1.0, size=(len(unigram), n_states))
        transitions = 0.8 * np.eye(n_states) + 0.2 * rng.dirichlet(
            np.ones(n_states), n_states
        )
        return cls(
            np.full(n_states, 1 / n_states),
            transitions,
            emissions / emissions.sum(axis=0),
        )

    def _products(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Compute the normalized transfer matrix of each segment.

        Entry ``[i, j]`` is proportional to the joint probability of the segment's symbols and next
        state ``j``, given initial state ``i``.
        """
        n_states = len(self.start)
        transfers = np.empty((len(starts), n_states, n_states))
        ones = np.ones(n_states)
        for obs, batch, steps in _batch_by_time_step(symbols, starts, sizes):
            products = np.repeat(np.eye(n_states)[:, None], len(batch), axis=1)
            for t, step in enumerate(steps):
                emission_probs = self.emissions.take(obs[step], axis=0)
                active = products[:, : len(emission_probs)]
                if t % _STEPS_PER_SCALING == 0:
                    emission_probs /= (active[0] @ ones)[:, None]
                np.matmul(active * emission_probs, self.transitions, out=active)
            transfers[batch] = products.swapaxes(0, 1)
        return transfers / transfers.sum(axis=(1, 2), keepdims=True)

    def _transfers(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Compute the same matrices as ``_products``, skipping a segment's middle where possible.

        When both ends have mixed, the middle only contributes a scale factor.
        """
        end_sizes = np.minimum(sizes // 2, _SPAN_END).clip(1)
        heads = self._products(symbols, starts, end_sizes)
        tails = self._products(symbols, starts + sizes - end_sizes, end_sizes)
        transfers = heads @ tails
        unmixed = ~(_has_mixed(heads) & _has_mixed(tails))
        transfers[unmixed] = self._products(symbols, starts[unmixed], sizes[unmixed])
        return transfers

    def _spans(self, symbols: np.ndarray, lengths: np.ndarray) -> _Spans:
        """Split sequences into spans and propagate forward and backward values between them."""
        n_spans = -(-lengths // _SPAN)
        seq_ids, ordinals = expand_group_indices(n_spans)
        starts = counts_to_offsets(lengths)[seq_ids] + ordinals * _SPAN
        sizes = np.minimum(lengths[seq_ids] - ordinals * _SPAN, _SPAN)
        priors = np.tile(self.start, (len(seq_ids), 1))
        suffix_probs = np.ones_like(priors)

        split_spans = np.flatnonzero(n_spans[seq_ids] > 1)
        transfers = dict(
            zip(
                split_spans,
                self._transfers(symbols, starts[split_spans], sizes[split_spans]),
            )
        )
        continuations = np.flatnonzero(ordinals)
        for span in continuations:
            forward = priors[span - 1] @ transfers[span - 1]
            priors[span] = forward / forward.sum()
        for span in continuations[::-1]:
            backward = transfers[span] @ suffix_probs[span]
            suffix_probs[span - 1] = backward / (priors[span] @ backward)
        has_next = ordinals < n_spans[seq_ids] - 1
        return _Spans(
            seq_ids, starts, sizes, ordinals == 0, has_next, priors, suffix_probs
        )

    def _forward(self, symbols: np.ndarray, spans: _Spans) -> Iterator[tuple]:
        """Run the forward pass over each batch from ``_batch_by_time_step``.

        Yields the batch tuple extended with alphas, last-token indices, scaling factors and
        log10-likelihoods. An alpha is the joint probability of a state and the symbols so far.
        Alphas are normalized every few steps to prevent underflow. Their buffer is overwritten by
        the next batch.
        """
        ones = np.ones(len(self.start))
        alphas = np.empty((min(len(symbols), max(_TOKENS_AT_ONCE, _SPAN)), len(ones)))
        for obs, batch, steps in _batch_by_time_step(
            symbols, spans.starts, spans.sizes
        ):
            prior = spans.priors[batch]
            scalings = {}
            log_scales = np.zeros(len(batch))
            for t, step in enumerate(steps):
                emission_probs = self.emissions.take(obs[step], axis=0)
                alpha = np.multiply(
                    emission_probs, prior[: len(emission_probs)], out=alphas[step]
                )
                if t % _STEPS_PER_SCALING == 0:
                    scale = alpha @ ones
                    scalings[step.start] = 1 / scale[:, None]
                    alpha *= scalings[step.start]
                    log_scales[: len(scale)] += np.log10(scale)
                prior = alpha @ self.transitions
            last_idx = np.array([step.start for step in steps])[spans.sizes[batch] - 1]
            last_idx += np.arange(len(batch))
            yield obs, batch, steps, alphas, last_idx, scalings, log_scales + np.log10(
                alphas[last_idx] @ ones
            )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10-likelihood of each full sequence."""
        spans = self._spans(symbols, lengths)
        totals = np.zeros(len(lengths))
        for _, batch, *_, log_probs in self._forward(symbols, spans):
            np.add.at(totals, spans.owners[batch], log_probs)
        return totals

    def expected_counts(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Run the exact E-step on full sequences and return expected counts and log10-likelihood.

        Counts have one column per state, with rows for ``emissions``, ``transitions`` and ``start``
        stacked in that order.
        """
        n_symbols, n_states = self.emissions.shape
        counts = np.zeros((n_symbols + n_states + 1, n_states))
        log_likelihood = 0.0
        spans = self._spans(symbols, lengths)
        transition_sums = np.zeros_like(self.transitions)
        transitions_t = self.transitions.T.copy()
        for obs, batch, steps, alphas, last_idx, scalings, log_probs in self._forward(
            symbols, spans
        ):
            suffix_probs = spans.futures[batch]
            has_next = spans.goes_on[batch]
            suffix_probs /= (suffix_probs @ transitions_t * alphas[last_idx]).sum(
                axis=1, keepdims=True
            )
            transition_sums += alphas[last_idx[has_next]].T @ suffix_probs[has_next]
            betas = suffix_probs @ transitions_t
            weighted_beta = suffix_probs[:0]
            # Backward pass: overwrite each step's alphas with the posterior state probabilities.
            for step in reversed(steps):
                alpha = alphas[step]
                np.matmul(weighted_beta, transitions_t, out=betas[: len(weighted_beta)])
                transition_sums += alpha[: len(weighted_beta)].T @ weighted_beta
                weighted_beta = self.emissions.take(obs[step], axis=0)
                beta = betas[: len(alpha)]
                alpha *= beta
                weighted_beta *= beta
                if step.start in scalings:
                    weighted_beta *= scalings[step.start]
            _accumulate_by_symbol(counts, obs, alphas)
            counts[-1] += spans.is_first[batch] @ alphas[steps[0]]
            log_likelihood += log_probs.sum()
        counts[n_symbols:-1] = transition_sums * self.transitions
        return counts, log_likelihood

    @classmethod
    def from_counts(cls, counts: np.ndarray, unigram: np.ndarray) -> HiddenMarkovModel:
        """Run the M-step, smoothing emissions towards ``unigram`` to avoid zero probabilities."""
        n_symbols = len(unigram)
        emissions = (
            counts[:n_symbols] + _PRIOR_TOKENS_PER_SYMBOL * n_symbols * unigram[:, None]
        )
        state_probs = counts[n_symbols:] + 1 / counts.shape[1]
        state_probs /= state_probs.sum(axis=1, keepdims=True)
        return cls(state_probs[-1], state_probs[:-1], emissions / emissions.sum(axis=0))
