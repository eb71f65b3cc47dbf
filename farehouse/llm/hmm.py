"""The scaled forward-backward algorithm for a hidden Markov model, over a batch of sequences.

The recursions are vectorised across sequences, so one NumPy operation advances thousands of them.
Long sequences are split into segments that are batched the same way. Each segment's transfer matrix
propagates the state distribution exactly, so splitting does not affect the results.

NumPy is slow at broadcasting a factor over rows with only a few states. The steps therefore use
matrix products and arrays of equal shape, and rescale rows only every few steps.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from farehouse.llm.batches import RaggedArray, scatter_add_rows, lengths_to_offsets

SEGMENT_LENGTH = 1024
# Few sequences have tail segments, so shorter tails increase the batch size per step.
_TAIL_LENGTH = 256
# A product of this many symbol probabilities cannot underflow a double if each is above 1e-70.
_RESCALE_INTERVAL = 4
_TINY = np.finfo(float).tiny


@dataclass(frozen=True)
class Hmm:
    """HMM probabilities, or expected counts of the same shapes.

    Attributes:
        start: indexed by initial state.
        transition: indexed by state and next state.
        emission: indexed by symbol and state.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def stacked(self) -> np.ndarray:
        """Stack the three arrays into one matrix with a column per state."""
        return np.vstack([self.start, self.transition, self.emission])


def unstack_hmm(rows: np.ndarray) -> Hmm:
    """Rebuild an ``Hmm`` from the output of ``Hmm.stacked``."""
    n_states = rows.shape[1]
    return Hmm(rows[0], rows[1 : 1 + n_states], rows[1 + n_states :])


class _PackedSegments:
    """Segments sorted by descending length, with their symbols packed in time-major order.

    Attributes:
        firsts: the index of each segment's first symbol in ``symbols``; also its index in ``order``.
        lasts: the index of each segment's last symbol in ``symbols``.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        offsets = lengths_to_offsets(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
        self.steps = list(pairwise(offsets.tolist()))
        self.firsts = np.argsort(self.order)
        self.lasts = offsets[lengths - 1] + self.firsts
        self.symbols, starts = np.empty(offsets[-1], symbols.dtype), starts[self.order]
        for step, (start, stop) in enumerate(self.steps):
            self.symbols[start:stop] = symbols[step:][starts[: stop - start]]


class _ForwardBackward:
    """Runs the forward pass over packed segments, with an optional backward pass.

    Attributes:
        beliefs: the unnormalised state distribution at each symbol, given all symbols so far.
        log_chances: the log10 probability of each segment, given all earlier symbols.
    """

    def __init__(
        self, model: Hmm, segments: _PackedSegments, initial_probs: np.ndarray
    ):
        self.transition = model.transition
        self.segments = segments
        self.beliefs = model.emission.take(segments.symbols, axis=0)
        predicted = initial_probs[segments.order]
        ones = np.ones(len(model.start))
        log_scales = np.zeros(len(initial_probs))
        for step, (start, stop) in enumerate(segments.steps, 1):
            belief = self.beliefs[start:stop]
            belief *= predicted[: stop - start]
            if step % _RESCALE_INTERVAL == 0:
                scales = belief.dot(ones)
                belief /= scales[:, None]
                log_scales[: stop - start] += np.log10(scales)
            predicted = belief.dot(model.transition)
        self.log_chances = log_scales[segments.firsts] + np.log10(
            self.last_beliefs() @ ones
        )

    def last_beliefs(self) -> np.ndarray:
        return self.beliefs[self.segments.lasts]

    def go_backward(
        self, suffix_likelihoods: np.ndarray, has_next: np.ndarray
    ) -> np.ndarray:
        """Update ``beliefs`` to smoothed posteriors and return the expected transition counts.

        Args:
            suffix_likelihoods: the unnormalised likelihood of all symbols after each segment,
                indexed by next state.
            has_next: whether each segment is followed by more symbols.
        """
        alpha = self.last_beliefs()
        beta = suffix_likelihoods @ self.transition.T
        alpha /= (alpha * beta).sum(axis=1, keepdims=True)
        self.beliefs[self.segments.lasts] = alpha * beta
        transition_weights = alpha[has_next].T @ suffix_likelihoods[has_next]
        for (start, stop), (prev_start, _) in pairwise(reversed(self.segments.steps)):
            belief = self.beliefs[prev_start : prev_start + stop - start]
            ratios = belief.dot(self.transition)
            # Avoid 0 / 0 for unreachable states.
            ratios += _TINY
            np.divide(self.beliefs[start:stop], ratios, out=ratios)
            transition_weights += belief.T.dot(ratios)
            belief *= ratios.dot(self.transition.T)
        return transition_weights * self.transition


class _SegmentedSequences:
    """Splits each non-empty sequence into a head and any tail segments and runs the forward pass.

    Only tails need a transfer matrix, which costs as much as one forward pass per state.

    Attributes:
        owners: the sequence index of each tail segment.
    """

    def __init__(self, model: Hmm, sequences: RaggedArray, length: int):
        symbols, offsets = sequences
        head_lengths = np.minimum(length, sequences.lengths)
        tail_length = min(length, _TAIL_LENGTH)
        heads = _PackedSegments(symbols, offsets[:-1], head_lengths)
        self.heads = _ForwardBackward(
            model, heads, np.tile(model.start, (len(head_lengths), 1))
        )

        tail_counts = -((head_lengths - sequences.lengths) // tail_length)
        self.owners = np.repeat(np.arange(len(tail_counts)), tail_counts)
        tail_positions = RaggedArray(
            self.owners, lengths_to_offsets(tail_counts)
        ).positions()
        starts = offsets[self.owners] + length + tail_positions * tail_length
        tails = _PackedSegments(
            symbols, starts, (offsets[self.owners + 1] - starts).clip(0, tail_length)
        )
        self.transfers = _transfers(model, tails)
        probs_after_heads = self.heads.last_beliefs() @ model.transition
        initial_probs, _ = _apply_transfer_matrices(
            probs_after_heads, self.owners, self.transfers
        )
        self.tails = _ForwardBackward(model, tails, initial_probs)


def _transfers(model: Hmm, segments: _PackedSegments) -> np.ndarray:
    """Compute each segment's transfer matrix: P(symbols, next state | first state), up to scale."""
    n_states = len(model.start)
    ones = np.ones(len(model.start))
    # Axes are (first state, segment, next state), so a step's emissions multiply whole 2D slices.
    products = active = np.repeat(
        np.eye(n_states)[:, None], len(segments.order), axis=1
    )
    for step, (start, stop) in enumerate(segments.steps, 1):
        n_active = stop - start
        if n_active < active.shape[1]:
            products[:, n_active : active.shape[1]] = active[:, n_active:]
            active = active[:, :n_active]
        emission = model.emission.take(segments.symbols[start:stop], axis=0)
        if step % _RESCALE_INTERVAL == 0:
            emission /= active.sum(axis=0).dot(ones)[:, None]
        rows = (active * emission).reshape(-1, n_states)
        active = rows.dot(model.transition).reshape(n_states, n_active, n_states)
    products[:, : active.shape[1]] = active
    return products.swapaxes(0, 1)[segments.firsts]


def _apply_transfer_matrices(
    vectors: np.ndarray, sequence_ids: np.ndarray, transfers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate each sequence's vector through its transfer matrices.

    Returns the normalised input to each matrix and the final vector of each sequence.
    """
    inputs = np.empty(transfers.shape[:2])
    vectors = vectors / vectors.sum(axis=1, keepdims=True)
    for i, sequence_id in enumerate(sequence_ids.tolist()):
        inputs[i] = vectors[sequence_id]
        propagated = vectors[sequence_id].dot(transfers[i])
        vectors[sequence_id] = propagated / propagated.sum()
    return inputs, vectors


def log10_likelihoods(
    model: Hmm, sequences: RaggedArray, segment_length: int = SEGMENT_LENGTH
) -> np.ndarray:
    """Return the log10 likelihood of each non-empty sequence, marginalised over all state paths."""
    segments = _SegmentedSequences(model, sequences, segment_length)
    tail_log_probs = np.bincount(
        segments.owners, segments.tails.log_chances, len(sequences.lengths)
    )
    return segments.heads.log_chances + tail_log_probs


def expected_counts(
    model: Hmm, sequences: RaggedArray, segment_length: int = SEGMENT_LENGTH
) -> Hmm:
    """Compute the expected start, transition and emission counts (the Baum-Welch E-step)."""
    segments = _SegmentedSequences(model, sequences, segment_length)
    heads = segments.heads
    tails = segments.tails
    sequence_ids = segments.owners
    terminal_probs = np.ones((len(sequences.lengths), len(model.start)))
    tail_suffix_probs, head_suffix_probs = _apply_transfer_matrices(
        terminal_probs, sequence_ids[::-1], segments.transfers[::-1].swapaxes(1, 2)
    )
    transition_counts = heads.go_backward(
        head_suffix_probs, sequences.lengths > segment_length
    )
    transition_counts += tails.go_backward(
        tail_suffix_probs[::-1], np.diff(sequence_ids, append=-1) == 0
    )
    emission_counts = np.zeros(model.emission.shape)
    for part in (heads, tails):
        scatter_add_rows(emission_counts, part.segments.symbols, part.beliefs)
    return Hmm(
        heads.beliefs[heads.segments.firsts].sum(axis=0),
        transition_counts,
        emission_counts,
    )
