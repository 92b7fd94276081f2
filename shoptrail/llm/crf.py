"""A linear-chain conditional random field (CRF) with BIO labels: begin, inside and outside.

The emission score of OUTSIDE is fixed at 0, so each feature has two weights. INSIDE never follows OUTSIDE.
"""

import math
from dataclasses import dataclass

import numpy as np

from shoptrail.llm import ragged

OUTSIDE, BEGIN, INSIDE = LABELS = range(3)

# Weights are rounded to multiples of this, so their sums are exact and a text's labels do not depend on its batch.
_QUANTIZATION_STEP = 2.0**-8

_BATCH, _STEP, _DECAY = 64, 0.25, 1e-3


@dataclass(frozen=True)
class Crf:
    """``weights[feature]`` scores BEGIN and INSIDE; ``transitions[a, b]`` scores label ``b`` after label ``a``."""

    weights: np.ndarray
    transitions: np.ndarray


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    bounds: np.ndarray,
    n_features: int,
    epochs: int = 6,
) -> Crf:
    """Fit a CRF by maximising the conditional likelihood of labelled sequences with AdaGrad.

    Args:
        features: One row of feature ids per token.
        bounds: Sequence ``i`` spans tokens ``bounds[i]:bounds[i + 1]``, with an implicit OUTSIDE label on each side.
    """
    used_features = np.unique(features)
    compact_index = np.zeros(n_features, np.intp)
    compact_index[used_features] = np.arange(len(used_features))
    params = weights, transitions = np.zeros((len(used_features), 2)), np.zeros((3, 3))
    transitions[OUTSIDE, INSIDE] = -np.inf
    squared_grad_sums = [np.ones_like(param) for param in params]
    rng = np.random.default_rng(0)
    lengths = np.diff(bounds)
    for _ in range(epochs):
        # Bucket sequences by length, since each batch is padded to its longest sequence.
        batches = np.array_split(
            np.argsort(lengths * rng.uniform(1, 2, len(lengths))),
            -(-len(lengths) // _BATCH),
        )
        rng.shuffle(batches)
        for batch in batches:
            token_indices = ragged.concat_ranges(bounds[batch], lengths[batch])
            active_features = compact_index[features[token_indices].T]
            emissions = weights.take(active_features, axis=0).sum(axis=0)
            emission_grad, transition_grad = compute_gradients(
                emissions, transitions, labels[token_indices], lengths[batch]
            )
            weight_grad = [
                np.bincount(
                    active_features.ravel(),
                    np.tile(label_grad, len(active_features)),
                    len(used_features),
                )
                for label_grad in emission_grad.T
            ]
            grads = np.transpose(weight_grad) - _DECAY * weights, transition_grad
            for param, squared_grad_sum, grad in zip(params, squared_grad_sums, grads):
                squared_grad_sum += grad**2
                param += _STEP * grad / np.sqrt(squared_grad_sum)
    full_weights = np.zeros((n_features, 2))
    full_weights[used_features] = weights
    return Crf(
        *(
            (np.round(param / _QUANTIZATION_STEP) * _QUANTIZATION_STEP).astype(
                np.float32
            )
            for param in (full_weights, transitions)
        )
    )


def compute_gradients(
    emissions: np.ndarray,
    transitions: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients for the emissions and transitions of sequences with the given ``lengths``.

    Each gradient is the observed count minus the expected count from the forward-backward algorithm.
    """
    # Use a time-major layout, with one leading OUTSIDE-only step and trailing OUTSIDE-only padding.
    n_steps = lengths.max() + 2
    token_coords = (
        ragged.concat_ranges(np.ones_like(lengths), lengths),
        ragged.parent_indices(lengths),
    )
    potentials, observed = np.zeros((2, n_steps, len(lengths), 3))
    potentials[..., OUTSIDE] = observed[..., OUTSIDE] = 1
    potentials[*token_coords, BEGIN:], observed[token_coords] = (
        np.exp(emissions),
        np.eye(3)[labels],
    )

    transition_potentials = np.exp(transitions)
    forward = potentials.copy()
    backward = potentials.copy()
    for step in range(1, n_steps):
        forward[step] *= forward[step - 1] @ transition_potentials
        forward[step] /= forward[step].sum(axis=1, keepdims=True)
        backward[-step - 1] *= backward[-step] @ transition_potentials.T
        backward[-step - 1] /= backward[-step - 1].sum(axis=1, keepdims=True)
    pair_scores = (
        forward[:-1, :, :, None] * transition_potentials * backward[1:, :, None, :]
    )
    residuals = observed[:-1, :, :, None] * observed[
        1:, :, None, :
    ] - pair_scores / pair_scores.sum(axis=(2, 3), keepdims=True)
    return residuals.sum(axis=3)[*token_coords, BEGIN:], residuals.sum(axis=(0, 1))


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the most likely labels for one sequence of any length, with an implicit OUTSIDE label on each side.

    The sequence is split into about sqrt(n) chunks that are decoded together, each for all three possible
    preceding labels. A second Viterbi pass over the chunks picks the boundary labels, so the result is exact.
    """
    chunk_size = math.isqrt(len(emissions)) + 1
    chunks = np.arange(len(emissions) // chunk_size + 1)
    padded = np.full((len(chunks) * chunk_size, 3), -np.inf, np.float32)
    padded[:, OUTSIDE], padded[: len(emissions), BEGIN:] = 0, emissions
    emissions_by_step = np.ascontiguousarray(
        padded.reshape(len(chunks), chunk_size, 3).transpose(1, 2, 0)
    )

    # best_scores[step, label before the chunk, label at the step, chunk]
    best_scores = np.empty((chunk_size, 3, 3, len(chunks)), np.float32)
    best_scores[0] = transitions[:, :, None] + emissions_by_step[0]
    for step in range(1, chunk_size):
        best_scores[step] = (
            best_scores[step - 1][:, :, None] + transitions[:, :, None]
        ).max(axis=1) + emissions_by_step[step]

    path_scores = np.array([0, -np.inf, -np.inf])
    backpointers = np.empty((len(chunks), 3), np.intp)
    for chunk in chunks:
        candidate_scores = path_scores[:, None] + best_scores[-1, :, :, chunk]
        path_scores, backpointers[chunk] = candidate_scores.max(
            axis=0
        ), candidate_scores.argmax(axis=0)
    boundary_labels = np.full(len(chunks) + 1, OUTSIDE)
    for chunk in reversed(chunks):
        boundary_labels[chunk] = backpointers[chunk, boundary_labels[chunk + 1]]

    labels = np.empty((chunk_size, len(chunks)), np.intp)
    labels[-1] = boundary_labels[1:]
    for step in reversed(range(chunk_size - 1)):
        labels[step] = (
            best_scores[step, boundary_labels[:-1], :, chunks]
            + transitions.T[labels[step + 1]]
        ).argmax(axis=1)
    return labels.T.ravel()[: len(emissions)]
