"""A linear-chain conditional random field (CRF) over hashed features.

A batch of sequences is represented as a matrix of feature hash slots, with one column per token, plus
the sequence offsets. Label 0 is the background label, which is also the start and end state of every sequence.
"""

from dataclasses import dataclass

import numpy as np

from tallyloom.llm.arrays import expand_runs, counts_to_offsets

SLOT_BITS = 16

# Added to non-background scores of background tokens in training, so false positives cost more than false negatives.
FALSE_POSITIVE_MARGIN = 3.0

_HOPELESS, _ROUNDING = 1e3, 1e-3


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters. ``weights`` has shape (slots, labels); ``transitions[a, b]`` scores label b following a."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, slots: np.ndarray) -> np.ndarray:
        """Return the emission scores, with shape (tokens, labels)."""
        scores = self.weights.take(slots[0], axis=0)
        for feature_slots in slots[1:]:
            scores += self.weights.take(feature_slots, axis=0)
        return scores

    def decode(self, slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the labels of the highest-scoring path through each sequence.

        The best path only leaves the background label for runs of tokens with a net score gain over it.
        Tokens that belong to no such run, even assuming the best label and transition for every token,
        are pruned as background. Viterbi then decodes the remaining segments in one batch.
        """
        emissions = self.emissions(slots)
        transitions = self.transitions
        max_transition_gains = (
            transitions.max(axis=0)
            - transitions[0, 0]
            + np.maximum(transitions[:, 0] - transitions[0, 0], 0)
        )
        gains = (emissions[:, 1:] + max_transition_gains[1:]).max(
            axis=1, initial=-_HOPELESS
        ) - emissions[:, 0]
        cumulative_gains = np.append(0, np.cumsum(gains, dtype=float))
        max_run_gains = np.maximum.accumulate(cumulative_gains[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(cumulative_gains[:-1])
        candidates = np.flatnonzero(max_run_gains >= -_ROUNDING)
        is_segment_start = (np.diff(candidates, prepend=-2) > 1) | np.isin(
            candidates, offsets
        )
        segment_offsets = np.append(np.flatnonzero(is_segment_start), len(candidates))
        labels = np.zeros(slots.shape[1], np.int64)
        labels[candidates] = viterbi(
            emissions[candidates], transitions, segment_offsets
        )
        return labels


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the best labels for non-empty sequences, given per-token emission scores. Ties go to the lower label."""
    timesteps = _indices_by_timestep(offsets)
    best_scores = emissions.astype(float)
    backpointers = np.zeros(emissions.shape, np.int16)
    best_scores[offsets[:-1]] += transitions[0]
    for tokens in timesteps:
        path_scores = best_scores[tokens - 1][:, :, None] + transitions
        backpointers[tokens] = path_scores.argmax(axis=1)
        best_scores[tokens] += path_scores.max(axis=1)
    labels = (best_scores + transitions[:, 0]).argmax(axis=1)
    for tokens in reversed(timesteps):
        labels[tokens - 1] = backpointers[tokens, labels[tokens]]
    return labels


def fit_crf(
    slots: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    n_labels: int,
    n_steps: int = 600,
    batch_size: int = 96,
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional likelihood of ``labels`` with AdaGrad on random mini-batches."""
    model = LinearChainCRF(
        np.zeros((1 << SLOT_BITS, n_labels), np.float32),
        np.zeros((n_labels, n_labels), np.float32),
    )
    weight_sq_grads = np.ones_like(model.weights)
    transition_sq_grads = np.ones_like(model.transitions)
    rng = np.random.default_rng(0)
    non_empty = np.flatnonzero(np.diff(offsets))
    for _ in range(n_steps if len(non_empty) else 0):
        batch = rng.choice(non_empty, batch_size)
        lengths = offsets[batch + 1] - offsets[batch]
        sequence_indices, positions = expand_runs(lengths)
        tokens = offsets[batch][sequence_indices] + positions
        residuals, transition_residuals = _compute_residuals(
            model, slots[:, tokens], counts_to_offsets(lengths), labels[tokens]
        )
        active_slots, inverse = np.unique(slots[:, tokens].ravel(), return_inverse=True)
        gradient = np.column_stack(
            [
                np.bincount(inverse, np.tile(residual, len(slots)))
                for residual in residuals.T
            ]
        )
        weight_sq_grads[active_slots] += gradient**2
        model.weights[active_slots] += (
            0.5 * gradient / np.sqrt(weight_sq_grads[active_slots])
        )
        transition_sq_grads += transition_residuals**2
        model.transitions[:] += (
            0.5 * transition_residuals / np.sqrt(transition_sq_grads)
        )
    return model


def _compute_residuals(
    model: LinearChainCRF, slots: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple:
    """Return observed minus expected counts for per-token labels and for transitions, using forward-backward."""
    scores = model.emissions(slots).astype(float)
    scores[labels == 0, 1:] += FALSE_POSITIVE_MARGIN
    emission_factors = np.exp(scores - scores.max(axis=1, keepdims=True))
    transition_factors = np.exp(model.transitions.astype(float))
    timesteps = _indices_by_timestep(offsets)
    first_tokens = offsets[:-1]
    last_tokens = offsets[1:] - 1
    observed = np.eye(len(transition_factors))[labels]
    background = np.eye(len(transition_factors))[0]

    def lag(probs: np.ndarray) -> np.ndarray:
        prev_probs = np.roll(probs, 1, axis=0)
        prev_probs[first_tokens] = background
        return prev_probs

    forward = _normalise_rows(emission_factors * transition_factors[0])
    backward = _normalise_rows(emission_factors * transition_factors[:, 0])
    for tokens in timesteps:
        forward[tokens] = _normalise_rows(
            forward[tokens - 1] @ transition_factors * emission_factors[tokens]
        )
    for tokens in reversed(timesteps):
        backward[tokens - 1] = _normalise_rows(
            backward[tokens] @ transition_factors.T * emission_factors[tokens - 1]
        )
    joint = lag(forward) @ transition_factors * backward
    normalisers = joint.sum(axis=1, keepdims=True)
    residuals = observed - joint / normalisers
    transition_residuals = (
        lag(observed).T @ observed
        - lag(forward).T @ (backward / normalisers) * transition_factors
    )
    transition_residuals[:, 0] += residuals[last_tokens].sum(axis=0)
    return residuals, transition_residuals


def _indices_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each timestep after the first, across all sequences that are long enough."""
    tokens = offsets[:-1] + 1
    ends = offsets[1:]
    timesteps = []
    while (is_active := tokens < ends).any():
        timesteps.append(tokens[is_active])
        tokens, ends = timesteps[-1] + 1, ends[is_active]
    return timesteps


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
