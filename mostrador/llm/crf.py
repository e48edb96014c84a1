"""A binary linear-chain conditional random field (CRF), vectorized over a batch of chains.

Label 1 scores the emission at its position, label 0 scores zero, and `stickiness` is the transition penalty for each
label change between adjacent positions. With two labels, a forward or backward message is a single log-odds value.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from mostrador.llm.words import counts_to_offsets, concat_ranges

SEGMENT = 256
LBFGS_HISTORY_SIZE = 12
TOLERANCE = 1e-8
MAX_FIT_STEPS = 5000


def _compute_transfer_matrices(
    emissions: np.ndarray, starts: np.ndarray, step: int, stickiness: float
) -> np.ndarray:
    """Return the log transition weights across each full segment, ordered 1->1, 0->1, 1->0, 0->0."""
    to_one = np.array([0.0, -np.inf])
    to_zero = np.array([-np.inf, 0.0])
    for offset in range(0, step * SEGMENT, step):
        to_one = to_one + emissions[starts + offset, None]
        to_one, to_zero = np.logaddexp(to_one, to_zero - stickiness), np.logaddexp(
            to_one - stickiness, to_zero
        )
    return np.hstack([to_one, to_zero])


def _compute_messages(
    emissions: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    step: int,
    stickiness: float,
) -> np.ndarray:
    """Return the incoming log-odds message at each position, propagating from `starts` in the direction of `step`.

    Chains are split into segments. Transfer matrices propagate a message across a full segment in one step, then all
    segments are scanned as a batch, so a long chain needs no more steps per position than many short ones.
    """
    segment_counts = -(-lengths // SEGMENT)
    segment_offsets = SEGMENT * concat_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    starts = np.repeat(starts, segment_counts) + step * segment_offsets
    lengths = np.minimum(np.repeat(lengths, segment_counts) - segment_offsets, SEGMENT)
    messages = np.zeros(len(emissions))
    if len(prev_starts := starts[np.flatnonzero(segment_offsets) - 1]):
        for start, weights in zip(
            prev_starts,
            _compute_transfer_matrices(emissions, prev_starts, step, stickiness),
            strict=True,
        ):
            to_one, to_zero = np.logaddexp(
                weights[::2] + messages[start], weights[1::2]
            )
            messages[start + step * SEGMENT] = to_one - to_zero
    longest_first = np.argsort(-lengths)
    positions = starts[longest_first]
    for num_active in np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
    ).tolist():
        belief = messages[positions[:num_active]] + emissions[positions[:num_active]]
        positions = positions[:num_active] + step
        messages[positions] = np.logaddexp(belief, -stickiness) - np.logaddexp(
            belief - stickiness, 0
        )
    return messages


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def compute_marginals(
    emissions: np.ndarray, lengths: np.ndarray, stickiness: float
) -> np.ndarray:
    """Return the marginal probability of label 1 at each position of the concatenated chains."""
    offsets = counts_to_offsets(lengths)
    log_odds = emissions + _compute_messages(
        emissions, offsets[:-1], lengths, 1, stickiness
    )
    return _sigmoid(
        log_odds
        + _compute_messages(emissions, offsets[1:] - 1, lengths, -1, stickiness)
    )


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, stickiness: float
) -> tuple[np.ndarray, float, float]:
    """Return the marginals, log partition function and expected number of label changes, as needed for training."""
    offsets = counts_to_offsets(lengths)
    forward = emissions + _compute_messages(
        emissions, offsets[:-1], lengths, 1, stickiness
    )
    backward = _compute_messages(emissions, offsets[1:] - 1, lengths, -1, stickiness)
    is_last = np.zeros(len(emissions), bool)
    is_last[offsets[1:][lengths > 0] - 1] = True
    non_final = np.flatnonzero(~is_last)
    left = forward[non_final]
    right = (emissions + backward)[non_final + 1]
    expected_changes = _sigmoid(
        np.logaddexp(left, right) - stickiness - np.logaddexp(left + right, 0)
    ).sum()
    log_partition = (
        np.logaddexp(left - stickiness, 0).sum()
        + np.logaddexp(forward[is_last], 0).sum()
    )
    return _sigmoid(forward + backward), log_partition, expected_changes


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a smooth convex `objective` with L-BFGS, starting at `params`. It must return (value, gradient)."""
    (value, gradient), history = objective(params), []
    for _ in range(MAX_FIT_STEPS):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction = (
                direction
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] @ history[-1][1])
            )
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )
        while (trial := objective(params + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if value - trial[0] <= TOLERANCE:
            return params + direction
        history = [*history[1 - LBFGS_HISTORY_SIZE :], (direction, trial[1] - gradient)]
        params, (value, gradient) = params + direction, trial
    raise ArithmeticError(f"The fit did not converge in {MAX_FIT_STEPS} steps")


def fit(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and stickiness to the labelled chains by maximum likelihood with an L2 `penalty`."""
    is_change = labels[1:] != labels[:-1]
    is_change[counts_to_offsets(lengths)[1:-1] - 1] = False

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = features @ params[:-1]
        marginals, log_partition, expected_changes = forward_backward(
            emissions, lengths, params[-1]
        )
        loss = (
            log_partition
            - emissions @ labels
            + params[-1] * is_change.sum()
            + penalty * (params @ params) / 2
        )
        gradient = (
            np.append(
                (marginals - labels) @ features, is_change.sum() - expected_changes
            )
            + penalty * params
        )
        return loss / len(labels), gradient / len(labels)

    params = _minimise_lbfgs(objective, np.zeros(features.shape[1] + 1))
    return params[:-1], float(params[-1])
