"""Linear-chain conditional random fields over batches of sequences, in numpy.

Arrays are time-major: scores have the shape (steps, sequences, tags). Shorter
sequences end at their length; what stands behind it is ignored.
"""

from __future__ import annotations

import numpy as np


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tag probabilities of every step, and expected numbers of transitions summed over the batch."""
    steps = len(scores)
    move = np.exp(transitions)
    local = np.exp(scores - scores.max(-1, keepdims=True))
    forward, scale = np.empty_like(local), np.ones(local.shape[:2], local.dtype)
    forward[0] = local[0] / local[0].sum(-1, keepdims=True)
    for t in range(1, steps):
        here = forward[t - 1] @ move * local[t]
        total = here.sum(-1)
        live = t < lengths
        scale[t] = np.where(live, total, 1)
        forward[t] = np.where(live[:, None], here / total[:, None], forward[t - 1])
    backward = np.ones_like(local[0])
    tags, pairs = np.empty_like(local), np.zeros_like(move)
    for t in range(steps - 1, -1, -1):
        live = (t < lengths)[:, None]
        tags[t] = np.where(live, forward[t] * backward, 0)
        if t:
            ahead = np.where(live, backward * local[t] / scale[t][:, None], 0)
            pairs += forward[t - 1].T @ ahead * move
            backward = np.where(live, ahead @ move.T, backward)
    return tags / np.maximum(tags.sum(-1, keepdims=True), 1e-30), pairs


def observed_pairs(tags: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Numbers of transitions in given tags, of shape (steps, sequences)."""
    live = np.arange(1, len(tags))[:, None] < lengths
    return np.bincount((tags[:-1] * n + tags[1:])[live], minlength=n * n).reshape(n, n)


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The likeliest tags of sequences of equal length."""
    best = scores[0]
    came_from = np.empty(scores.shape, np.int8)
    for t in range(1, len(scores)):
        paths = best[:, :, None] + transitions
        came_from[t] = paths.argmax(1)
        best = paths.max(1) + scores[t]
    tags = np.empty(scores.shape[:2], np.int8)
    tags[-1] = best.argmax(-1)
    rows = np.arange(scores.shape[1])
    for t in range(len(scores) - 1, 0, -1):
        tags[t - 1] = came_from[t][rows, tags[t]]
    return tags
