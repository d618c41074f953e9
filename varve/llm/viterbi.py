"""Batched Viterbi decoding with a constant penalty for every label change."""

from __future__ import annotations

import numpy as np

_LANE_LENGTH = 128


def decode_spans(
    scores: np.ndarray, bounds: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the global item offsets and the labels of the same-label spans on each sequence's best path.

    ``scores`` is an integer matrix of items by labels. Ties prefer the current label, then the lowest label index.
    """
    is_nonempty = np.diff(bounds) > 0
    is_seq_start = np.zeros(len(scores), bool)
    is_seq_start[bounds[:-1][is_nonempty]] = True
    path_scores = _forward_pass(scores, is_seq_start, penalty)
    is_span_start = is_seq_start | (np.roll(path_scores, 1, axis=1) < -penalty)
    backpointers = np.maximum.accumulate(
        is_span_start * np.arange(len(scores), dtype=np.int32), axis=1
    )

    labels = np.full(len(scores), -1)
    span_ends = bounds[1:][is_nonempty] - 1
    while len(span_ends):
        best_labels = path_scores[:, span_ends].argmax(axis=0)
        span_starts = backpointers[best_labels, span_ends]
        labels[span_starts] = best_labels
        span_ends = span_starts[~is_seq_start[span_starts]] - 1
    starts = np.flatnonzero(labels >= 0)
    return np.append(starts, len(scores)), labels[starts]


def _forward_pass(
    scores: np.ndarray, is_seq_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Return, per label and item, the score of the best path ending in that label relative to the best overall.

    Items are split into lanes that are processed in parallel, each from a guessed initial state. The score gap carried
    between items is capped at the penalty, so a lane quickly becomes independent of its initial state. Lanes are rerun
    until all initial states converge, which gives the exact result, usually in two or three passes (rank convergence;
    Maleki et al., 2014).
    """
    num_items, num_labels = scores.shape
    padding = -num_items % _LANE_LENGTH
    emissions = (
        np.pad(scores, ((0, padding), (0, 0)))
        .reshape(-1, _LANE_LENGTH, num_labels)
        .transpose(1, 2, 0)
    )
    floors = (
        np.pad(np.where(is_seq_start, 0, -penalty), (0, padding))
        .astype(scores.dtype)
        .reshape(-1, _LANE_LENGTH)
        .T
    )
    emissions = np.ascontiguousarray(emissions)
    floors = np.ascontiguousarray(floors)
    path_scores = np.empty(emissions.shape, scores.dtype)
    initial_states = np.zeros(emissions.shape[1:], scores.dtype)
    lanes = np.arange(emissions.shape[2])
    while len(lanes):
        state = initial_states.take(lanes, axis=1)
        lane_scores = emissions.take(lanes, axis=2)
        for step_scores, floor in zip(
            lane_scores, floors.take(lanes, axis=1), strict=True
        ):
            step_scores += np.maximum(state, floor)
            step_scores -= step_scores.max(axis=0)
            state = step_scores
        path_scores[:, :, lanes] = lane_scores
        lanes = lanes[lanes + 1 < emissions.shape[2]] + 1
        lanes = lanes[
            (initial_states[:, lanes] != path_scores[-1][:, lanes - 1]).any(axis=0)
        ]
        initial_states[:, lanes] = path_scores[-1][:, lanes - 1]
    return path_scores.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_items]
