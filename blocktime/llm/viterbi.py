"""Batched Viterbi decoding for word-level language identification."""

from collections.abc import Callable

import numpy as np

from blocktime.llm.arrays import concat_ranges

_LANE_WORDS = 1024


def best_paths(
    scores: np.ndarray,
    text_offsets: np.ndarray,
    switch_penalty: float,
    words_per_lane: int = _LANE_WORDS,
) -> np.ndarray:
    """Return each word's language on the Viterbi path, which maximises a text's score minus its switch penalties.

    `scores` has one row per word, and text i spans rows `text_offsets[i]` to `text_offsets[i + 1]`. Texts are split
    into segments (lanes) that are decoded in lockstep. A lane's result is final once its initial state matches its
    neighbour's final state, so the paths are identical to those from decoding each text in a single pass.
    """
    n_lanes = -(-np.diff(text_offsets) // words_per_lane)
    lane_offsets = words_per_lane * concat_ranges(np.zeros_like(n_lanes), n_lanes)
    starts = np.repeat(text_offsets[:-1], n_lanes) + lane_offsets
    lengths = np.diff(starts, append=len(scores))
    longest_first = np.argsort(-lengths, kind="stable")
    prev_lanes, next_lanes = (
        np.argsort(longest_first)[np.flatnonzero(lane_offsets) - lag] for lag in (1, 0)
    )
    starts, lengths = starts[longest_first], lengths[longest_first]
    is_self_transition, (best_prev_states, path) = np.empty(
        scores.shape, bool
    ), np.empty((2, len(scores)), np.int16)

    def get_word_indices_by_step(lanes: np.ndarray) -> list[np.ndarray]:
        active_counts = np.searchsorted(-lengths[lanes], -np.arange(lengths[lanes[0]]))
        lane_starts = starts[lanes]
        return [lane_starts[:n] + step for step, n in enumerate(active_counts.tolist())]

    def forward(lanes: np.ndarray, path_scores: np.ndarray) -> np.ndarray:
        for word_indices in get_word_indices_by_step(lanes):
            active_scores = path_scores[: len(word_indices)]
            best_prev_states[word_indices] = best_state = active_scores.argmax(axis=1)
            active_scores -= active_scores[np.arange(len(word_indices)), best_state][
                :, None
            ]
            is_self_transition[word_indices] = active_scores >= -switch_penalty
            np.maximum(active_scores, -switch_penalty, out=active_scores)
            active_scores += scores.take(word_indices, axis=0)
        return path_scores

    def backtrack(lanes: np.ndarray, states: np.ndarray) -> np.ndarray:
        for word_indices in reversed(get_word_indices_by_step(lanes)):
            path[word_indices] = current = states[: len(word_indices)]
            current[:] = np.where(
                is_self_transition[word_indices, current],
                current,
                best_prev_states[word_indices],
            )
        return states

    final_scores = _propagate_lane_states(
        forward,
        np.zeros((len(starts), scores.shape[1]), scores.dtype),
        prev_lanes,
        next_lanes,
    )
    _propagate_lane_states(
        backtrack, final_scores.argmax(axis=1), next_lanes, prev_lanes
    )
    return path


def _propagate_lane_states(
    run_pass: Callable,
    initial_states: np.ndarray,
    src_lanes: np.ndarray,
    dst_lanes: np.ndarray,
) -> np.ndarray:
    """Propagate states from source to destination lanes until convergence, and return each lane's final state.

    All lanes first run from guessed states. A lane is rerun whenever its source's final state differs from its own
    initial state. The influence of the initial state decays quickly, so two passes are almost always enough.
    """
    final_states = np.empty_like(initial_states)
    pending_lanes = np.arange(len(initial_states))
    while len(pending_lanes):
        final_states[pending_lanes] = run_pass(
            pending_lanes, initial_states[pending_lanes]
        )
        pending_lanes = np.unique(
            dst_lanes[
                np.nonzero(initial_states[dst_lanes] != final_states[src_lanes])[0]
            ]
        )
        initial_states[dst_lanes] = final_states[src_lanes]
    return final_states
