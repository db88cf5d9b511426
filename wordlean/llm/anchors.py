"""Partition keys that co-locate identical byte windows without emitting one key per window.

A window's anchor is its minimizer: the minimum hash over its substrings of about a third of the
window length. Identical windows have the same anchor, and adjacent windows usually share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wordlean.llm.batches import counts_to_offsets, expand_group_indices
from wordlean.llm.suffix_arrays import sliding_byte_view

MIN_WINDOW_LENGTH = 8
MAX_WINDOWS_PER_RUN = 128

_BLOCK_SIZE = 1 << 16


@dataclass(frozen=True)
class AnchoredRuns:
    """Runs of consecutive windows that share an anchor. ``owners`` holds each run's text index.

    ``recurs`` flags runs in which the anchor occurs again, as happens in periodic text.
    """

    anchors: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    recurs: np.ndarray


def _anchor_length(window_length: int) -> int:
    return max(1, window_length // 24) * 8


def windows_per_run(window_length: int) -> float:
    """Return the expected number of windows per run in non-repetitive text."""
    return min(
        (window_length - _anchor_length(window_length)) / 2 + 1, MAX_WINDOWS_PER_RUN
    )


def _select_anchors(
    data: np.ndarray, window_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether its last substring hashes to that anchor."""
    anchor_length = _anchor_length(window_length)
    uint64_words = sliding_byte_view(data, "<u8").copy()
    hashes = np.full(len(data) - anchor_length + 1, anchor_length, np.uint64)
    for shift in range(0, anchor_length, 8):
        hashes += uint64_words[shift : shift + len(hashes)]
        hashes *= 0x9E3779B97F4A7C15
        hashes ^= hashes >> 29
    min_hashes = hashes
    covered = 1
    hashes_per_window = window_length - anchor_length + 1
    while covered < hashes_per_window:
        shift = min(covered, hashes_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        covered = covered + shift
    return min_hashes.view(np.int64), hashes[hashes_per_window - 1 :] == min_hashes


def _block_runs(
    data: np.ndarray, bounds: np.ndarray, block_start: int, window_length: int
) -> list[np.ndarray]:
    anchors, anchor_at_end = _select_anchors(
        data[block_start : block_start + _BLOCK_SIZE + window_length - 1], window_length
    )
    is_run_start = np.append(True, anchors[1:] != anchors[:-1])
    split_points = np.append(bounds, bounds - window_length + 1) - block_start
    is_run_start[
        split_points[(split_points >= 0) & (split_points < len(is_run_start))]
    ] = True
    run_starts = np.flatnonzero(is_run_start)
    text_indices = np.searchsorted(bounds, block_start + run_starts, "right") - 1
    recurs = np.logical_or.reduceat(anchor_at_end & ~is_run_start, run_starts)
    is_within_text = (
        block_start + run_starts + window_length <= bounds[text_indices + 1]
    )
    counts = np.diff(run_starts, append=len(is_run_start)) * is_within_text
    run_indices, chunk_indices = expand_group_indices(-(-counts // MAX_WINDOWS_PER_RUN))
    chunk_offsets = chunk_indices * MAX_WINDOWS_PER_RUN
    starts = (
        block_start
        + run_starts[run_indices]
        + chunk_offsets
        - bounds[text_indices[run_indices]]
    )
    counts = np.minimum(counts[run_indices] - chunk_offsets, MAX_WINDOWS_PER_RUN)
    return [
        anchors[run_starts[run_indices]],
        text_indices[run_indices],
        starts,
        counts,
        recurs[run_indices],
    ]


def anchored_runs(
    data: np.ndarray, sizes: np.ndarray, window_length: int, limit: int
) -> Iterator[AnchoredRuns]:
    """Yield runs covering all windows of concatenated texts, about ``limit`` bytes at a time."""
    bounds = counts_to_offsets(sizes)
    blocks_per_batch = max(1, limit // _BLOCK_SIZE)
    block_starts = range(0, len(data) - window_length + 1, _BLOCK_SIZE)
    for i in range(0, len(block_starts), blocks_per_batch):
        blocks = [
            _block_runs(data, bounds, start, window_length)
            for start in block_starts[i : i + blocks_per_batch]
        ]
        yield AnchoredRuns(*map(np.concatenate, zip(*blocks)))
