"""Build suffix arrays over small byte shards and merge them into one index of distinct windows."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_SEED_BYTES = 5
_INDEX_BITS = 21
_LANE = 32
_STRIDE = 64

MAX_SHARD_BYTES = (1 << _INDEX_BITS) - _SEED_BYTES


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of overlapping ``dtype`` values, one starting at each byte offset."""
    n_values = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return (
        np.ndarray(n_values, dtype, data, strides=(1,))
        if n_values
        else np.empty(0, dtype)
    )


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order, using Larsson-Sadakane prefix doubling.

    Suffixes are grouped by their leading bytes. Each pass sorts only the groups that are still
    tied, keyed on the rank of the suffix ``depth`` bytes ahead, which doubles the sorted depth.
    """
    size = len(text)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    suffix_array = np.empty(size, np.int64)
    slots = np.arange(size)
    # Sentinel ranks past the end sort a suffix before longer ones that continue with zero bytes.
    rank = np.append(
        np.empty(size, np.int32), np.arange(_SEED_BYTES, dtype=np.int32)[::-1]
    )
    prefixes = sliding_byte_view(np.append(text, np.zeros(7, np.uint8)), ">u8") >> 8 * (
        8 - _SEED_BYTES
    )
    keys = prefixes.astype(np.int64)
    suffixes = slots
    depth = _SEED_BYTES
    while len(slots):
        packed = np.sort(keys << _INDEX_BITS | suffixes)
        keys = packed >> _INDEX_BITS
        suffixes = packed & ((1 << _INDEX_BITS) - 1)
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        groups = np.maximum.accumulate(slots * is_boundary[:-1])
        suffix_array[slots], rank[suffixes] = suffixes, groups + _SEED_BYTES
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = groups[tied] << _INDEX_BITS | rank[suffixes + depth]
        depth = 2 * depth
    return suffix_array


def build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one from suffix to suffix, so
    comparison resumes there. The text is split into short lanes that are processed in lockstep.
    """
    size = len(text)
    padded = np.append(text, np.zeros(2 * _STRIDE, np.uint8))
    uint64_view = sliding_byte_view(padded, "<u8")
    block_view = sliding_byte_view(padded, f"V{_STRIDE}")
    predecessors = np.empty(size, np.int64)
    lcp = np.empty(size, np.int64)
    predecessors[suffix_array] = np.append(size, suffix_array)[:-1]
    match_len = np.zeros(-(-size // _LANE), np.int64)
    for step in range(min(_LANE, size)):
        starts, prev_starts = np.arange(step, size, _LANE), predecessors[step::_LANE]
        match_len, max_len = match_len[: len(starts)], size - np.maximum(
            starts, prev_starts
        )
        diff_bits = (
            uint64_view[starts + match_len] ^ uint64_view[prev_starts + match_len]
        )
        match_len += np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
        lanes = np.flatnonzero((diff_bits == 0) & (match_len < max_len))
        while len(lanes):
            blocks, prev_blocks = (
                block_view[pos[lanes] + match_len[lanes]].view(np.uint8)
                for pos in (starts, prev_starts)
            )
            is_mismatch = (blocks != prev_blocks).reshape(-1, _STRIDE)
            first_mismatch = is_mismatch.argmax(axis=1)
            is_full_match = ~is_mismatch[np.arange(len(lanes)), first_mismatch]
            match_len[lanes] += first_mismatch + is_full_match * _STRIDE
            lanes = lanes[is_full_match & (match_len[lanes] < max_len[lanes])]
        lcp[step::_LANE] = match_len = np.minimum(match_len, max_len)
        match_len = np.maximum(match_len - 1, 0)
    return lcp[suffix_array]


def _find_distinct_windows(
    shard: np.ndarray, is_window: np.ndarray, length: int
) -> np.ndarray:
    """Return the first offset of each distinct window in a shard, sorted by window content."""
    suffix_array = build_suffix_array(shard)
    window_ranks = np.flatnonzero(is_window[suffix_array])
    group_ids = np.cumsum(build_lcp_array(shard, suffix_array) < length)[window_ranks]
    return np.minimum.reduceat(
        suffix_array[window_ranks], np.flatnonzero(np.diff(group_ids, prepend=0))
    )


def first_occurrences(
    text: np.ndarray, is_window: np.ndarray, length: int, shards: Iterable[slice]
) -> np.ndarray:
    """Return the first offset of each distinct ``length``-byte window marked in ``is_window``.

    ``shards`` must partition the text without splitting a window. Each shard's sorted windows are
    looked up by binary search in the index of all earlier shards, and new ones are merged into it.
    """
    windows = sliding_byte_view(text, f"S{length}")
    index = np.empty(0, np.int64)
    for shard in shards:
        starts = shard.start + _find_distinct_windows(
            text[shard], is_window[shard], length
        )
        if not len(index):
            index = starts
            continue
        # Searching the text in place requires a sorter padded to one entry per preceding byte.
        sorter = np.pad(index, (0, shard.start - len(index)), "edge")
        shard_windows = windows[starts]
        insert_pos = np.searchsorted(
            windows[: shard.start], shard_windows, sorter=sorter
        ).clip(max=len(index))
        is_new = windows[index.take(insert_pos, mode="clip")] != shard_windows
        index = np.insert(index, insert_pos[is_new], starts[is_new])
    return index
