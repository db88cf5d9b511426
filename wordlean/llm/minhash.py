"""Task-level steps of the chosen-path similarity join: sketching, branching and comparison."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wordlean.llm.batches import (
    EncodedWords,
    to_binary_array,
    size_bounded_slices,
    concatenated_bytes,
    mix64,
    counts_to_offsets,
    expand_group_indices,
    to_struct_array,
)

N_HASHES = 128
PARITY_BITS = 2048
LEVELS_PER_ROUND = 3

_UNRELATED_SIMILARITY = 0.3
_SHINGLES_IN_CACHE = 1 << 16
_MATRIX_CELLS = 1 << 22


def signature_matrix(sketches: pa.RecordBatch) -> np.ndarray:
    """Return the ``signature`` column as a matrix with one row per set and one column per hash."""
    return concatenated_bytes(sketches["signature"]).view("<u2").reshape(-1, N_HASHES)


def _shingle_starts(words: EncodedWords, width: int) -> np.ndarray:
    return np.flatnonzero(
        words.remaining() >= np.minimum(width, words.counts)[words.owners]
    )


def _minhash_signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute ``N_HASHES`` MinHash values per set, truncated to 16 bits. Sets must be non-empty."""
    seeds = mix64(np.arange(1, N_HASHES + 1, dtype=np.uint64))
    multipliers = seeds.astype(np.uint32) | 1
    increments = (seeds >> 32).astype(np.uint32)
    signatures = np.empty((len(sizes), N_HASHES), "<u2")
    offsets = counts_to_offsets(sizes)
    for chunk in size_bounded_slices(sizes, _SHINGLES_IN_CACHE):
        values = shingles[offsets[chunk.start] : offsets[chunk.stop]].astype(np.uint32)
        starts = offsets[chunk] - offsets[chunk.start]
        for i, (multiplier, increment) in enumerate(zip(multipliers, increments)):
            signatures[chunk, i] = np.minimum.reduceat(
                values * multiplier + increment, starts
            )
    return signatures


def _parity_bitmaps(
    shingles: np.ndarray, set_ids: np.ndarray, n_sets: int
) -> np.ndarray:
    """Build one parity bitmap per set, in which each shingle toggles one bit."""
    bits = set_ids * PARITY_BITS + ((shingles >> 32) % PARITY_BITS).astype(np.int64)
    bitmaps = np.zeros(n_sets * PARITY_BITS // 8, np.uint8)
    np.bitwise_xor.at(bitmaps, bits >> 3, (1 << (bits & 7)).astype(np.uint8))
    return bitmaps


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for the chosen-path similarity join.

    Two sets of ``shingle_words``-word shingles match if their Jaccard similarity is at least
    ``percent`` percent. A pair exactly at the threshold is found with probability at least
    ``recall``, and the probability increases with similarity. Nodes are compared exhaustively once
    ``leaf_size`` members remain, and full sets are verified in blocks of about ``cell_size``.
    """

    shingle_words: int = 5
    percent: int = 75
    recall: float = 0.999
    leaf_size: int = 256
    cell_size: int = 64
    least_agreement: int = field(init=False)

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "percent must be from 1 to 100, and recall between 0 and 1"
            )
        if min(self.shingle_words, self.leaf_size, self.cell_size) < 1:
            raise ValueError("shingle_words, leaf_size and cell_size must be positive")
        # Reserve 10% of the false-negative budget for pairs with too few equal signature entries.
        min_agreement = np.searchsorted(
            np.cumsum(self._agreement_odds()), (1 - self.recall) / 10
        )
        object.__setattr__(self, "least_agreement", int(min_agreement))

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of equal signature entries at the threshold."""
        p, n = self.percent / 100, N_HASHES
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def n_rounds(self, n_sets: int) -> int:
        """Return the number of branching rounds needed for low-similarity sets to fit in a leaf."""
        depth = math.log(max(n_sets / self.leaf_size, 1), 1 / _UNRELATED_SIMILARITY)
        return max(1, math.ceil(depth / LEVELS_PER_ROUND))

    def n_trees(self, n_rounds: int) -> int:
        """Return the number of independent trees needed to meet ``recall`` even at full depth."""
        p_split = 1 - np.arange(N_HASHES + 1) / N_HASHES
        n_children, p_extra_child = divmod(100 / self.percent, 1)
        p_miss = np.zeros(N_HASHES + 1)
        for _ in range(n_rounds * LEVELS_PER_ROUND):
            p_child_miss = p_split + (1 - p_split) * p_miss
            p_miss = p_child_miss**n_children * (
                1 - p_extra_child + p_extra_child * p_child_miss
            )
        p_miss[: self.least_agreement] = 1
        agreement_pmf, n_trees = self._agreement_odds(), 1
        while agreement_pmf @ p_miss**n_trees > 1 - self.recall:
            n_trees += 1
        return n_trees

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each text's ``n_shingles``, 128-bit ``digest``, ``signature`` and ``parity``."""
        words = EncodedWords.of(pc.ascii_lower(texts))
        starts = _shingle_starts(words, self.shingle_words)
        shingles = words.window_hashes(self.shingle_words)[starts]
        set_ids = words.owners[starts]
        is_first = ~pd.Index(shingles + set_ids.astype(np.uint64)).duplicated()
        shingles = shingles[is_first]
        set_ids = set_ids[is_first]
        sizes = np.bincount(set_ids, minlength=len(texts))
        digests = np.zeros((len(texts), 2), "<u8")
        signatures = np.zeros((len(texts), N_HASHES), "<u2")
        non_empty = np.flatnonzero(sizes)
        for half, hashes in enumerate([shingles, mix64(shingles)]):
            digests[non_empty, half] = np.add.reduceat(
                hashes, counts_to_offsets(sizes)[non_empty]
            )
        signatures[non_empty] = _minhash_signatures(shingles, sizes[non_empty])
        parities = _parity_bitmaps(shingles, set_ids, len(texts))
        return to_struct_array(
            n_shingles=sizes,
            digest=to_binary_array(digests, np.full(len(texts), 16)),
            signature=to_binary_array(signatures, np.full(len(texts), 2 * N_HASHES)),
            parity=to_binary_array(parities, np.full(len(texts), PARITY_BITS // 8)),
        )

    def descend(
        self, nodes: np.ndarray, members: np.ndarray, signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign members to all matching nodes ``LEVELS_PER_ROUND`` levels further down.

        A node samples 100 / ``percent`` signature entries on average, and has one child per value
        of each entry. A pair at the threshold that shares a node is therefore expected to share one
        of its children.
        """
        for _ in range(LEVELS_PER_ROUND):
            seeds = mix64(nodes + 1)
            parents, child_idx = expand_group_indices(
                (100 + seeds % self.percent).astype(np.int64) // self.percent
            )
            samples = mix64(seeds[parents] + child_idx.astype(np.uint64))
            members = members[parents]
            nodes = mix64(samples + signatures[members, samples % N_HASHES])
        return nodes, members

    def may_link(
        self, sketches: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidate pairs to verify against their full shingle sets.

        Shared shingles toggle the same bits, so the Hamming distance between two parity bitmaps is
        a lower bound on the size of the sets' symmetric difference. This prunes pairs just below
        the threshold, which signatures cannot distinguish from matches, with no false negatives.
        The signatures prune unrelated sets that are too large for the bitmap.
        """
        sizes = sketches["n_shingles"].to_numpy()
        signatures = signature_matrix(sketches)
        parities = (
            concatenated_bytes(sketches["parity"])
            .view("<u8")
            .reshape(len(sketches), -1)
        )
        hamming = np.bitwise_count(parities[left] ^ parities[right]).sum(
            axis=1, dtype=np.int64
        )
        total_size = sizes[left] + sizes[right]
        is_candidate = 100 * (total_size - hamming) >= self.percent * (
            total_size + hamming
        )
        agreement = (
            signatures[left[is_candidate]] == signatures[right[is_candidate]]
        ).sum(axis=1)
        is_candidate[is_candidate] = agreement >= self.least_agreement
        return is_candidate

    def exact_links(self, texts: pa.Array) -> np.ndarray:
        """Return the adjacency matrix of matches by exact Jaccard similarity, without hashing."""
        words = EncodedWords.of(pc.ascii_lower(texts))
        starts = _shingle_starts(words, self.shingle_words)
        keys = (
            words.window_ids(self.shingle_words)[starts] * len(texts)
            + words.owners[starts]
        )
        shingles, set_ids = np.divmod(np.sort(pd.unique(keys)), len(texts))
        sizes = np.bincount(set_ids, minlength=len(texts))
        is_shared = np.bincount(shingles)[shingles] > 1
        columns = np.cumsum(np.diff(shingles[is_shared], prepend=-1) > 0) - 1
        set_ids = set_ids[is_shared]
        overlap = np.zeros((len(texts), len(texts)))
        n_columns = columns.max(initial=-1) + 1
        chunk_size = _MATRIX_CELLS // len(texts)
        for offset in range(0, n_columns, chunk_size):
            chunk = slice(*np.searchsorted(columns, [offset, offset + chunk_size]))
            incidence = np.zeros(
                (len(texts), min(chunk_size, n_columns - offset)), np.float32
            )
            incidence[set_ids[chunk], columns[chunk] - offset] = 1
            overlap += incidence @ incidence.T
        return (overlap > 0) & (
            100 * overlap >= self.percent * (sizes[:, None] + sizes - overlap)
        )
