"""Batched piece lattices for use within a task: forward Viterbi and backward A* search.

A node is a position between characters, and an edge is a piece that matches the characters between
two nodes. Words are stored consecutively, each with its own first and last node.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd

from wordlean.llm.batches import code_points, counts_to_offsets

_NO_PIECE = -1
_CODE_BITS = 21
_WORD_SEPARATOR = (1 << _CODE_BITS) - 1


@dataclass(frozen=True)
class PieceTrie:
    """Vocabulary trie whose arcs are (state, character) transitions.

    Arc ``i`` leads to state ``i + 1``, whose piece id is ``pieces[i]``.
    """

    arcs: pd.Index
    pieces: np.ndarray
    scores: np.ndarray
    longest: int
    unknown: int

    @classmethod
    def of(
        cls, vocab: Mapping[int, str], scores: Sequence[float], unk_id: int
    ) -> PieceTrie:
        """Build a trie from an id-to-piece mapping, using ``unk_id`` for unknown characters."""
        transitions, piece_by_state = {}, {}
        for piece_id, piece in vocab.items():
            state = 0
            for character in piece:
                state = transitions.setdefault(
                    state << _CODE_BITS | ord(character), len(transitions) + 1
                )
            piece_by_state[state] = piece_id
        piece_ids = [
            piece_by_state.get(state, _NO_PIECE) for state in transitions.values()
        ]
        return cls(
            pd.Index(list(transitions)),
            np.array(piece_ids, np.min_scalar_type(-len(scores))),
            np.append(scores, -np.inf),
            max(map(len, vocab.values())),
            unk_id,
        )


class Lattice:
    """Lattices for a batch of non-empty words, with their forward Viterbi scores.

    For each node, ``best`` is the highest score of a path to it, ``last_length`` is the length of
    that path's last piece, and ``margin`` is the score gap to the second-best path.
    """

    def __init__(self, words: Sequence[str], trie: PieceTrie) -> None:
        self.trie = trie
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.first_nodes = counts_to_offsets(lengths + 1)[:-1]
        self.last_nodes = self.first_nodes + lengths
        self.codes = code_points(" ".join(words) + " ").copy()
        self.codes[self.last_nodes] = self.codes[-1] = _WORD_SEPARATOR
        self._edges = self._match_pieces()
        self._incoming: dict[int, list[tuple[int, float]]] = {}
        self._run_viterbi(lengths)

    def _match_pieces(self) -> np.ndarray:
        """Build the edge table: ``edges[node, -n]`` is the n-character piece ending at ``node``."""
        edges = np.full(
            (len(self.codes), self.trie.longest), _NO_PIECE, self.trie.pieces.dtype
        )
        nodes = np.flatnonzero(self.codes != _WORD_SEPARATOR)
        char_ends = nodes + 1
        states = np.zeros(len(nodes), np.int64)
        for length in range(1, self.trie.longest + 1):
            arcs = self.trie.arcs.get_indexer(states << _CODE_BITS | self.codes[nodes])
            matched = np.flatnonzero(arcs >= 0)
            nodes = nodes[matched] + 1
            states = arcs[matched] + 1
            edges[nodes, -length] = self.trie.pieces[states - 1]
        edges[char_ends[edges[char_ends, -1] == _NO_PIECE], -1] = self.trie.unknown
        return edges

    def _run_viterbi(self, lengths: np.ndarray) -> None:
        max_piece_length = self.trie.longest
        n_nodes = len(self.codes)
        padded_scores = np.zeros(max_piece_length + n_nodes)
        self.best = padded_scores[max_piece_length:]
        self._before = np.lib.stride_tricks.sliding_window_view(
            padded_scores, max_piece_length
        )
        self.last_length = np.zeros(n_nodes, np.int16)
        self.margin = np.full(n_nodes, np.inf)
        starts_by_length = self.first_nodes[np.argsort(-lengths, kind="stable")]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        for step, n_words in enumerate(active_counts.tolist(), start=1):
            nodes = starts_by_length[:n_words] + step
            rows = np.arange(n_words)
            width = min(step, max_piece_length)
            scores = (
                self._before[nodes, -width:]
                + self.trie.scores[self._edges[nodes, -width:]]
            )
            best_idx = scores.argmax(axis=1)
            self.best[nodes] = best_scores = scores[rows, best_idx]
            self.last_length[nodes] = width - best_idx
            scores[rows, best_idx] = -np.inf
            score_gaps = best_scores - scores[rows, scores.argmax(axis=1)]
            self.margin[nodes] = np.minimum(
                self.margin[nodes - width + best_idx], score_gaps
            )

    def piece(self, node: np.ndarray | int, length: np.ndarray | int) -> np.ndarray:
        """Return the id of the piece of ``length`` characters that ends at ``node``."""
        return self._edges[node, -length]

    def best_path_nodes(self) -> np.ndarray:
        """Return the end node of every piece on each word's best path, in order."""
        on_path = np.zeros(len(self.codes), bool)
        nodes = self.last_nodes
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - self.last_length[nodes]
            nodes = nodes[self.last_length[nodes] > 0]
        return np.flatnonzero(on_path)

    def _edges_into(self, node: int) -> list[tuple[int, float]]:
        """Return each incoming edge's length and score loss relative to the node's best path."""
        if node not in self._incoming:
            losses = self.best[node] - (
                self._before[node] + self.trie.scores[self._edges[node]]
            )
            by_length = enumerate(reversed(losses.tolist()), start=1)
            self._incoming[node] = [
                (length, loss) for length, loss in by_length if loss < np.inf
            ]
        return self._incoming[node]

    def search(
        self, words: Sequence[int]
    ) -> Iterator[tuple[float, list[list[tuple[int, int]]]]]:
        """Yield ``(loss, edges per word)`` for every path through the word sequence, best first.

        Hypotheses are extended backwards from the end. A node's forward score is an exact heuristic
        for the remaining prefix, so complete paths are popped in order with no wasted expansions.
        The priority is the score loss relative to the best path, which is exactly zero along that
        path. Ties go to the hypothesis nearest the start.
        """
        starts = self.first_nodes[words].tolist()
        ends = self.last_nodes[words].tolist()
        tiebreaker = count()
        heap = [(0.0, len(words) - 1, ends[-1], next(tiebreaker), None)]
        while heap:
            loss, word_idx, node, _, suffix = heapq.heappop(heap)
            if node == starts[word_idx] and word_idx == 0:
                edges = [[] for _ in words]
                while suffix:
                    word_idx, edge, suffix = suffix
                    edges[word_idx].append(edge)
                yield loss, edges
                continue
            if node == starts[word_idx]:
                word_idx, node = word_idx - 1, ends[word_idx - 1]
            for length, edge_loss in self._edges_into(node):
                new_suffix = (word_idx, (node, length), suffix)
                heapq.heappush(
                    heap,
                    (
                        loss + edge_loss,
                        word_idx,
                        node - length,
                        next(tiebreaker),
                        new_suffix,
                    ),
                )
