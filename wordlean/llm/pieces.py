"""SentencePiece encoding with N-best segmentation, and decoding. Neither requires a shuffle.

The ``sentencepiece`` package is used only to read the model file and normalise text. Segmentation
runs on the piece lattice: a forward Viterbi pass provides the exact heuristic for a backward A*
search for the N best paths through the whole text.

The lattice splits into independent words wherever two adjacent characters never occur together in a
piece, such as before a space. This allows two lossless optimisations. First, the forward pass runs
once per distinct word in a batch of texts. Second, the N best paths can differ from the best path
only within the N - 1 words with the smallest score margins, so the search skips all other words.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from sentencepiece import SentencePieceProcessor

from wordlean.llm.batches import (
    to_binary_array,
    size_bounded_slices,
    byte_lengths,
    concatenated_bytes,
    to_list_array,
    map_texts,
    counts_to_offsets,
    to_python_strings,
    to_struct_array,
)
from wordlean.llm.frames import with_struct_fields
from wordlean.llm.lattice import Lattice, PieceTrie
from wordlean.sources.paths import read_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_UNKNOWN_PENALTY = 10.0
_PRIVATE_USE = range(0x10FFFD, 0xFFFFF, -1)
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_ID_BATCH_SIZE = 1 << 20

_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)


def _build_boundary_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a table of the byte pairs that can be split without breaking a character or piece."""
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, _CONTINUATION_BYTES] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        is_boundary[pair] = False
    return is_boundary


@dataclass(frozen=True)
class PieceModel:
    """SentencePiece model data needed by tasks. Its size is proportional to the vocabulary."""

    processor: SentencePieceProcessor
    trie: PieceTrie
    surfaces: pa.Array
    byte_ids: list[int]
    can_cut: np.ndarray
    adds_space: bool

    @classmethod
    def from_bytes(cls, model_proto: bytes) -> PieceModel:
        """Load a serialised unigram or BPE model.

        A unigram model scores pieces by log-probability. A BPE model stores only ranks, which are
        converted to log-probabilities using Zipf's law. Its best path uses the same vocabulary and
        decodes to the same text as rank-based merging, but the id sequence may differ.
        """
        processor = SentencePieceProcessor(model_proto=model_proto)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        vocab = {
            i: processor.id_to_piece(i).replace(_SPACE_MARK, " ") for i in regular_ids
        }
        scores = np.array([processor.get_score(i) for i in ids])
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(regular_ids) + 1)
            scores[regular_ids] = np.log(zipf_weights / zipf_weights.sum())
        scores[processor.unk_id()] = scores[regular_ids].min() - _UNKNOWN_PENALTY
        byte_ids = [i for i in ids if processor.is_byte(i)]
        surfaces = {i: piece.encode() for i, piece in vocab.items()}
        surfaces |= {i: bytes([value]) for value, i in enumerate(byte_ids)}
        surfaces[processor.unk_id()] = _UNKNOWN_SURFACE.encode()
        return cls(
            processor,
            PieceTrie.of(vocab, scores, processor.unk_id()),
            pa.array([surfaces.get(i, b"") for i in ids]),
            byte_ids,
            can_cut=_build_boundary_table(vocab.values()),
            adds_space=processor.normalize("a").startswith(_SPACE_MARK),
        )

    def normalise(self, text: str) -> str:
        """Apply the model's normalisation, keeping a literal ``▁`` distinct from a space."""
        if _SPACE_MARK in text:
            sentinel = next(chr(code) for code in _PRIVATE_USE if chr(code) not in text)
            return self.normalise(text.replace(_SPACE_MARK, sentinel)).replace(
                sentinel, _SPACE_MARK
            )
        return self.processor.normalize(text).replace(_SPACE_MARK, " ")

    def fallback(self, code_point: int) -> list[int]:
        """Return an unknown character's byte ids, or the unknown id without byte fallback."""
        if not self.byte_ids:
            return [self.trie.unknown]
        return [self.byte_ids[value] for value in chr(code_point).encode()]


def load_piece_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load a model from any file system, by default from the ``TOKENIZER_DIR`` directory."""
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"name a model file, or set {TOKENIZER_DIR_ENV_VAR} to a folder of tokenizers"
            )
        path = "file://" + os.path.abspath(
            os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL)
        )
    return PieceModel.from_bytes(read_bytes(spark, path))


def _split_words(
    texts: pa.Array, model: PieceModel
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Normalise and split texts, returning dictionary-encoded words and per-text word offsets."""
    normalised = pa.array(map(model.normalise, to_python_strings(texts)), pa.string())
    data = concatenated_bytes(normalised)
    text_offsets = counts_to_offsets(byte_lengths(normalised))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = model.can_cut[data[:-1], data[1:]]
    is_word_start[text_offsets] = True
    word_starts = np.flatnonzero(is_word_start)
    return pc.dictionary_encode(
        to_binary_array(data, np.diff(word_starts))
    ), np.searchsorted(word_starts, text_offsets)


def _best_ids(lattice: Lattice, model: PieceModel) -> pa.ListArray:
    """Return the token ids on each word's best path."""
    nodes = lattice.best_path_nodes()
    piece_ids = lattice.piece(nodes, lattice.last_length[nodes]).astype(np.int32)
    is_unknown = piece_ids == model.trie.unknown
    codes, inverse = np.unique(
        lattice.codes[nodes[is_unknown] - 1], return_inverse=True
    )
    fallback_ids = pa.array(
        map(model.fallback, codes.tolist()), pa.list_(pa.int32())
    ).take(inverse)
    id_counts = np.ones(len(piece_ids), np.int64)
    id_counts[is_unknown] = fallback_ids.value_lengths()
    ids = np.repeat(piece_ids, id_counts)
    ids[np.repeat(is_unknown, id_counts)] = fallback_ids.flatten()
    word_ends = counts_to_offsets(id_counts)[
        np.searchsorted(nodes, lattice.last_nodes, "right")
    ]
    return to_list_array(ids, np.diff(word_ends, prepend=0))


def _next_best_paths(
    lattice: Lattice,
    model: PieceModel,
    words: np.ndarray,
    id_offsets: np.ndarray,
    n: int,
) -> Iterator[tuple[float, list[tuple]]]:
    """Yield a text's ``n`` next-best paths, each as a score loss and edits to the best ids."""

    def get_edge_ids(node: int, length: int) -> list[int]:
        piece_id = int(lattice.piece(node, length))
        return (
            model.fallback(lattice.codes[node - 1])
            if piece_id == model.trie.unknown
            else [piece_id]
        )

    if not n or not len(words):
        return
    margins = lattice.margin[lattice.last_nodes[words]]
    positions = sorted(np.argsort(margins, kind="stable")[:n].tolist())
    (_, best_path), *alternatives = islice(lattice.search(words[positions]), n + 1)
    for loss, path in alternatives:
        edits = []
        for position, edges, best_edges in zip(positions, path, best_path):
            if edges != best_edges:
                start, end = (
                    id_offsets[position : position + 2] - id_offsets[0]
                ).tolist()
                edits.append(
                    (
                        start,
                        end - start,
                        [i for edge in edges for i in get_edge_ids(*edge)],
                    )
                )
        yield loss, edits


def _decode(ids: pa.ListArray, model: PieceModel) -> pa.Array:
    flat_ids = ids.flatten().fill_null(model.trie.unknown).to_numpy()
    in_vocab = (flat_ids >= 0) & (flat_ids < len(model.surfaces))
    surfaces = model.surfaces.take(np.where(in_vocab, flat_ids, model.trie.unknown))
    joined = pc.binary_join(
        to_list_array(surfaces, ids.value_lengths().fill_null(0).to_numpy()), b""
    )
    prefix = " " if model.adds_space else ""
    return pa.array(
        [text.removeprefix(prefix) for text in to_python_strings(joined)], pa.string()
    )


def _encode(texts: pa.Array, model: PieceModel, n_best: int) -> pa.Array:
    encoded_words, word_offsets = _split_words(texts, model)
    words = encoded_words.indices.to_numpy()
    lattice = Lattice(to_python_strings(encoded_words.dictionary), model.trie)
    ids_by_word = _best_ids(lattice, model).take(words)
    id_offsets = counts_to_offsets(ids_by_word.value_lengths().to_numpy())
    ids = to_list_array(ids_by_word.flatten(), np.diff(id_offsets[word_offsets]))
    word_scores = lattice.best[lattice.last_nodes][words]
    scores = []
    alternatives = []
    for start, stop in zip(word_offsets.tolist(), word_offsets[1:].tolist()):
        scores.append(float(word_scores[start:stop].sum()))
        next_paths = _next_best_paths(
            lattice, model, words[start:stop], id_offsets[start:], n_best - 1
        )
        alternatives.append([(scores[-1] - loss, edits) for loss, edits in next_paths])
    return to_struct_array(
        ids=ids,
        score=np.array(scores),
        alternatives=pa.array(alternatives, _ALTERNATIVES_TYPE),
        round_trip=pc.equal(_decode(ids, model), texts),
    )


def encode_texts(docs: DataFrame, model: PieceModel, n_best: int = 4) -> DataFrame:
    """Add each full text's ``n_best`` segmentations as ``ids, score, alternatives, round_trip``.

    ``ids`` and ``score`` describe the best segmentation. ``alternatives`` holds the next-best ones,
    if any, each as a ``score`` and a list of ``edits`` to ``ids``; use ``nth_best`` to reconstruct
    one. ``round_trip`` is true if decoding ``ids`` reproduces the text. Score ties go to the path
    whose later pieces are longer.

    Each row is encoded independently, regardless of its id. A null text is treated as empty: no ids
    and a score of zero. Strings such as ``</s>`` are ordinary text and never become control ids.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    alternatives_ddl = from_arrow_type(_ALTERNATIVES_TYPE).simpleString()
    schema = f"ids array<int>, score double, alternatives {alternatives_ddl}, round_trip boolean"
    return with_struct_fields(
        docs, map_texts(lambda texts: _encode(texts, model, n_best), schema)
    )


def nth_best(rank: int) -> Column:
    """Return the ids of an encoded row's segmentation at 1-based ``rank``, or null if absent."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    if rank == 1:
        return F.col("ids")
    return F.aggregate(
        F.reverse(F.get("alternatives", rank - 2)["edits"]), F.col("ids"), apply_edit
    )


def decode_ids(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text. A null array decodes to an empty string.

    Control ids produce no output. Unknown, null and out-of-range ids decode to ``⁇`` surrounded by
    spaces, and invalid UTF-8 bytes decode to U+FFFD.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in size_bounded_slices(
                batch.value_lengths().fill_null(0).to_numpy(), _ID_BATCH_SIZE
            ):
                yield _decode(batch[chunk], model)

    return F.arrow_udf(decode, "string")(ids)
