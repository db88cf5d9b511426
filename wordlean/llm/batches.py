"""Helpers for processing Arrow batches in size-bounded slices within a task.

Texts are never split: a text that exceeds the size limit gets its own slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from wordlean.llm.columns import null_to_empty

# Intermediate arrays take up to 70x the slice size, and the JVM may already fill executor memory.
SLICE_BYTES = 1 << 20
# For steps that use little memory per byte and benefit from repeated words or passages in a slice.
WIDE_SLICE_BYTES = 4 << 20


def size_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``, or of one oversized item."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        cutoff = np.searchsorted(
            cumulative_sizes, cumulative_sizes[start] - sizes[start] + limit, "right"
        )
        stop = max(start + 1, int(cutoff))
        yield slice(start, stop)
        start = stop


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the length in bytes of each string or binary value."""
    return pc.binary_length(values).to_numpy().astype(np.int64)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``limit`` bytes of ``text``, which must not be null."""
    for batch in batches:
        for row_slice in size_bounded_slices(byte_lengths(batch["text"]), limit):
            yield batch[row_slice]


def map_texts(
    compute: Callable[[pa.Array], pa.Array], result_type: str, limit: int = SLICE_BYTES
) -> Column:
    """Apply ``compute`` to slices of ``text`` in an Arrow UDF, treating nulls as empty strings."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in size_bounded_slices(byte_lengths(texts), limit):
                yield compute(texts[row_slice])
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(map_slices, result_type)(null_to_empty("text"))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that rows with the same key stay in one batch."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_key_start]])
            pending = []
        pending.append(batch[last_key_start:])
    if pending:
        yield pa.concat_batches(pending)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from columns of equal length."""
    return pa.record_batch(fields).to_struct_array()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within that group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive values into a list array, with list lengths given by ``counts``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split a buffer into a binary array, with byte lengths given by ``sizes``."""
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def concatenated_bytes(values: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all string or binary values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    if data is None or not len(values):
        return np.empty(0, np.uint8)
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data, np.uint8)[start:end]


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode values to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: ``ids`` index ``vocabulary`` and ``owners`` index the texts."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Tokenize on ASCII whitespace (space and U+0009 to U+000D) and encode the words."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = pc.dictionary_encode(tokens.flatten())
        ids = encoded.indices.to_numpy()
        is_word = (byte_lengths(encoded.dictionary) > 0)[ids]
        text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
        return cls(
            encoded.dictionary,
            ids[is_word],
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, word_values, len(self.counts)).astype(float)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.cumsum(self.counts)[self.owners] - np.arange(len(self.ids))

    def window_ids(self, width: int) -> np.ndarray:
        """Dictionary-encode the n-grams of up to ``width`` words that start at each word."""
        windows = self.ids.astype(np.int64)
        remaining = self.remaining()
        for step in range(1, width):
            windows <<= 32
            windows[:-step] += (self.ids[step:] + 1) * (remaining[:-step] > step)
            windows = pd.factorize(windows)[0]
        return windows

    def window_hashes(self, width: int) -> np.ndarray:
        """Like ``window_ids``, but return 64-bit hashes that are consistent across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_pylist()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        word_hashes = word_hashes[self.ids]
        remaining = self.remaining()
        hashes = word_hashes.copy()
        for step in range(1, width):
            extended_hashes = mix64(hashes[:-step]) + word_hashes[step:]
            np.copyto(hashes[:-step], extended_hashes, where=remaining[:-step] > step)
        return mix64(hashes)
