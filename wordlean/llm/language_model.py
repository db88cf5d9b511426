"""A hidden Markov language model, trained with Baum-Welch on the full corpus.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. The
vocabulary is an uncapped table of all training tokens. The most frequent tokens each get a
dedicated symbol. The rest are bucketed into shared symbols by their last two bytes, and split the
symbol's probability in proportion to their counts. This keeps the HMM parameters at a fixed size
while still giving every word its own probability.

Each Baum-Welch pass aggregates expected counts within partitions and then across them. Texts are
scored with the scaled forward algorithm, which gives their exact likelihood.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordlean.llm.batches import (
    WIDE_SLICE_BYTES,
    EncodedWords,
    to_binary_array,
    byte_lengths,
    concatenated_bytes,
    to_list_array,
    map_texts,
    to_struct_array,
    slice_text_batches,
)
from wordlean.llm.columns import null_to_empty
from wordlean.llm.frames import with_struct_fields
from wordlean.llm.hmm import HiddenMarkovModel
from wordlean.session import store

END = ""

_SHARED_SYMBOLS = 509
_LONGEST_COMMON_WORD = 48
_ENCODED = "symbols binary, rare array<string>, n_tokens bigint, log_counts double, log_masses double"


@dataclass(frozen=True)
class Vocabulary:
    """Token counts, with all tokens in ``counts`` and the most frequent also in ``common``.

    Each word's weight is its count plus one. ``masses`` sums the weights by symbol, adding one to
    each shared symbol for out-of-vocabulary words.
    """

    counts: DataFrame
    common: pa.Table
    masses: np.ndarray
    n_tokens: int
    n_distinct: int


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts materialized as vocabulary symbols, reusable for both training and scoring."""

    rows: DataFrame
    vocabulary: Vocabulary

    def where(self, condition: Column | str) -> TokenizedTexts:
        """Filter the texts by a condition on ``doc_id``."""
        return replace(self, rows=self.rows.where(condition))


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary, a trained HMM, and the mean per-token log10-likelihood of each training pass."""

    vocabulary: Vocabulary
    states: HiddenMarkovModel
    history: tuple[float, ...]


def shared_symbols(words: pa.Array) -> np.ndarray:
    """Hash each word's last two bytes to the shared symbol used if it has no dedicated symbol."""
    sizes = byte_lengths(words)
    data = np.append(concatenated_bytes(words), np.zeros(2, np.uint8))
    last_byte, prev_byte = (
        data[np.cumsum(sizes) - offset].astype(np.int32) * (sizes >= offset)
        for offset in (1, 2)
    )
    return (prev_byte * 31 + last_byte) % _SHARED_SYMBOLS


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 4 * WIDE_SLICE_BYTES):
        word_counts = pc.value_counts(
            pc.ascii_split_whitespace(pc.ascii_lower(batch["text"])).flatten()
        )
        words, counts = word_counts.filter(
            pc.not_equal(word_counts.field("values"), "")
        ).flatten()
        words = pa.concat_arrays([words, pa.array([END], words.type)])
        counts = np.append(counts.to_numpy(), len(batch))
        yield pa.record_batch(
            {"word": words, "symbol": shared_symbols(words), "n": counts}
        )


def _most_frequent(counts: DataFrame, *limits: int) -> tuple[pa.Table, list[int]]:
    """Return the end token and the most frequent short words, and how many fit within each limit.

    Words with tied counts are included or excluded together. The count threshold comes from a
    histogram, so only the selected words are collected to the driver.
    """
    is_end = F.col("word") == END
    is_short = F.octet_length("word") <= _LONGEST_COMMON_WORD
    histogram = (
        counts.where(is_short & ~is_end).groupBy("n").count().orderBy(F.desc("n"))
    )
    histogram = histogram.take(max(limits))
    sizes = np.cumsum([1, *(n_words for _, n_words in histogram)])
    n_bins = np.searchsorted(sizes, limits, "right") - 1
    threshold = histogram[max(n_bins)].n if max(n_bins) < len(histogram) else 0
    top_words = counts.where(is_end | is_short & (F.col("n") > threshold)).withColumn(
        "is_end", is_end
    )
    table = top_words.toArrow().sort_by(
        [(name, "descending") for name in ("is_end", "n", "word")]
    )
    if not len(table):
        table = pa.Table.from_pylist([{"word": END, "symbol": 0, "n": 0}], table.schema)
    return table.drop_columns("is_end"), sizes[n_bins].tolist()


def count_vocabulary(
    docs: DataFrame, own_symbols: int = 8000, common_words: int = 200_000
) -> Vocabulary:
    """Build a vocabulary from the token counts of all texts.

    Up to ``own_symbols`` tokens get a dedicated symbol. Up to ``common_words`` tokens are copied to
    each task, so only rarer ones need a join and frequent words cannot cause partition skew.
    ``common_words`` does not affect scores.
    """
    if not 0 < own_symbols <= min(common_words, 2**16 - _SHARED_SYMBOLS):
        raise ValueError(
            "own_symbols must be positive, within common_words, and fit into 16 bits"
        )
    texts = docs.select(null_to_empty("text").alias("text"))
    partial_counts = texts.mapInArrow(
        _count_tokens, "word string, symbol int, n bigint"
    )
    counts = store(partial_counts.groupBy("word", "symbol").agg(F.sum("n").alias("n")))
    by_symbol = counts.groupBy("symbol").agg(F.sum("n"), F.count("*")).collect()
    common, (n_dedicated, _) = _most_frequent(counts, own_symbols, common_words)
    shared_masses = np.ones(_SHARED_SYMBOLS)
    symbols = common["symbol"].to_numpy().copy()
    for symbol, n_tokens, n_distinct in by_symbol:
        shared_masses[symbol] += n_tokens + n_distinct
    word_masses = common["n"].to_numpy()[:n_dedicated] + 1
    shared_masses -= np.bincount(
        symbols[:n_dedicated], word_masses * (word_masses > 1), _SHARED_SYMBOLS
    )
    symbols[:n_dedicated] = _SHARED_SYMBOLS + np.arange(n_dedicated)
    common = common.drop_columns("symbol").append_column("symbol", pa.array(symbols))
    totals = (sum(row[column] for row in by_symbol) for column in (1, 2))
    return Vocabulary(
        counts, common.combine_chunks(), np.append(shared_masses, word_masses), *totals
    )


def tokenize_texts(
    docs: DataFrame | TokenizedTexts, vocabulary: Vocabulary
) -> TokenizedTexts:
    """Materialize each text's symbols, its rare words, and the partial sums that need no join."""
    if isinstance(docs, TokenizedTexts):
        if docs.vocabulary is not vocabulary:
            raise ValueError("the texts were tokenized with another vocabulary")
        return docs
    common = vocabulary.common
    log_masses = np.log10(vocabulary.masses)

    def encode(texts: pa.Array) -> pa.Array:
        symbol_by_rank = common["symbol"].to_numpy()
        log_count_by_rank = np.log10(common["n"].to_numpy() + 1)
        words = EncodedWords.of(pc.ascii_lower(texts))
        rank = pc.index_in(words.vocabulary, common["word"]).fill_null(-1).to_numpy()
        symbols = np.where(
            rank < 0, shared_symbols(words.vocabulary), symbol_by_rank[rank]
        )
        log_counts = np.where(rank < 0, 0, log_count_by_rank[rank])
        ids = words.ids.astype(np.intp)
        rare_positions = np.flatnonzero((rank < 0)[ids])
        n_rare = np.bincount(words.owners[rare_positions], minlength=len(texts))
        terminated = np.insert(
            symbols.astype("<u2")[ids], np.cumsum(words.counts), symbol_by_rank[0]
        )
        return to_struct_array(
            symbols=to_binary_array(terminated, 2 * (words.counts + 1)),
            rare=to_list_array(words.vocabulary.take(ids[rare_positions]), n_rare),
            n_tokens=words.counts + 1,
            log_counts=words.total(log_counts[ids]) + log_count_by_rank[0],
            log_masses=words.total(log_masses[symbols][ids])
            + log_masses[symbol_by_rank[0]],
        )

    encoded = map_texts(encode, _ENCODED, WIDE_SLICE_BYTES)
    encoded_df = with_struct_fields(docs.select("doc_id", "text"), encoded).drop("text")
    indexed_df = encoded_df.withColumn("serial", F.monotonically_increasing_id())
    return TokenizedTexts(
        store(indexed_df.withColumn("n_rare", F.size("rare"))), vocabulary
    )


def _decode_sequences(blobs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return concatenated_bytes(blobs).view("<u2"), byte_lengths(blobs) // 2


def _expected_counts(
    sequences: DataFrame, hmm: HiddenMarkovModel
) -> tuple[np.ndarray, float]:
    """Run one distributed E-step. The driver collects only one row of counts per symbol."""
    n_symbols, n_states = hmm.emissions.shape
    columns = [*(f"state_{state}" for state in range(n_states)), "likelihood"]
    shape = (n_symbols + n_states + 1, len(columns))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            counts, log_likelihood = hmm.expected_counts(
                *_decode_sequences(batch["symbols"])
            )
            sums[:, :-1] += counts
            sums[-1, -1] += log_likelihood
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch([nonzero_rows, *sums[nonzero_rows].T], ["row", *columns])

    schema = ", ".join(["row bigint", *(f"{name} double" for name in columns)])
    aggregated = (
        sequences.mapInArrow(count_partition, schema)
        .groupBy("row")
        .sum(*columns)
        .toArrow()
    )
    totals = np.zeros(shape)
    totals[aggregated["row"].to_numpy()] = np.column_stack(aggregated.columns[1:])
    return totals[:, :-1], float(totals[-1, -1])


def fit_language_model(
    docs: DataFrame | TokenizedTexts,
    n_states: int = 8,
    n_passes: int = 6,
    vocabulary: Vocabulary | None = None,
) -> LanguageModel:
    """Train on every token of every row with ``n_passes`` passes of Baum-Welch.

    Duplicate rows are counted each time. Null texts are treated as empty, so they contain only the
    end token. An empty input produces a model with uniform symbol probabilities.
    """
    if vocabulary is None:
        vocabulary = (
            docs.vocabulary
            if isinstance(docs, TokenizedTexts)
            else count_vocabulary(docs)
        )
    sequences = tokenize_texts(docs, vocabulary).rows.select("symbols")
    unigram = vocabulary.masses / vocabulary.masses.sum()
    hmm = HiddenMarkovModel.near(unigram, n_states)
    history = []
    for _ in range(n_passes):
        counts, log_likelihood = _expected_counts(sequences, hmm)
        hmm = HiddenMarkovModel.from_counts(counts, unigram)
        history.append(log_likelihood / max(vocabulary.n_tokens, 1))
    return LanguageModel(vocabulary, hmm, tuple(history))


def score_texts(docs: DataFrame | TokenizedTexts, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score`` for each input row, regardless of id.

    ``score`` is the log10-probability of the full text under the model, and ``base_score`` is the
    same under a unigram model with add-one smoothing. ``n_known`` counts the tokens seen in
    training. Null and empty texts are scored as a single end token. Other columns are dropped.
    """
    vocabulary, hmm = model.vocabulary, model.states

    def score_sequences(symbols: pa.Array) -> pa.Array:
        return pa.array(hmm.log10_likelihoods(*_decode_sequences(symbols)))

    encoded_df = tokenize_texts(docs, vocabulary).rows
    known_words = vocabulary.counts.select(F.col("word").alias("known"), "n")
    # One integer sorts much faster than a string, so use BETWEEN to keep words out of the join key.
    words_match = F.col("word").between(F.col("known"), F.col("known"))
    rare_word_stats = (
        encoded_df.select("serial", F.explode("rare").alias("word"))
        .join(
            known_words.hint("merge"), (F.hash("word") == F.hash("known")) & words_match
        )
        .groupBy("serial")
        .agg(
            F.count("*").alias("n_found"),
            F.sum(F.log10(F.col("n") + 1)).alias("log_found"),
        )
    )
    scored_df = encoded_df.withColumn(
        "of_symbols", F.arrow_udf(score_sequences, "double")("symbols")
    )
    log_counts = F.col("log_counts") + F.coalesce("log_found", F.lit(0))
    n_common = F.col("n_tokens") - F.col("n_rare") if vocabulary.n_tokens else F.lit(0)
    log_total = math.log10(vocabulary.n_tokens + vocabulary.n_distinct + 1)
    return scored_df.join(rare_word_stats, "serial", "left").select(
        "doc_id",
        "n_tokens",
        (n_common + F.coalesce("n_found", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("of_symbols") + log_counts - F.col("log_masses")).alias("score"),
    )
