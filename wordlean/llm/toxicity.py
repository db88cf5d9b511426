"""Toxicity scoring with a weighted lexicon and an Aho-Corasick automaton.

Text is normalized so that ``1d10t`` and Cyrillic homoglyph variants both match ``idiot``. A single
scan then finds all terms and exception phrases; terms inside an exception are ignored. The weights
of the remaining matches are summed, normalized by text length, and passed through a sigmoid to
produce a score.

Scoring requires no shuffle. A lexicon can be handwritten, or extended and weighted from labels.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import islice

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordlean.llm.batches import (
    SLICE_BYTES,
    EncodedWords,
    code_points,
    to_list_array,
    map_texts,
    to_python_strings,
    to_struct_array,
    slice_text_batches,
)
from wordlean.llm.columns import null_to_empty
from wordlean.llm.folding import TEXT_SEPARATOR, TextNormalizer, standard_folding
from wordlean.llm.frames import bounded_sample, with_struct_fields, with_labels
from wordlean.session import store

STEM_WILDCARD = "*"

_LENGTH_SMOOTHING_WORDS = 100
_STEM_LENGTHS = range(3, 9)
_MAX_TERM_LENGTH = 40
_MIN_RATE_RATIO = 8
_MIN_EVIDENCE = 10
_LASSO, _RIDGE = 0.1, 0.02
# Overfitting to incidental words can lift an example's score to 1 - _LASSO, masking a false negative.
_MISSED_BELOW = (0.5, 1 - _LASSO)
_FIT_TOLERANCE = 1e-3
_MAX_FIT_STEPS = 2000


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and exception phrases. A term is a word, a phrase, or a stem ending in ``*``.

    The log-odds for a text of n words are ``bias`` + sum(matched weights) * 100 / (100 + n).
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    bias: float = -3.0


# Common English insults, and benign phrases that contain an insult.
SEED_LEXICON = Lexicon(
    dict.fromkeys(
        "asshole* bastard* dumbass* idiot* imbecile* moron* scum stupid".split(), 4.0
    ),
    ("idiot proof", "pond scum", "soap scum", "trash bag", "trash can", "clown fish"),
)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _length_factor(n_words: np.ndarray) -> np.ndarray:
    return _LENGTH_SMOOTHING_WORDS / (_LENGTH_SMOOTHING_WORDS + n_words)


class _LexiconMatcher:
    """Aho-Corasick matcher for a lexicon. Terms are indexed first, followed by exceptions."""

    def __init__(self, lexicon: Lexicon, normalizer: TextNormalizer) -> None:
        entries = [*lexicon.weights, *lexicon.exceptions]
        # "1" can represent "i" or "l", so the automaton treats the two letters as equivalent.
        patterns = [
            (
                normalized.rstrip() if entry.endswith(STEM_WILDCARD) else normalized
            ).replace("l", "i")
            for entry, normalized in zip(entries, normalizer.fold(entries))
        ]
        self.folding = normalizer
        self.n_terms = len(lexicon.weights)
        self.lengths = np.array([len(pattern) for pattern in patterns], np.int64)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for entry_id, pattern in enumerate(patterns):
            if pattern.strip():
                self.automaton.add_word(pattern, entry_id)
        self.automaton.make_automaton()

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text and term indices of matches outside exceptions, and word counts per text."""
        normalized = self.folding.fold_all(to_python_strings(texts)).replace("l", "i")
        matches = list(self.automaton.iter(normalized)) if len(self.automaton) else []
        ends, entry_ids = np.array(matches, np.int64).reshape(-1, 2).T
        starts = ends - self.lengths[entry_ids]
        is_term = entry_ids < self.n_terms
        order = np.lexsort([is_term, starts])
        max_exception_end = np.maximum.accumulate(np.where(is_term, -1, ends)[order])
        hits = order[ends[order] > max_exception_end]
        codes = code_points(normalized)
        bounds = np.append(np.flatnonzero(codes == ord(TEXT_SEPARATOR)), len(codes))
        n_words = (
            np.diff(np.searchsorted(np.flatnonzero(codes == ord(" ")), bounds)) - 1
        )
        return np.searchsorted(bounds, ends[hits]) - 1, entry_ids[hits], n_words


def _make_scoring_udf(lexicon: Lexicon):
    matcher = _LexiconMatcher(lexicon, standard_folding())
    weights = np.array(list(lexicon.weights.values()), float)
    bias = lexicon.bias

    def score(texts: pa.Array) -> pa.Array:
        text_indices, term_ids, n_words = matcher.scan(texts)
        density = np.bincount(
            text_indices, weights[term_ids], len(texts)
        ) * _length_factor(n_words)
        n_hits = np.bincount(text_indices, minlength=len(texts))
        return to_struct_array(toxicity=_sigmoid(bias + density), n_hits=n_hits)

    return map_texts(score, "toxicity double, n_hits bigint")


def score_toxicity(docs: DataFrame, lexicon: Lexicon = SEED_LEXICON) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and ``n_hits``, the number of term matches.

    The score depends only on the row's full text, so null and duplicate ids have no effect. Null
    or empty text has no matches and is scored from the lexicon's bias alone.
    """
    return with_struct_fields(docs, _make_scoring_udf(lexicon))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = SEED_LEXICON, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``score_toxicity`` score is below ``threshold``, unchanged."""
    return docs.where(_make_scoring_udf(lexicon)["toxicity"] < threshold)


def _word_counts(examples: DataFrame, usual_words: float = np.inf) -> DataFrame:
    """Compute each normalized ``word``'s document frequency in ``toxic`` and ``clean`` examples.

    Examples with more than ``usual_words`` distinct words are downweighted proportionally.
    """
    normalizer = standard_folding()

    def count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 2 * SLICE_BYTES):
            words = EncodedWords.of(
                pa.array(normalizer.fold(to_python_strings(batch["text"])))
            )
            vocab_size = len(words.vocabulary)
            text_indices, word_ids = np.divmod(
                pd.unique(words.owners * vocab_size + words.ids), vocab_size
            )
            is_toxic = batch["label"].to_numpy()[text_indices] == 1
            weights = np.minimum(
                1, usual_words / np.bincount(text_indices)[text_indices]
            )
            toxic, clean = (
                np.bincount(word_ids, weights * mask, vocab_size).astype(float)
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"word": words.vocabulary, "toxic": toxic, "clean": clean}
            )

    partial_counts = examples.mapInArrow(
        count_by_label, "word string, toxic double, clean double"
    )
    return (
        partial_counts.groupBy("word")
        .sum("toxic", "clean")
        .toDF("word", "toxic", "clean")
    )


def _aggregate_term_counts(word_counts: DataFrame) -> DataFrame:
    """Aggregate word counts by ``term``, which is either a full word or a wildcard stem."""
    stems = [
        F.when(
            F.length("word") >= n,
            F.concat(F.substring("word", 1, n), F.lit(STEM_WILDCARD)),
        )
        for n in _STEM_LENGTHS
    ]
    return (
        word_counts.select(
            F.explode(F.array("word", *stems)).alias("term"), "toxic", "clean"
        )
        .where(F.length("term").between(1, _MAX_TERM_LENGTH))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _select_candidate_terms(
    counts: DataFrame, total_toxic: float, total_clean: float
) -> Iterator[str]:
    """Yield all terms significantly overrepresented in toxic examples, most significant first."""
    if not total_toxic or not total_clean:
        return
    toxic, clean = F.col("toxic"), F.col("clean")
    pooled_rate = (toxic + clean) / (total_toxic + total_clean)
    log_likelihood_ratio = sum(
        F.when(
            observed > 0, observed * F.log(observed / (pooled_rate * total))
        ).otherwise(0)
        for observed, total in [(toxic, total_toxic), (clean, total_clean)]
    )
    is_overrepresented = toxic / total_toxic >= _MIN_RATE_RATIO * clean / total_clean
    terms = counts.where(is_overrepresented & (log_likelihood_ratio >= _MIN_EVIDENCE))
    for row in (
        terms.orderBy(log_likelihood_ratio.desc(), "term")
        .select("term")
        .toLocalIterator()
    ):
        yield row.term


def _fit_weights(hits: pa.Table, initial_lexicon: Lexicon) -> Lexicon:
    """Fit non-negative regularized logistic regression by scaled projected gradient descent.

    Words that merely co-occur with real insults are explained away and end up with zero weight.
    """
    terms = hits["terms"].combine_chunks()
    labels = hits["label"].to_numpy()
    prior_weights = np.array([*initial_lexicon.weights.values(), initial_lexicon.bias])
    is_term = np.arange(len(prior_weights)) < len(initial_lexicon.weights)
    text_indices = terms.value_parent_indices().to_numpy()
    rows = np.append(text_indices, np.arange(len(labels)))
    columns = np.append(
        terms.flatten().to_numpy(), np.full(len(labels), len(prior_weights) - 1)
    )
    values = np.append(
        _length_factor(hits["n_words"].to_numpy())[text_indices], np.ones(len(labels))
    )
    row_sums, weights = np.bincount(rows, values), prior_weights
    for _ in range(_MAX_FIT_STEPS):
        fitted = _sigmoid(np.bincount(rows, values * weights[columns]))
        gradient, curvature = (
            np.bincount(columns, values * per_row[rows], len(prior_weights))
            for per_row in (fitted - labels, fitted * (1 - fitted) * row_sums)
        )
        gradient = (
            gradient
            + _RIDGE * (weights - prior_weights)
            + _LASSO * (is_term & (prior_weights == 0))
        )
        unprojected = weights - np.clip(gradient / (curvature + _RIDGE), -1, 1)
        weights, previous_weights = (
            np.where(is_term, np.maximum(unprojected, 0), unprojected),
            weights,
        )
        if np.abs(weights - previous_weights).max() < _FIT_TOLERANCE:
            break
    positive_weights = {
        term: weight
        for term, weight in zip(initial_lexicon.weights, weights.tolist())
        if weight > 0
    }
    return replace(initial_lexicon, weights=positive_weights, bias=float(weights[-1]))


def _fit_term_weights(examples: DataFrame, seed: Lexicon, terms: list[str]) -> Lexicon:
    """Fit weights for ``seed`` and the additional ``terms``, keeping only positive weights."""
    initial_lexicon = replace(
        seed, weights=dict.fromkeys(terms, 0.0) | dict(seed.weights)
    )
    matcher = _LexiconMatcher(initial_lexicon, standard_folding())

    def match_terms(texts: pa.Array) -> pa.Array:
        text_indices, term_ids, n_words = matcher.scan(texts)
        n_hits = np.bincount(text_indices, minlength=len(texts))
        return to_struct_array(
            terms=to_list_array(term_ids.astype(np.int32), n_hits), n_words=n_words
        )

    hits = with_struct_fields(
        examples, map_texts(match_terms, "terms array<int>, n_words bigint")
    )
    return _fit_weights(
        hits.select("label", "terms", "n_words").toArrow(), initial_lexicon
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = SEED_LEXICON,
    terms_per_fit: int = 20_000,
    max_examples: int = 200_000,
) -> Lexicon:
    """Extend and reweight ``seed`` using the documents that have a ``toxic`` label.

    Examples are deduplicated by text and label. Candidate terms are selected from counts over all
    examples and fitted in batches of ``terms_per_fit``, together with the terms retained so far.
    False negatives and low-confidence toxic examples are then compared separately with the clean
    examples to find terms masked by the other toxic examples. This repeats until no new terms appear.

    Weights are fitted on a sample of up to ``max_examples`` examples. Null and conflicting labels
    are ignored. If either class has no examples, the seed is returned unchanged.
    """
    labelled = with_labels(
        docs.select("doc_id", null_to_empty("text").alias("text")), labels, "toxic"
    )
    examples = store(labelled.select("text", "label").distinct())
    class_counts = dict(examples.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return seed
    training_sample = bounded_sample(examples, max_examples, "text", "label")
    seen_terms = set(seed.weights)

    def extend_lexicon(lexicon: Lexicon, terms: Iterator[str]) -> Lexicon | None:
        new_terms = (term for term in terms if term not in seen_terms)
        result = None
        while batch := list(islice(new_terms, terms_per_fit)):
            seen_terms.update(batch)
            result = lexicon = _fit_term_weights(
                training_sample, seed, [*batch, *lexicon.weights]
            )
        return result

    word_counts = store(_word_counts(examples))
    term_counts = store(_aggregate_term_counts(word_counts).where("toxic > 0"))
    total_toxic, total_clean = (
        n or 0 for n in word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )

    def mine_hard_example_terms(lexicon: Lexicon) -> Iterator[str]:
        for threshold in _MISSED_BELOW:
            hard_examples = drop_toxic(examples.where("label = 1"), lexicon, threshold)
            # Downweight long texts, or a few that no term explains would dominate the counts.
            hard_counts = store(
                _word_counts(hard_examples, usual_words=total_clean / class_counts[0])
            )
            joined_counts = (
                _aggregate_term_counts(hard_counts)
                .drop("clean")
                .join(term_counts.drop("toxic"), "term")
            )
            yield from _select_candidate_terms(
                joined_counts, hard_counts.agg(F.sum("toxic")).first()[0], total_clean
            )

    initial_terms = _select_candidate_terms(term_counts, total_toxic, total_clean)
    fitted = extend_lexicon(seed, initial_terms) or _fit_term_weights(
        training_sample, seed, []
    )
    while extended := extend_lexicon(fitted, mine_hard_example_terms(fitted)):
        fitted = extended
    return fitted
