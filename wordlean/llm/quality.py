"""Quality filtering with interpretable rules learned from the metrics of labelled documents.

Computing the metrics requires no shuffle. The learned rules compile to a single ordered ``CASE``
expression over the metrics, and each rejected document is tagged with the rule that rejected it.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordlean.llm.batches import (
    EncodedWords,
    byte_lengths,
    concatenated_bytes,
    map_texts,
    to_struct_array,
)
from wordlean.llm.decision_lists import Rule, first_matching_rule, learn_rules
from wordlean.llm.frames import bounded_sample, with_struct_fields, with_labels
from wordlean.session import store

_WINDOW_SIZE = 5
_BYTE_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".!?",
    "n_spaces": b" \t\n\v\f\r",
    "n_continuations": bytes(range(0x80, 0xC0)),
}
_COUNT_COLUMNS = (
    "n_words word_chars n_symbols n_capitals n_digits n_stops n_lines n_dup_lines n_repeat_words "
    "n_distinct_words"
).split()
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
}
QUALITY_METRICS = ("n_words", *_RATIOS)


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    byte_to_class = np.zeros(256, np.uint8)
    n_classes = len(_BYTE_CLASSES) + 1
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values(), start=1):
        byte_to_class[list(class_bytes)] = class_id
    sizes = byte_lengths(texts)
    bin_indices = np.repeat(np.arange(len(texts)) * n_classes, sizes)
    bin_indices += byte_to_class[concatenated_bytes(texts)]
    histogram = np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    counts = dict(zip(_BYTE_CLASSES, histogram.T[1:]))
    return counts | {
        "word_chars": sizes - counts["n_spaces"] - counts["n_continuations"]
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    encoded = pc.dictionary_encode(lines.flatten())
    line_ids = encoded.indices.to_numpy()
    has_word = (byte_lengths(pc.ascii_trim_whitespace(encoded.dictionary)) > 0)[
        line_ids
    ]
    row_indices = pc.list_parent_indices(lines).to_numpy()[has_word]
    is_duplicate = pd.Index(row_indices << 32 | line_ids[has_word]).duplicated()
    return {
        "n_lines": np.bincount(row_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(row_indices[is_duplicate], minlength=len(texts)),
    }


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = EncodedWords.of(texts)
    is_repeated = pd.Index(
        words.owners << 32 | words.window_ids(_WINDOW_SIZE)
    ).duplicated(keep=False)
    starts = np.flatnonzero(is_repeated & (words.remaining() >= _WINDOW_SIZE))
    in_repeated_ngram = np.zeros(len(is_repeated), bool)
    in_repeated_ngram[starts[:, None] + np.arange(_WINDOW_SIZE)] = True
    return {
        "n_words": words.counts,
        "n_repeat_words": words.total(in_repeated_ngram),
        "n_distinct_words": words.total(
            ~pd.Index(words.owners << 32 | words.ids).duplicated()
        ),
    }


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    counts = _count_characters(texts) | _count_lines(texts) | _word_counts(texts)
    return to_struct_array(
        **{name: counts[name].astype(np.int64) for name in _COUNT_COLUMNS}
    )


def compute_quality_metrics(
    docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20
) -> DataFrame:
    """Add full-text counts, the ``QUALITY_METRICS`` used by the rules, and ``base_failed``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    the characters in ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` the words covered by 5-grams that occur more than once in the text.
    A text fails the base check if it has too few words, or too many in repeated 5-grams.

    Rows are processed independently, regardless of id. Null or empty texts get all zeros and fail.
    """
    counts_df = with_struct_fields(
        docs,
        map_texts(
            _compute_text_counts, ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        ),
    )
    ratios = {
        name: F.col(num) / F.greatest(denom, F.lit(1))
        for name, (num, denom) in _RATIOS.items()
    }
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return counts_df.withColumns(ratios | {"base_failed": base_failed})


def fit_quality_rules(
    metrics_df: DataFrame, labels: DataFrame, max_examples: int = 100_000
) -> list[Rule]:
    """Learn rules to reject documents that pass the base check but have a ``quality`` label of 0.

    The rules are fitted on a sample of up to ``max_examples`` labelled rows. Null and conflicting
    labels are ignored, and rows are deduplicated. Returns no rules unless the sample contains both
    classes.
    """
    candidates = metrics_df.where("NOT base_failed").select("doc_id", *QUALITY_METRICS)
    labelled_df = store(with_labels(candidates, labels, "quality").distinct())
    examples = (
        bounded_sample(labelled_df, max_examples, "doc_id").toArrow().sort_by("doc_id")
    )
    return learn_rules(
        examples.select(QUALITY_METRICS).to_pandas(), examples["label"].to_numpy() == 0
    )


def apply_quality_rules(metrics_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rule`` (the first to reject the row) and ``kept`` (passes all rules and the base check)."""
    flagged_df = metrics_df.withColumn("rule", first_matching_rule(rules))
    return flagged_df.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
