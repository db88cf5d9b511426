"""Weakly supervised PII detection and redaction using only DataFrame functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. A single
pass over the corpus counts the vote patterns. From those counts, expectation-maximisation estimates
each labeler's reliability per PII type, and the resulting soft labels train a span classifier. The
classifier is compiled to a column expression, so detection and redaction require no shuffle.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordlean.llm.columns import let, null_to_empty, prefix_sums
from wordlean.llm.pii_kinds import PII_TYPES, PiiType
from wordlean.llm.weak_labels import SpanClassifier, train_span_classifier

LABELERS = ("regex", "gazetteer", "context")

_CONTEXT_CHARS = 48
# Classifier features in addition to the votes: length, spaces, punctuation and repeated characters.
_SHAPE_FLAGS = (r"^.{9}", r"^.{15}", r"^.{40}", " ", r"[().-]", r"(.)\1{3}")

CandidateDescriber = Callable[[PiiType, Column], Column]


@dataclass(frozen=True)
class PiiModel:
    """The PII types to detect and their classifiers, keyed by type name."""

    kinds: Sequence[PiiType]
    classifiers: Mapping[str, SpanClassifier]


def _find_candidates(text: Column, pii_type: PiiType) -> Column:
    """Return leftmost non-overlapping matches as ``start, end, votes, flags``, or null if none."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            value = matches[i]
            left_context = F.right(gaps[i], F.lit(_CONTEXT_CHARS))
            labels = [
                pii_type.regex(value),
                pii_type.gazetteer(value),
                pii_type.context(left_context),
            ]
            votes = [
                F.coalesce(label.cast("int") * 2 - 1, F.lit(0)) for label in labels
            ]
            return F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                F.array(*votes).alias("votes"),
                F.array(*[value.rlike(pattern) for pattern in _SHAPE_FLAGS]).alias(
                    "flags"
                ),
            )

        strides = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_sums(strides), build_candidate)

    def locate_if_matched(matches: Column) -> Column:
        split_text = F.split(text, pii_type.pattern)
        return F.when(
            F.size(matches) > 0,
            let(split_text, lambda gaps: locate_matches(matches, gaps)),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pii_type.pattern), 0), locate_if_matched
    )


def _describe_candidates(
    pii_types: Sequence[PiiType], describe: CandidateDescriber
) -> Column:
    """Apply ``describe(pii_type, candidate)`` to each candidate in ``text``, by type then start."""
    text = null_to_empty("text")

    def describe_type(pii_type: PiiType) -> Column:
        return F.transform(
            _find_candidates(text, pii_type), lambda span: describe(pii_type, span)
        )

    def concat_non_null(arrays: list[Column]) -> Column:
        return F.flatten(F.filter(F.array(*arrays), lambda array: array.isNotNull()))

    by_trigger = groupby(pii_types, key=lambda pii_type: pii_type.trigger)
    return concat_non_null(
        [
            F.when(text.rlike(trigger), concat_non_null([*map(describe_type, group)]))
            for trigger, group in by_trigger
        ]
    )


def fit_pii_model(
    docs: DataFrame, pii_types: Sequence[PiiType] = PII_TYPES
) -> PiiModel:
    """Fit one classifier per PII type on all candidates in ``docs``. No labels are required.

    Only counts are collected to the driver: one per type and combination of votes and flags, at
    most 1,728 per type. A type with no candidates, as in an empty table, uses a majority vote.
    """

    def extract_features(pii_type: PiiType, candidate: Column) -> Column:
        votes = candidate["votes"].alias("votes")
        flags = candidate["flags"].alias("flags")
        return F.struct(F.lit(pii_type.name).alias("kind"), votes, flags)

    candidates = docs.select(
        F.inline(_describe_candidates(pii_types, extract_features))
    )
    pattern_counts = sorted(
        candidates.groupBy("kind", "votes", "flags").count().collect()
    )

    def fit_classifier(pii_type: PiiType) -> SpanClassifier:
        rows = [row for row in pattern_counts if row.kind == pii_type.name]
        votes = np.array([row.votes for row in rows], float).reshape(-1, len(LABELERS))
        flags = np.array([row.flags for row in rows], float).reshape(
            -1, len(_SHAPE_FLAGS)
        )
        return train_span_classifier(
            votes, flags, np.array([row["count"] for row in rows], float)
        )

    return PiiModel(
        pii_types, {pii_type.name: fit_classifier(pii_type) for pii_type in pii_types}
    )


def _spans(model: PiiModel, threshold: float) -> Column:
    def score_candidate(pii_type: PiiType, candidate: Column) -> Column:
        classifier = model.classifiers[pii_type.name]
        votes = candidate["votes"]
        logit = F.lit(classifier.bias)
        for i, (no_weight, yes_weight) in enumerate(zip(classifier.no, classifier.yes)):
            logit += F.lit([no_weight, 0.0, yes_weight])[votes[i] + 1]
        for i, weight in enumerate(classifier.flags):
            logit += candidate["flags"][i].cast("int") * weight
        return F.struct(
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            F.lit(pii_type.name).alias("kind"),
            (1 / (1 + F.exp(-logit))).alias("probability"),
            (F.lit(pii_type.certain) & (votes[0] == 1)).alias("certain"),
        )

    candidates = _describe_candidates(model.kinds, score_candidate)
    return F.filter(
        candidates, lambda span: span["certain"] | (span["probability"] > threshold)
    )


def find_pii(docs: DataFrame, model: PiiModel, threshold: float = 0.5) -> DataFrame:
    """Add a ``pii`` array of ``start, end, kind, probability, certain``, ordered by type and start.

    Offsets are zero-based code point positions with an exclusive end. A well-formed email address,
    IP address, card number or international phone number is ``certain`` and always reported; other
    candidates need a probability above ``threshold``. Spans of different types may overlap. Each
    row is scored independently on its full text, regardless of its id. A null or empty text has no
    spans.
    """
    return docs.withColumn("pii", _spans(model, threshold))


def _redact_spans(utf32_text: Column, spans: Column) -> Column:
    """Replace spans, sorted by start, in UTF-32 text. Fixed-width encoding makes slicing cheap."""

    def decode_slice(start: Column, end: Column) -> Column:
        segment = F.substring(utf32_text, start * 4 + 1, (end - start) * 4)
        # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

    def rebuild_text(ends: Column) -> Column:
        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            segment = F.concat(decode_slice(prev_end, span["start"]), placeholder)
            return F.when(prev_end <= span["start"], segment)

        suffix = decode_slice(F.array_max(ends), (F.length(utf32_text) / 4).cast("int"))
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    return let(F.sort_array(spans["end"]), rebuild_text)


def redact_pii(docs: DataFrame, model: PiiModel, threshold: float = 0.5) -> DataFrame:
    """Replace each ``find_pii`` span in ``text`` with a type placeholder, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Texts without spans,
    including nulls, and all other columns are unchanged.
    """
    text = F.col("text")

    def redact_text(spans: Column) -> Column:
        redacted = let(
            F.encode(F.make_valid_utf8(text), "UTF-32"),
            lambda t: _redact_spans(t, spans),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    return docs.withColumn(
        "text", let(F.sort_array(_spans(model, threshold)), redact_text)
    )
