"""Test pattern-based PII spans against reference regexes, and spans added by weak supervision."""

import random
import re

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.support import (
    assert_other_columns_preserved,
    documents,
    load,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_rows
from wordlean.llm.pii import find_pii, fit_pii_model, redact_pii
from wordlean.llm.queries import personal_data
from wordlean.llm.weak_labels import fit_label_model, train_span_classifier

# Every name, number, key and address in this file is synthetic or a published test value.
REDACTION_CASES = {
    "😀 write to jo.e+1@mail.example.com.": "😀 write to [EMAIL].",
    "from 203.0.113.7\ufeff, not 203.0.113.256": "from [IP]\ufeff, not 203.0.113.256",
    "paid with 4111 1111 1111 1111 today": "paid with [CARD] today",
    "+1 (202) 555-0143 or call me at (202) 555-0188": "[PHONE] or call me at [LOCAL_PHONE]",
    "x@1.2.3.4 overlaps": "[EMAIL] overlaps",
    "Dear John Smith, ship to 12 Maple Street": "Dear [NAME], ship to [ADDRESS]",
    "SSN 321-54-9876, IBAN GB82 WEST 1234 5698 7654 32.": "SSN [SSN], IBAN [IBAN].",
    "mail joe [at] example [dot] org": "mail [SPELLED_EMAIL]",
    'API_KEY = "0123456789abcdef0123456789abcdef"': 'API_KEY = "[CREDENTIAL]"',
    "pushed with ghp_MadeUp0MadeUp1MadeUp2MadeUp3": "pushed with [CREDENTIAL]",
}
TEXTS_WITHOUT_PII = [
    "under the Apache License, Version 2.0",
    "order 1234 5678 9012 3456 of 2024 has 12 Large Boxes",
    "part 000-12-3456 and invoice 100-200-3000",
    "commit 0123456789abcdef0123456789abcdef01234567 of the-10-best-ways-to-bake-bread",
    "",
    None,
]


def test_certain_spans_match_reference_on_random_text(spark):
    rng = random.Random(3)
    fragments = [
        *"0129..--  ++@@()_aé😀\n",
        "255.",
        "256.",
        "007.",
        "1.1",
        "a@b.c",
        "41111111",
        "11111111",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "00000000000000000001.2.3.004",
    ]
    expected = list(map(plain.certain_pii, texts))
    assert {span[0] for spans in expected for span in spans} == set(plain.PII_PATTERNS)
    docs_df = documents(spark, enumerate(texts))
    result_rows = find_pii(docs_df, fit_pii_model(docs_df)).orderBy("doc_id").collect()
    assert [
        [(s.kind, s.start, s.end) for s in row.pii if s.certain] for row in result_rows
    ] == expected


def test_sample_documents_match_reference(spark, sample_folder):
    expected = []
    for doc_id, text in load(sample_folder, "documents", "doc_id", "text"):
        spans = plain.certain_pii(text)
        counts = [sum(span[0] == kind for span in spans) for kind in plain.PII_PATTERNS]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        tokens = re.finditer(r"(?i)token\W+([0-9a-f]{40})", text)
        credential_spans = [
            f"credential:{token.start(1)}:{token.end(1)}" for token in tokens
        ]
        all_spans = ",".join(filter(None, [serialized_spans, *credential_spans]))
        expected.append((doc_id, *counts, plain.sha256(serialized_spans), all_spans))
    assert any("credential" in row[-1] for row in expected)
    assert_rows(personal_data(spark, sample_folder), expected)


def test_redacts_pii_without_false_positives(spark):
    expected = [*REDACTION_CASES.items(), *zip(TEXTS_WITHOUT_PII, TEXTS_WITHOUT_PII)]
    docs_df = documents(spark, [(i, text) for i, (text, _) in enumerate(expected)])
    redacted_df = redact_pii(docs_df, fit_pii_model(docs_df))
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == [
        text for _, text in expected
    ]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(4)
    accuracies = np.array([0.95, 0.8, 0.62])
    true_labels = np.where(rng.random(50_000) < 0.3, 1, -1)[:, None]
    votes = np.where(rng.random((50_000, 3)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.prior == pytest.approx(0.3, abs=0.02)


def test_classifier_uses_shape_features_when_all_labelers_abstain():
    votes = np.array([[1.0, 1, 0], [-1, 0, -1]])
    flags = np.array([[1.0], [0]])
    classifier = train_span_classifier(votes, flags, np.array([1e9, 1e9]))
    assert classifier.bias < 0 < classifier.bias + classifier.flags[0]


def test_redaction_handles_long_runs_and_many_spans(spark):
    runs = ["7" * 300_000, "a" * 300_000 + " @", "1-" * 100_000, "+1" + " " * 300_000]
    texts = [*runs, "a@b" + ".c" * 100_000, "é 198.51.100.1 " * 20_000]
    docs_df = documents(spark, enumerate(texts))
    redacted_rows = redact_pii(docs_df, fit_pii_model(docs_df)).collect()
    assert [row.text for row in sorted(redacted_rows)] == [
        *runs,
        "[EMAIL]",
        "é [IP] " * 20_000,
    ]


def test_model_fit_on_empty_table_handles_edge_case_rows(spark):
    model = fit_pii_model(documents(spark, []))
    rows = [(None, "a@b.example"), (1, "a@b.example"), (1, "a@b.example"), (2, None)]
    pii_df = find_pii(with_conflicting_columns(documents(spark, rows)), model)
    assert_other_columns_preserved(pii_df, "pii")
    assert_rows(
        pii_df.selectExpr("doc_id", "size(pii)"), [(None, 1), (1, 1), (1, 1), (2, 0)]
    )
    assert "Exchange" not in get_physical_plan(pii_df)
    assert find_pii(documents(spark, []), model).isEmpty()
