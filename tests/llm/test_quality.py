"""Test quality metrics against reference counts, and learned rules on held-out documents."""

import random

import numpy as np
import pandas as pd

from tests.llm import plain
from tests.llm.support import (
    assert_other_columns_preserved,
    documents,
    load,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows
from wordlean.llm.decision_lists import (
    Condition,
    coverage_mask,
    first_matching_rule,
    learn_rules,
)
from wordlean.llm.quality import (
    apply_quality_rules,
    fit_quality_rules,
    compute_quality_metrics,
)
from wordlean.llm.queries import quality_verdicts
from wordlean.llm.tables import read_corpus_table
from wordlean.session import create_small_dataframe

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
LABELS_SCHEMA = "doc_id bigint, quality int"


def test_sample_documents_match_reference(spark, sample_folder):
    docs = load(sample_folder, "documents", "doc_id", "text")
    result_df = quality_verdicts(spark, sample_folder)
    assert_rows(
        result_df.select(BASE_COLUMNS),
        [(i, *plain.quality_counts(text)) for i, text in docs],
    )
    assert result_df.where("kept AND base_failed").isEmpty()


def test_metrics_match_reference_on_random_and_edge_case_rows(spark):
    rng = random.Random(7)
    fragments = [*"aaA    \n\n\r\x0b\x1c\xa0|é😀", "a a a "]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 60)))) for i in range(400)
    ]
    rows += [
        (None, None),
        (1, ""),
        rows[5],
        (-1, random_text("long", 400_000) + "\nx" * 50),
    ]
    result_df = apply_quality_rules(
        compute_quality_metrics(with_conflicting_columns(documents(spark, rows))), []
    )
    assert_rows(
        result_df.select(BASE_COLUMNS),
        [(i, *plain.quality_counts(text)) for i, text in rows],
    )
    assert_other_columns_preserved(result_df, "n_words", "rule", "kept")


def test_recovers_known_rules_despite_label_noise():
    rng = np.random.default_rng(8)
    examples = pd.DataFrame(rng.random((12_000, 4)), columns=list("abcd"))
    true_labels = (
        (examples.a > 0.7) & (examples.b <= 0.5) | (examples.c > 0.9)
    ).to_numpy()
    rules = learn_rules(examples[:6000], true_labels[:6000] ^ (rng.random(6000) < 0.05))
    predicted = np.any([coverage_mask(rule, examples[6000:]) for rule in rules], axis=0)
    assert len(rules) <= 4 and (predicted == true_labels[6000:]).mean() > 0.99


def test_reports_first_matching_rule(spark):
    rules = [
        (Condition("id", True, 1), Condition("id", False, 2)),
        (Condition("id", True, 0),),
    ]
    matched_rules = [
        row[0] for row in spark.range(4).select(first_matching_rule(rules)).collect()
    ]
    assert matched_rules == [None, "id > 0", "id > 1 AND id <= 2", "id > 0"]


def test_rule_accuracy_on_held_out_documents(spark, sample_folder):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_folder, name)
        for name in ("documents", "labels")
    )
    metrics_df = compute_quality_metrics(docs_df)
    result_df = apply_quality_rules(
        metrics_df, fit_quality_rules(metrics_df, labels_df.where("doc_id % 3 > 0"))
    )
    held_out_rows = result_df.join(
        labels_df.where("doc_id % 3 = 0"), "doc_id"
    ).collect()
    assert np.mean([row.kept == row.quality for row in held_out_rows]) > 0.95


def test_handles_edge_case_labels_sample_limit_and_empty_tables(spark):
    rows = [(i, random_text(i, 20) + " ###" * (i % 2)) for i in range(200)]
    metrics_df = compute_quality_metrics(
        documents(spark, [*rows, *rows[:5], (None, "x")])
    )
    labels = [(i, 1 - i % 2) for i in range(200)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 0),
        (999, 1),
    ]
    rules = fit_quality_rules(
        metrics_df,
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
        max_examples=60,
    )
    retained_rows = apply_quality_rules(metrics_df, rules).where("kept").collect()
    assert {row.doc_id for row in retained_rows} == set(range(0, 200, 2))
    for single_class_labels in (
        [],
        [(i, 0) for i in range(9)],
        [(i, 1) for i in range(9)],
    ):
        assert (
            fit_quality_rules(
                metrics_df,
                create_small_dataframe(spark, single_class_labels, LABELS_SCHEMA),
            )
            == []
        )
    assert (
        apply_quality_rules(
            compute_quality_metrics(documents(spark, [])), rules
        ).collect()
        == []
    )
