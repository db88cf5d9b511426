"""Tests that the chosen-path join finds the same connected components as all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.support import (
    assert_other_columns_preserved,
    documents,
    load,
    random_text,
    with_conflicting_columns,
    replace_words,
)
from tests.support import assert_rows
from wordlean.llm.batches import concatenated_bytes, expand_group_indices
from wordlean.llm.minhash import N_HASHES, ChosenPathConfig
from wordlean.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from wordlean.llm.queries import near_duplicate_groups


def make_near_threshold_groups() -> list[tuple]:
    """Build document groups where most pairs are just above or below the similarity threshold."""
    rng = random.Random(6)
    base_text = random_text("centre", 100)
    chain_words = random_text("chain", 400).split()
    texts = [base_text] * 30
    texts += [
        replace_words(base_text, rng.sample(range(100), 2 + i % 3), i)
        for i in range(90)
    ]
    texts += [
        " ".join(chain_words[offset : offset + 64]) for offset in range(0, 330, 8)
    ]
    texts += [
        f"{random_text('form', 64)} {random_text(i, rng.randint(7, 16))}"
        for i in range(80)
    ]
    for i in range(20):
        words = random_text(("pair", i), 44).split()
        texts += [" ".join(words), " ".join(words[: 34 - i % 2])]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_sample_document_groups_match_brute_force(spark, sample_folder):
    expected = plain.near_duplicate_groups(
        load(sample_folder, "documents", "doc_id", "text")
    )
    assert_rows(near_duplicate_groups(spark, sample_folder), expected)


def test_near_threshold_groups_match_brute_force_with_small_leaf_size(
    spark, tables_too_large_to_broadcast
):
    docs = make_near_threshold_groups()
    result_df = find_near_duplicates(
        documents(spark, docs), ChosenPathConfig(leaf_size=4, cell_size=4)
    )
    assert_rows(result_df, plain.near_duplicate_groups(docs))


def test_pairs_at_threshold_reach_target_recall_at_full_depth():
    config = ChosenPathConfig(recall=0.99)
    n_pairs = 1500
    n_rounds = 3
    texts = [random_text(i, n_words) for i in range(n_pairs) for n_words in (44, 34)]
    signatures = concatenated_bytes(config.sketch(pa.array(texts)).field("signature"))
    signatures = signatures.view("<u2").reshape(-1, N_HASHES)
    members, nodes = expand_group_indices(np.full(len(texts), config.n_trees(n_rounds)))
    for _ in range(n_rounds):
        nodes, members = config.descend(nodes.astype(np.uint64), members, signatures)
    candidates = np.unique(
        members[np.isin(nodes, nodes[members % 2 == 1]) & (members % 2 == 0)]
    )
    n_matching_hashes = (signatures[candidates] == signatures[candidates + 1]).sum(
        axis=1
    )
    assert (n_matching_hashes >= config.least_agreement).sum() >= 0.98 * n_pairs


def test_sketch_filter_keeps_all_matches_with_few_false_positives():
    config = ChosenPathConfig()
    texts = pa.array({text for _, text in make_near_threshold_groups()})
    pairs = np.triu_indices(len(texts), 1)
    is_candidate = config.may_link(
        pa.RecordBatch.from_struct_array(config.sketch(texts)), *pairs
    )
    is_match = config.exact_links(texts)[pairs]
    assert is_candidate[is_match].all() and is_candidate.sum() < 1.2 * is_match.sum()


EDGE_CASE_DOCS = [
    *[
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS "),
        (6, "words two"),
    ],
    *[(7, "É"), (8, "é"), (None, "two words"), (9, "again"), (9, "again")],
    *[
        (10, random_text("a", 30)),
        (11, random_text("a", 31)),
        (11, random_text("b", 30)),
        (12, random_text("b", 31)),
    ],
    *[(-5, random_text("long", 150_000)), (13, random_text("long", 140_000))],
]


def test_handles_edge_case_rows(spark):
    component_by_id = {5: 4, 11: 10, 12: 10, 13: -5}
    expected = [
        (
            i,
            len(plain.shingles(text)),
            component_by_id.get(i, i),
            i not in component_by_id,
        )
        for i, text in EDGE_CASE_DOCS
    ]
    assert_rows(
        find_near_duplicates(
            with_conflicting_columns(documents(spark, EDGE_CASE_DOCS))
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS))
    )
    assert_other_columns_preserved(deduplicated_df)
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(i,) for i in (None, -5, 1, 2, 3, 4, 6, 7, 8, 9, 10)],
    )


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("setting", [{"percent": 0}, {"recall": 1}, {"leaf_size": 0}])
def test_rejects_invalid_config(setting):
    with pytest.raises(ValueError):
        ChosenPathConfig(**setting)
