"""Tests that spaced seeds find the same overlaps as a brute-force comparison of all windows."""

import random
from itertools import combinations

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
from wordlean.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
)
from wordlean.llm.queries import benchmark_overlaps
from wordlean.session import create_small_dataframe

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_TEXT = random_text("item", 30)


def overlaps_by_id(spark, texts, items):
    result_df = find_contamination(
        documents(spark, enumerate(texts)),
        create_small_dataframe(spark, items, BENCHMARK_SCHEMA),
    )
    return [
        list(map(tuple, row.overlaps)) for row in result_df.orderBy("doc_id").collect()
    ]


def test_matches_with_any_two_substitutions_but_not_three(spark):
    item = random_text("short", 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        f"before {replace_words(item, positions).upper()}, after"
        for positions in substitutions
    ]
    expected = [
        [(1, 14, 7)] if len(positions) == 2 else [] for positions in substitutions
    ]
    assert overlaps_by_id(spark, texts, [(7, item)]) == expected


@pytest.mark.parametrize("large", [False, True])
def test_overlaps_equal_brute_force_with_frequent_random_matches(spark, request, large):
    if large:
        request.getfixturevalue("tables_too_large_to_broadcast")
    rng = random.Random(1)
    items = {i: " ".join(rng.choices("abc", k=rng.randint(13, 40))) for i in range(6)}
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 90))) for _ in range(60)]
    expected = [plain.overlaps(text, items) for text in texts]
    assert 10 < sum(map(bool, expected)) < 50
    assert overlaps_by_id(spark, texts, items.items()) == expected


def test_short_items_require_full_match(spark):
    eight_words = random_text("eight", 8)
    seven_words = random_text("seven", 7)
    texts = [f"so {eight_words}", replace_words(eight_words, [6]), seven_words]
    assert overlaps_by_id(spark, texts, [(1, eight_words), (2, seven_words)]) == [
        [(1, 9, 1)],
        [],
        [],
    ]


def test_rejects_masks_that_would_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("11111111",))


def test_handles_edge_case_rows(spark):
    items = create_small_dataframe(
        spark,
        [
            (1, BENCHMARK_TEXT),
            (1, BENCHMARK_TEXT),
            (2, None),
            (None, random_text(3, 20)),
        ],
        BENCHMARK_SCHEMA,
    )
    long_text = f"{random_text('long', 100_000)} {BENCHMARK_TEXT}"
    rows = [
        (None, BENCHMARK_TEXT),
        (None, "x"),
        (1, None),
        (2, ""),
        (3, BENCHMARK_TEXT),
        (3, BENCHMARK_TEXT),
        (3, "y"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (4, long_text), (5, random_text(3, 20))])
    )
    result_df = find_contamination(docs, items)
    assert_other_columns_preserved(result_df, "overlaps")
    hits = [
        (row.doc_id, *row.overlaps[0])
        for row in result_df.orderBy("doc_id").collect()
        if row.contaminated
    ]
    full_overlap = (0, 30, 1)
    assert hits == [
        (None, *full_overlap),
        (3, *full_overlap),
        (3, *full_overlap),
        (4, 100_000, 100_030, 1),
        (5, 0, 20, None),
    ]
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert {(row.doc_id, row.text) for row in clean_df.collect()} == {
        row for row in rows if row[1] != BENCHMARK_TEXT
    }


def test_empty_tables(spark):
    assert overlaps_by_id(spark, [], [(1, BENCHMARK_TEXT)]) == []
    assert overlaps_by_id(spark, [BENCHMARK_TEXT], []) == [[]]


def test_flags_sample_documents_that_quote_benchmark_items(spark, sample_folder):
    items = [
        " ".join(text.split()) for (text,) in load(sample_folder, "benchmark", "text")
    ]
    docs = {
        i: " ".join(text.split())
        for i, text in load(sample_folder, "documents", "doc_id", "text")
    }
    exact_match_ids = {
        doc_id for doc_id, text in docs.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_overlaps(spark, sample_folder).collect()
        if row.contaminated
    }
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert all(
        plain.overlaps(docs[doc_id], dict(enumerate(items)))
        for doc_id in flagged_ids - exact_match_ids
    )
