"""Test suffix arrays against naive sorting, and substring deduplication against brute force."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.support import (
    assert_other_columns_preserved,
    documents,
    load,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows
from wordlean.llm import repeats
from wordlean.llm.queries import repeated_passages
from wordlean.llm.repeats import remove_repeated_spans
from wordlean.llm.suffix_arrays import (
    build_lcp_array,
    first_occurrences,
    build_suffix_array,
)

repetitive_bytes = st.lists(
    st.tuples(
        st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"a\0"]), st.integers(1, 90)
    ),
    max_size=8,
).map(lambda runs: b"".join(pattern * count for pattern, count in runs))


def assert_equals_brute_force(spark, docs, min_length):
    result_rows = remove_repeated_spans(documents(spark, docs), min_length).collect()
    actual_by_id = {
        row.doc_id: (list(map(tuple, row.repeats)), row.kept_bytes)
        for row in result_rows
    }
    assert actual_by_id == plain.remove_repeated_substrings(docs, min_length)


@settings(deadline=None, max_examples=150)
@given(repetitive_bytes | st.binary(max_size=200))
def test_suffix_and_lcp_arrays_match_brute_force(content):
    expected = sorted(range(len(content)), key=lambda offset: content[offset:])
    suffixes = [content[offset:] for offset in expected]
    text = np.frombuffer(content, np.uint8)
    assert build_suffix_array(text).tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(text, build_suffix_array(text)).tolist() == expected_lcp


def test_merged_shards_keep_first_occurrence_of_each_window():
    text = np.random.default_rng(11).choice(np.array([0, 32, 200], np.uint8), 3000)
    is_window = np.arange(3000) % 100 <= 94
    first_offsets = {}
    for offset in np.flatnonzero(is_window):
        first_offsets.setdefault(text[offset : offset + 6].tobytes(), offset)
    shards = [slice(offset, offset + 300) for offset in range(0, 3000, 300)]
    actual = first_occurrences(text, is_window, 6, shards)
    assert actual.tolist() == [
        first_offsets[window] for window in sorted(first_offsets)
    ]


def test_deduplicates_segments_before_building_suffix_arrays(monkeypatch):
    segments = [b"abcdefghij"] * 50 + [b"xbcdefghij", b"0123456789", b"0123456789"]
    common_fields = {
        "version": 0,
        "start": np.int32(0),
        "recurs": False,
        "is_split": False,
    }
    rows = [
        {"id": i, "anchor": segment[5], "content": segment, **common_fields}
        for i, segment in enumerate(segments)
    ]
    window_counts = []

    def first_occurrences_spy(text, is_window, *args):
        window_counts.append(is_window.sum())
        return first_occurrences(text, is_window, *args)

    monkeypatch.setattr(repeats, "first_occurrences", first_occurrences_spy)
    matches = repeats._match_bucket(pa.Table.from_pylist(rows[::-1]), 8)
    expected = [(i, 0, 10) for i in range(1, 50)] + [(50, 1, 10), (52, 0, 10)]
    assert_rows(matches.select(["id", "start", "end"]), expected)
    assert window_counts == [6]


def test_sample_documents_match_reference(spark, sample_folder):
    docs = load(sample_folder, "documents", "doc_id", "text")
    byte_lengths = {doc_id: len(text.encode()) for doc_id, text in docs}
    expected = [
        (
            i,
            byte_lengths[i],
            byte_lengths[i] - len(retained_bytes),
            len(spans),
            plain.sha256(retained_bytes),
        )
        for i, (spans, retained_bytes) in plain.remove_repeated_substrings(docs).items()
    ]
    assert_rows(repeated_passages(spark, sample_folder), expected)


@pytest.mark.parametrize("length", [8, 30, 100])
def test_concatenated_fragments_and_periodic_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    source = random_text("source", 150).replace("a", "ä")

    def make_fragment():
        offset = rng.randrange(len(source))
        periodic = random_text(rng.random(), 9)[: rng.randint(1, 40)] * 200
        return rng.choice([source[offset:], periodic, "\0" * 200])[
            : rng.randint(1, 2 * length)
        ]

    texts = [
        "".join(make_fragment() for _ in range(rng.randint(1, 4))) for _ in range(200)
    ]
    texts += [
        "q" * length,
        "r" * (length + 1),
        "s" * (length - 1),
        "s" * (length - 1),
        texts[3],
    ]
    assert_equals_brute_force(
        spark, list(zip(rng.sample(range(-500, 500), 205), texts)), length
    )


def test_skewed_passage_is_split_across_buckets(spark, tables_too_large_to_broadcast):
    passage = random_text("passage", 25)
    docs = [
        (i, f"{random_text(i % 1500, 3)} {passage} {random_text(i % 700, 3)}")
        for i in range(3000)
    ]
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    assert_equals_brute_force(spark, docs, 100)


def test_handles_very_long_texts(spark):
    long_text = random_text("long", 120_000)
    docs = [
        (1, long_text + long_text[5000:400_000]),
        (2, "ab" * 200_000),
        (3, long_text[::-1]),
    ]
    assert_equals_brute_force(spark, docs, 100)


def test_handles_edge_case_rows(spark):
    text_a = random_text(1, 30)
    text_b = random_text(2, 30)
    shared_prefix = "-" + random_text(3, 30)
    rows = [
        (None, text_a),
        (1, None),
        (2, ""),
        (3, text_a),
        (3, text_a),
        (3, text_b),
        (4, text_b),
    ]
    rows += [(5, shared_prefix + "é"), (6, shared_prefix + "è")]
    deduplicated_df = remove_repeated_spans(
        with_conflicting_columns(documents(spark, rows))
    )
    expected_texts = [
        "",
        "",
        "",
        text_a,
        text_a,
        text_b,
        "",
        shared_prefix + "é",
        "\ufffd",
    ]
    assert_rows(
        deduplicated_df.select("doc_id", "kept_text"),
        [(row[0], text) for row, text in zip(rows, expected_texts)],
    )
    assert_other_columns_preserved(deduplicated_df, "repeats")


def test_handles_empty_table(spark):
    assert_equals_brute_force(spark, [], 100)
